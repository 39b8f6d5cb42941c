"""Catalog views: distinct tracks, credits, usable features, name lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import match_key
from encore.schemas import FEATURE_COLUMNS


def distinct_tracks(tracks: DataFrame) -> DataFrame:
    """The catalog as landed repeats some rows byte for byte; keep one."""
    return tracks.dropDuplicates(["track_id"])


def track_credits(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Each track with all credited artist names joined by ', ' in credit
    order. Unknown artist ids are skipped; no known artist gives ''."""
    credited = tracks.select("track_id", "track_name", F.posexplode_outer("artist_ids").alias("pos", "artist_id"))
    named = credited.join(artists.select("artist_id", "artist_name"), "artist_id", "left")
    known = F.when(F.col("artist_name").isNotNull(), F.struct("pos", "artist_name"))
    grouped = named.groupBy("track_id", "track_name").agg(F.sort_array(F.collect_list(known)).alias("_credits"))
    return grouped.select(
        "track_id", "track_name",
        F.array_join(F.transform("_credits", lambda c: c["artist_name"]), ", ").alias("artist_name"),
    )


def track_features(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Complete feature records only: a row with any null value is dropped."""
    return features.select("track_id", *columns).dropna(subset=list(columns))


def resolve_by_name(seeds: DataFrame, catalog: DataFrame, name_col: str, id_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Map seed names to the smallest catalog id whose name matches once both
    are trimmed and lower-cased. Names without a match are dropped.

    The catalog side is reduced to one row per match key before the join,
    so the join is many-to-one whatever the number of namesakes.
    """
    lookup = catalog.groupBy(match_key(name_col).alias("_match")).agg(F.min(id_col).alias(id_col))
    keyed = seeds.where(F.col(name_col).isNotNull()).withColumn("_match", match_key(name_col))
    return keyed.join(lookup, "_match").select(*by, name_col, id_col)


def ids_by_title(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """For each title and first artist name of the catalog, as ``ids``, the
    smallest track id and that track's first artist id."""
    first = distinct_tracks(tracks).select("track_id", "track_name", F.get("artist_ids", 0).alias("artist_id"))
    named = first.join(artists.select("artist_id", "artist_name"), "artist_id")
    return named.groupBy("track_name", "artist_name").agg(F.min(F.struct("track_id", "artist_id")).alias("ids"))
