"""Polled plays: from nested poll rows to validated, flat, history rows.

A poll row carries up to 50 items; ``posexplode`` turns them into one row per
item while keeping its position, which orders items within a poll. Polls are
deduplicated by ``poll_id`` before exploding, since a redelivered poll is an
identical row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import join_genres
from encore.functions.time import local_wall_text, parse_played_at, utc_date
from encore.functions.units import ms_to_seconds


def scan_play_feed(feed: DataFrame) -> DataFrame:
    """One row per polled item with its 0-based position; artist ids and
    names listed in credit order, nulls kept in place."""
    polls = feed.dropDuplicates(["poll_id"])
    exploded = polls.select(
        "poll_id", "user_id", "polled_at",
        F.posexplode("items").alias("item_pos", "item"),
    )
    artists = F.col("item.track.artists")
    return exploded.select(
        "poll_id", "user_id", "polled_at", "item_pos",
        F.col("item.played_at").alias("played_at"),
        F.col("item.track.id").alias("track_id"),
        F.col("item.track.name").alias("track_name"),
        F.col("item.track.duration_ms").alias("duration_ms"),
        F.transform(artists, lambda a: a["id"]).alias("artist_ids"),
        F.transform(artists, lambda a: a["name"]).alias("artist_names"),
    )


def as_feed_items(scanned: DataFrame, poll_time: str = "polled_at") -> DataFrame:
    """Scanned items in the common shape of every feed source, with the
    poll's time as ``poll_time`` and the raw text as ``played_at_text``."""
    return scanned.select(
        "poll_id", "user_id", F.col(poll_time).alias("poll_time"), "item_pos",
        F.col("played_at").alias("played_at_text"),
        "track_id", "track_name", "duration_ms", "artist_ids", "artist_names",
    )


def rejected_items(items: DataFrame) -> DataFrame:
    """Items whose play time is missing or unparseable, with the reason."""
    text = F.col("played_at_text")
    bad = items.where(F.col("played_at").isNull() if "played_at" in items.columns else parse_played_at(text).isNull())
    return bad.select(
        "poll_id", "user_id", "item_pos",
        text.alias("played_at"),
        F.when(text.isNull(), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
    )


def timed_items(items: DataFrame) -> DataFrame:
    """Items with ``played_at`` (whole seconds) and its UTC ``play_date``, both
    null if the play time is not valid."""
    return items.withColumn("played_at", parse_played_at("played_at_text")).withColumn("play_date", utc_date("played_at"))


def valid_plays(items: DataFrame) -> DataFrame:
    """Items with a valid play time, as ``timed_items`` gives them."""
    return timed_items(items).where(F.col("played_at").isNotNull())


FEED_ORDER = ("poll_time", "poll_id", "item_pos")


def first_per_key(plays: DataFrame, key=("user_id", "played_at"), order=FEED_ORDER) -> DataFrame:
    """For each key, the row that comes first in ``order``.

    Written as ``min(struct(order..., row...))`` so Spark aggregates partially
    on the map side; a key repeated in many polls ships once per partition.
    """
    rest = [c for c in plays.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("first")
    return plays.groupBy(*key).agg(first).select(*key, *[F.col(f"first.{c}").alias(c) for c in (*order, *rest)])


def dedupe_batch(plays: DataFrame) -> DataFrame:
    """One play per listener and second: the first in feed order."""
    first = first_per_key(plays)
    return first.select(
        "user_id", "played_at", "poll_id", "item_pos",
        "played_at_text", "track_id",
    )


def flatten_plays(plays: DataFrame, artists: DataFrame, zone: str = "US/Eastern") -> DataFrame:
    """History-shaped rows: first credited artist, that artist's genres,
    local wall time and whole seconds. Keeps ``poll_id`` and ``item_pos``.

    Genres come from a left join to the artist table on the first artist's
    id; an unknown or missing artist gives ''. AQE picks a broadcast when the
    artist table is small at run time and splits skewed artists otherwise.
    """
    first_id = F.get(F.col("artist_ids"), 0)
    first_name = F.get(F.col("artist_names"), 0)
    shaped = plays.select(
        "poll_id", "item_pos", "user_id", "played_at", "track_id", "track_name",
        first_id.alias("artist_id"), first_name.alias("artist_name"),
        ms_to_seconds("duration_ms").alias("duration_seconds"), "play_date",
    )
    genres = artists.select(F.col("artist_id").alias("_genre_artist"), join_genres("genres").alias("_genres"))
    joined = shaped.join(genres, shaped["artist_id"] == genres["_genre_artist"], "left")
    return joined.select(
        "poll_id", "item_pos", "user_id", "played_at", "track_id", "track_name",
        "artist_id", "artist_name",
        F.coalesce(F.col("_genres"), F.lit("")).alias("genres"),
        "duration_seconds",
        local_wall_text("played_at", zone).alias("played_at_local"),
        "play_date",
    )
