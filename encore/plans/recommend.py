"""The recommender: from listening history to a stored, ranked list.

Per listener: the 5 most played titles and artist names are the seeds;
they resolve to catalog ids; related tracks become candidates; each
candidate with audio features is scored by its mean distance to the
listener's 50 most played tracks, and the list is stored closest first.
The whole chain is one lazy plan keyed by listener; no step collects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import candidates as candidate_ops
from encore.operators import catalog, colistening, neighbours, similarity
from encore.operators.reports import count_top
from encore.session import fresh_path
from encore.sources import rankings, tables

LISTENER = ("user_id",)
N_SEEDS = 5
N_PROFILE = 50
N_CANDIDATES = 50


@dataclass
class Recommender:
    """The recommender's intermediate tables for one set of inputs."""

    history: DataFrame
    tracks: DataFrame
    artists: DataFrame
    features: DataFrame
    by: Sequence[str] = LISTENER
    genres: Sequence[str] = ()

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, by: Sequence[str] = LISTENER, genres: Sequence[str] = ()) -> "Recommender":
        """Read the four tables from ``tables_dir``; the catalog is deduplicated."""
        return cls(
            history=tables.listening_history(spark, tables_dir),
            tracks=catalog.distinct_tracks(tables.tracks(spark, tables_dir)),
            artists=tables.artists(spark, tables_dir),
            features=catalog.track_features(tables.audio_features(spark, tables_dir)),
            by=tuple(by),
            genres=tuple(genres),
        )

    # Each step is built once per recommender and shared by the steps after
    # it, so one plan holds each subtree once and Spark reuses its exchanges.

    @cached_property
    def seed_tracks(self) -> DataFrame:
        """The 5 most played titles per listener (title alone, namesakes merge)."""
        return count_top(self.history, ["track_name"], N_SEEDS, self.by)

    @cached_property
    def seed_artists(self) -> DataFrame:
        """The 5 artist names with most plays per listener; null is a group."""
        return count_top(self.history, ["artist_name"], N_SEEDS, self.by)

    @cached_property
    def resolved_tracks(self) -> DataFrame:
        """Seed titles matched to the smallest catalog track id."""
        return catalog.resolve_by_name(self.seed_tracks, self.tracks, "track_name", "track_id", self.by)

    @cached_property
    def resolved_artists(self) -> DataFrame:
        """Seed artist names matched to the smallest catalog artist id."""
        return catalog.resolve_by_name(self.seed_artists, self.artists, "artist_name", "artist_id", self.by)

    @cached_property
    def candidates(self) -> DataFrame:
        """Up to 50 related tracks per listener, by shared artist and genre tags."""
        return candidate_ops.generate_candidates(
            self.resolved_tracks, self.resolved_artists, self.tracks, self.artists, self.by, N_CANDIDATES, self.genres, self.history
        )

    @cached_property
    def profile(self) -> DataFrame:
        """The 50 most played track ids per listener."""
        return similarity.profile_tracks(self.history, N_PROFILE, self.by)

    @cached_property
    def credits(self) -> DataFrame:
        """Every catalog track with its credited artist names in credit order."""
        return catalog.track_credits(self.tracks, self.artists)

    @cached_property
    def candidate_features(self) -> DataFrame:
        """Candidates that have complete features, with title and credits.

        The catalog's tables are joined first, so that candidates meet them
        once. Spark can split a track that is in every listener's list over
        many tasks only if no other join on the track follows."""
        cands = self.candidates.select(*self.by, "track_id")
        return cands.join(self.features.join(self.credits, "track_id"), "track_id").select(
            *self.by, "track_id", "track_name", "artist_name", *schemas.FEATURE_COLUMNS
        )

    @cached_property
    def _pairs_with_names(self) -> DataFrame:
        profile = self.profile.select(*self.by, "track_id").join(self.features, "track_id")
        return similarity.pair_distances(self.candidate_features, profile, self.by, carry=("track_name", "artist_name"))

    @cached_property
    def pair_distances(self) -> DataFrame:
        """Distance of every candidate to every profile track with features."""
        return self._pairs_with_names.select(*self.by, "candidate_id", "profile_id", "distance")

    @cached_property
    def mean_distance(self) -> DataFrame:
        """Mean distance of each candidate to the listener's profile."""
        return similarity.mean_distance(self.pair_distances, self.by)

    @cached_property
    def ranking(self) -> DataFrame:
        """Candidates ranked by mean distance, closest first, then track id."""
        scored = similarity.mean_distance(self._pairs_with_names, self.by, carry=("track_name", "artist_name"))
        ranked = similarity.rank_by_distance(scored, self.by)
        return ranked.select(*self.by, "rank", "track_id", "track_name", "artist_name", "average_distance")


def track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete five-value audio feature records."""
    return catalog.track_features(tables.audio_features(spark, tables_dir))


def track_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog track with its credited artist names in credit order."""
    return Recommender.from_tables(spark, tables_dir).credits


def seed_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, the 5 most played titles (namesakes merge)."""
    return Recommender.from_tables(spark, tables_dir).seed_tracks


def seed_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, the 5 artist names with most plays."""
    return Recommender.from_tables(spark, tables_dir).seed_artists


def resolve_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, each seed title mapped to its smallest matching catalog id."""
    return Recommender.from_tables(spark, tables_dir).resolved_tracks


def resolve_artist_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, each seed artist name mapped to its smallest matching id."""
    return Recommender.from_tables(spark, tables_dir).resolved_artists


def generate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, up to 50 related catalog tracks with their tag score."""
    return Recommender.from_tables(spark, tables_dir).candidates


def profile_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, the 50 most played track ids."""
    return Recommender.from_tables(spark, tables_dir).profile


def candidate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, candidates with complete audio features, title and credits."""
    return Recommender.from_tables(spark, tables_dir).candidate_features


def pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, the distance of every candidate to every profile track."""
    return Recommender.from_tables(spark, tables_dir).pair_distances


def mean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener and candidate, the mean distance to the profile tracks."""
    return Recommender.from_tables(spark, tables_dir).mean_distance


def store_ranking(spark: SparkSession, ranking: DataFrame, ranking_root: str | None, name: str) -> tuple[str, str]:
    """Write ``ranking`` as a new version under ``ranking_root`` (a fresh
    folder named after ``name`` when None); return the root and version."""
    root = ranking_root or fresh_path(spark, name)
    return root, rankings.write_ranking(ranking, root)


def recommend(spark: SparkSession, tables_dir: str, ranking_root: str | None = None) -> DataFrame:
    """Rank candidates for every listener and store the ranking as a new
    version under ``ranking_root``; returns the stored rows."""
    _, path = store_ranking(spark, Recommender.from_tables(spark, tables_dir).ranking, ranking_root, "ranked_recommendations")
    return spark.read.schema(schemas.RANKING).parquet(path)


def recommend_by_genre(spark: SparkSession, tables_dir: str, genres: Sequence[str] = ("rock", "jazz")) -> DataFrame:
    """Each listener's closest tracks among those of the entered genres. They are
    compared exactly; if the catalog has none of them, there are no rows."""
    if not genres:
        return spark.createDataFrame([], schemas.RANKING)
    return Recommender.from_tables(spark, tables_dir, genres=genres).ranking


def recommend_from_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, 50 unheard catalog tracks that listeners with similar taste play."""
    base = Recommender.from_tables(spark, tables_dir)
    profiles = base.profile.select("user_id", "track_id")
    names = base.tracks.select("track_id", "track_name")
    known = colistening.neighbouring_tracks(profiles.join(names, "track_id", "left_semi"), N_PROFILE)
    found = colistening.unheard_neighbours(profiles, base.history, known, N_CANDIDATES)
    return found.join(names, "track_id").select("user_id", "rank", "track_id", "track_name", F.col("score").cast("double").alias("score"))


def similar_tracks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every catalog track with finite audio features, the ``k`` that sound closest to it."""
    finite = [F.abs(c) < float("inf") for c in schemas.FEATURE_COLUMNS]  # NaN is above all numbers
    features = track_features(spark, tables_dir).where(reduce(and_, finite)).join(tables.tracks(spark, tables_dir), "track_id", "left_semi")
    found = neighbours.nearest_neighbours(features, "track_id", schemas.FEATURE_COLUMNS, k)
    return found.withColumnRenamed("near_id", "similar_track_id")


GLOBAL_RANKING = T.StructType([f for f in schemas.RANKING.fields if f.name != "user_id"])


def recommend_global(spark: SparkSession, tables_dir: str, ranking_root: str | None = None) -> DataFrame:
    """The recommender for one listener whose plays are the whole table."""
    ranking = Recommender.from_tables(spark, tables_dir, by=()).ranking
    _, path = store_ranking(spark, ranking, ranking_root, "ranked_recommendations_global")
    return spark.read.schema(GLOBAL_RANKING).parquet(path)


DISPLAY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
])


def display_ranking(stored: DataFrame) -> DataFrame:
    """The stored ranking for display: lower similarity means closer."""
    ranked = similarity.rank_by_distance(stored.drop("rank"), LISTENER)
    return ranked.select(
        "user_id", "rank", "track_id",
        F.col("track_name").alias("song"), F.col("artist_name").alias("artist"),
        F.col("average_distance").alias("similarity"),
    )


def read_recommendations(spark: SparkSession, tables_dir: str, ranking_root: str | None = None) -> DataFrame:
    """Read the newest stored ranking for display, every row, closest first.

    Without ``ranking_root`` the ranking is first computed from the tables
    into a fresh root. A root with no committed version gives no rows.
    """
    if ranking_root is None:
        ranking_root, _ = store_ranking(
            spark, Recommender.from_tables(spark, tables_dir).ranking, None, "ranked_recommendations"
        )
    stored = rankings.read_ranking(spark, ranking_root, schemas.RANKING)
    return display_ranking(stored)
