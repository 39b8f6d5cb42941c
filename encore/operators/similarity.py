"""Taste profile and audio-feature distances.

A listener's profile is their most played track ids. Each candidate is
scored by the unweighted mean of its Euclidean distances to the profile
tracks that have features: a mean of distances, not the distance to the
profile's centroid. Both sides are bounded per listener (50 each by
default), so pairing them on the listener key stays at most 2,500 rows per
listener however skewed the history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.vectors import euclidean_distance
from encore.operators.reports import count_top
from encore.schemas import FEATURE_COLUMNS


def profile_tracks(history: DataFrame, k: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most played track ids, ties by id; plays pick, not weigh."""
    known = history.where(F.col("track_id").isNotNull())
    return count_top(known, ["track_id"], k, by, "play_count")


def pair_distances(
    candidates: DataFrame,
    profile: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] = FEATURE_COLUMNS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Distance between every candidate and every profile track of the same
    listener; both inputs carry ``track_id`` and the feature columns.
    ``carry`` names candidate columns to keep on each pair."""
    left = candidates.select(
        *by, F.col("track_id").alias("candidate_id"), *carry, *[F.col(c).alias(f"c_{c}") for c in columns]
    )
    right = profile.select(*by, F.col("track_id").alias("profile_id"), *[F.col(c).alias(f"p_{c}") for c in columns])
    if by:
        pairs = left.join(right, list(by))
    else:
        pairs = left.crossJoin(right)
    distance = euclidean_distance([f"c_{c}" for c in columns], [f"p_{c}" for c in columns])
    return pairs.select(*by, "candidate_id", *carry, "profile_id", distance.alias("distance"))


def mean_distance(pairs: DataFrame, by: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Per candidate, the mean distance and how many profile tracks it spans.
    ``carry`` names per-candidate columns of the pairs to keep."""
    return pairs.groupBy(*by, "candidate_id", *carry).agg(
        F.count(F.lit(1)).cast("int").alias("profile_size"),
        F.avg("distance").alias("average_distance"),
    ).select(*by, F.col("candidate_id").alias("track_id"), *carry, "profile_size", "average_distance")


def rank_by_distance(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number every listener's scored candidates, closest first, then id.

    The rows per listener are already bounded by the candidate count.
    """
    window = Window.partitionBy(*by).orderBy(F.col("average_distance").asc(), F.col("track_id").asc())
    return scored.withColumn("rank", F.row_number().over(window))
