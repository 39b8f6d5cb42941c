"""Test the recommender on the past: does it name tracks that are played later?"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import timestamp_literal
from encore.plans.recommend import Recommender

SPLIT = datetime(2024, 12, 1, tzinfo=timezone.utc)


def later_hits(recommender: Recommender, split: datetime) -> DataFrame:
    """Rank from the plays before ``split``, then count per listener how many
    ranked tracks were played from then on.

    ``new_hits`` are hits that the listener had never played before. Listeners
    without a ranking have no row. No stored ranking is read or written.
    """
    earlier = F.col("played_at") < timestamp_literal(split)
    ranking = replace(recommender, history=recommender.history.where(earlier)).ranking
    played = recommender.history.where(F.col("track_id").isNotNull()).groupBy("user_id", "track_id").agg(
        F.bool_or(~earlier).alias("later"), F.bool_or(earlier).alias("known")
    )
    # One row per listener and track on both sides, so no listener's plays meet in one task.
    hit = F.coalesce("later", F.lit(False))
    marked = ranking.select("user_id", "track_id", "rank").join(played, ["user_id", "track_id"], "full")
    ranked = F.col("rank").isNotNull()
    return marked.groupBy("user_id").agg(
        F.count("rank").alias("recommended"),
        F.count_if(hit).alias("later_tracks"),
        F.count_if(ranked & hit).alias("hits"),
        F.count_if(ranked & hit & ~F.col("known")).alias("new_hits"),
        F.min(F.when(hit, F.col("rank"))).alias("first_hit_rank"),
    ).where(F.col("recommended") > 0)


def evaluate_recommendations(spark: SparkSession, tables_dir: str, split: datetime = SPLIT) -> DataFrame:
    """Per listener, how many tracks ranked from plays before ``split`` were played later."""
    return later_hits(Recommender.from_tables(spark, tables_dir), split)
