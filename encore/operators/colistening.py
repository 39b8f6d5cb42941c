"""Tracks that listeners with similar taste play.

Two tracks are alike if many of the listeners who play one a lot also play the
other: the cosine of their sets of listeners. Only tracks with enough listeners are
paired, each two of a profile once, and a track keeps ``k`` neighbours. So the work
grows with the number of listeners, however popular a track is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import top_k

SCORE = "decimal(24,12)"  # sums don't depend on the order of rows


def neighbouring_tracks(profiles: DataFrame, k: int = 50, min_listeners: int = 2) -> DataFrame:
    """Each track's ``k`` most alike tracks, as ``near_id`` with ``likeness``.

    ``profiles`` has distinct pairs of ``user_id`` and ``track_id``. Tracks that
    fewer than ``min_listeners`` share aren't neighbours.
    """
    sizes = profiles.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners")).where(F.col("listeners") >= min_listeners)
    taste = profiles.join(sizes, "track_id").groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("track_id", "listeners"))).alias("tracks"))
    pairs = taste.select("tracks", F.posexplode("tracks").alias("at", "one")).select(
        "one", F.explode(F.slice("tracks", F.col("at") + 2, F.size("tracks"))).alias("other")
    )
    shared = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_listeners)
    likeness = (F.col("together") / F.sqrt(F.col("one.listeners") * F.col("other.listeners"))).cast(SCORE)
    ends = F.array(*[F.struct(F.col(f"{a}.track_id"), F.col(f"{b}.track_id").alias("near_id")) for a, b in (("one", "other"), ("other", "one"))])
    alike = shared.select(F.explode(ends).alias("pair"), likeness.alias("likeness")).select("pair.*", "likeness")
    return top_k(alike, [F.col("likeness").desc(), F.col("near_id").asc()], k, ("track_id",)).drop("rank")


def unheard_neighbours(profiles: DataFrame, heard: DataFrame, near: DataFrame, k: int = 50) -> DataFrame:
    """Per listener, the ``k`` tracks most alike to the whole profile that the
    listener has never played, by the sum of likenesses, then track id."""
    # Near and heard tracks meet by listener, so that they are shuffled once for all steps.
    found = profiles.join(near, "track_id").select("user_id", F.col("near_id").alias("track_id"), "likeness", F.lit(False).alias("heard"))
    known = heard.select("user_id", "track_id").distinct().select("*", F.lit(None).cast(SCORE).alias("likeness"), F.lit(True).alias("heard"))
    scored = found.unionByName(known).repartition("user_id").groupBy("user_id", "track_id").agg(
        F.sum("likeness").alias("score"), F.bool_or("heard").alias("heard")
    )
    new = scored.where(~F.col("heard")).drop("heard")
    return top_k(new, [F.col("score").desc(), F.col("track_id").asc()], k, ("user_id",))
