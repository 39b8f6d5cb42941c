"""Keep the stored ranking current without ranking every listener again.

Beside each version of the ranking lies a fingerprint of every listener's plays,
as they were when the version was made. A refresh compares fingerprints and ranks
only listeners whose plays changed since, by whatever way: a load, an import, or
corrected names and ids. It needs no record of loads, so the refresh after a missed
or stopped one catches up by itself.

Changes to the catalog aren't looked for. After those, rank everybody again with
``everyone=True``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.plans.recommend import Recommender
from encore.sources import rankings

FINGERPRINT = "user_id bigint, plays bigint, content bigint"


def play_fingerprints(history: DataFrame) -> DataFrame:
    """Per listener, the number of plays and a checksum of what ranking reads of them."""
    content = F.xxhash64("played_at", "track_id", "track_name", "artist_name")
    return history.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"), F.bit_xor(content).alias("content"))


def refresh_ranking(spark: SparkSession, recommender: Recommender, ranking_root: str, everyone: bool = False) -> DataFrame:
    """Bring the ranking under ``ranking_root`` up to date with the recommender's
    history; return the whole stored ranking.

    Listeners without changes keep their rows, and those without plays lose
    them. Readers see the old version until the new one is complete. If nothing
    changed, no version is written.
    """
    version = rankings.new_version()
    # Stored before ranking: plays that arrive meanwhile count as changes next time.
    basis = rankings.write_basis(spark, play_fingerprints(recommender.history), ranking_root, version, FINGERPRINT)
    ranked_on = rankings.read_basis(spark, ranking_root, FINGERPRINT)
    if everyone:
        ranked_on = ranked_on.limit(0)
    same = ["user_id", "plays", "content"]
    unchanged = basis.join(ranked_on, same, "left_semi")
    changed = basis.join(ranked_on, same, "left_anti").select("user_id")
    stored = rankings.read_ranking(spark, ranking_root, schemas.RANKING)
    if rankings.latest_version(spark, ranking_root) and changed.isEmpty() and ranked_on.join(basis, same, "left_anti").isEmpty():
        return stored

    kept = stored.join(unchanged, "user_id", "left_semi")
    renewed = replace(recommender, history=recommender.history.join(changed, "user_id", "left_semi")).ranking
    rankings.write_ranking(kept.unionByName(renewed), ranking_root, version)
    return rankings.read_ranking(spark, ranking_root, schemas.RANKING)
