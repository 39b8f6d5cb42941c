"""Ranking versions: readers see the newest committed version only."""

from __future__ import annotations

import os

from encore import schemas
from encore.sources import rankings


def _ranking(spark, distance):
    return spark.createDataFrame([(1, 1, "t1", "Song", "X", distance)], schemas.RANKING)


def test_newest_committed_version_wins(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ranked")
    assert rankings.read_ranking(spark, root, schemas.RANKING).count() == 0
    rankings.write_ranking(_ranking(spark, 1.0), root)
    second = rankings.write_ranking(_ranking(spark, 2.0), root)
    # A version folder whose write never finished has no commit marker.
    os.makedirs(os.path.join(root, "version=999999999999999-unfinished"))
    assert rankings.latest_version(spark, root) == second
    assert [r.average_distance for r in rankings.read_ranking(spark, root, schemas.RANKING).collect()] == [2.0]
