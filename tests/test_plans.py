"""Plan shape: filters reach the scan, per-listener top-k limits before the
shuffle, no Python runs in a job, and per-listener results equal the global
result on that listener's plays."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from encore import schemas
from encore.operators import candidates
from encore.operators import reports as report_ops
from encore.plans import recommend, reports


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_window_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(reports.top_songs_30d(spark, sf001))
    assert "PushedFilters: [IsNotNull(play_date), IsNotNull(played_at), GreaterThanOrEqual(play_date" in plan


def test_per_listener_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(reports.recent_plays_by_listener(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.top_genres(spark, sf001))
    assert "ReadSchema: struct<genres:string>" in plan


def test_no_python_in_any_job(spark, sf001):
    for df in (
        reports.top_songs_by_listener(spark, sf001),
        reports.recent_top_songs(spark, sf001),
        recommend.Recommender.from_tables(spark, sf001).ranking,
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_per_listener_equals_global_on_one_listener(spark, sf001):
    history = spark.read.parquet(f"{sf001}/listening_history.parquet")
    listener = history.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first().user_id
    mine = history.where(F.col("user_id") == listener)
    per = report_ops.top_songs(history, 50, ("user_id",)).where(F.col("user_id") == listener).drop("user_id")
    alone = report_ops.top_songs(mine, 50)
    assert sorted(per.collect()) == sorted(alone.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    history = spark.read.parquet(f"{sf001}/listening_history.parquet")
    a = report_ops.top_artists(history.repartition(1), 25, ("user_id",)).collect()
    b = report_ops.top_artists(history.repartition(13, "genres"), 25, ("user_id",)).collect()
    assert sorted(a) == sorted(b)


def test_recommender_pairs_only_on_keys(spark, sf001):
    """Per listener, every join in the recommender is an equi-join on keys:
    no Cartesian product or nested-loop join pairs rows wholesale."""
    recommender = recommend.Recommender.from_tables(spark, sf001)
    for df in (recommender.candidates, recommender.ranking):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_recommender_reads_plays_alike_for_all_uses_of_the_seeds(spark, sf001):
    """Spark computes seeds once only if every step that uses them reads the same rows."""
    plan = _plan(recommend.Recommender.from_tables(spark, sf001).ranking)
    for column in ("artist_name", "track_name"):
        scans = re.findall(rf"PushedFilters: (\[[^]]*\]), ReadSchema: struct<user_id:bigint,{column}:string>", plan)
        assert len(scans) > 1 and len(set(scans)) == 1


def test_listeners_whose_seeds_no_track_credits_get_candidates_by_genre(spark):
    tracks = spark.createDataFrame([("t1", "A", ["a1"], 1), ("t2", "B", ["a2"], 1)], schemas.TRACKS)
    artists = spark.createDataFrame([("a1", "X", ["pop"]), ("a2", "Y", []), ("a3", "Z", ["pop"])], schemas.ARTISTS)
    none = spark.createDataFrame([], "user_id long, track_name string, track_id string")
    named = spark.createDataFrame([(1, "Z", "a3"), (2, "X", "a1")], "user_id long, artist_name string, artist_id string")
    found = candidates.generate_candidates(none, named, tracks, artists, ("user_id",), 1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "t1", 1), (2, 1, "t1", 2)]
