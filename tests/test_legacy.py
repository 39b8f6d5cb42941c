"""Old tables with local play times move into the history."""

import os

from pyspark.sql import functions as F

from encore import schemas
from encore.functions.time import parse_wall_text
from encore.plans import legacy
from encore.sources.history import read_history

# Wall times in US/Eastern, and the UTC times they stand for.
TIMES = {
    "2024-01-11 | 10:00:00": "2024-01-11 15:00:00",
    "2024-07-11 | 23:30:00": "2024-07-12 03:30:00",
    "2024-03-10 | 01:59:59": "2024-03-10 06:59:59",
    "2024-03-10 | 02:30:00": None,  # skipped in spring
    "2024-03-10 | 03:00:00": "2024-03-10 07:00:00",
    "2024-11-03 | 01:30:00": "2024-11-03 05:30:00",  # twice in autumn: the first
    "2024-11-03 | 02:00:00": "2024-11-03 07:00:00",
    "2024-02-30 | 10:00:00": None,
    "2024-01-11 10:00:00": None,
    "2024-01-11 | 10:00:00 ": None,
    "": None,
    None: None,
}


def _utc(column):
    return F.date_format(F.to_utc_timestamp(column, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def test_wall_times_at_both_clock_changes(spark):
    rows = spark.createDataFrame([(text,) for text in TIMES], "text string")
    assert {r.text: r.time for r in rows.select("text", _utc(parse_wall_text("text")).alias("time")).collect()} == TIMES


def test_import_adds_each_play_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    old = spark.createDataFrame([(7, "Home", "X", None, None, text) for text in TIMES] + [(8, "Lost", "X", "pop", 9, "2024-01-11 | 10:00:00")], "user_id long, track_name string, artist_name string, genres string, duration_seconds long, played_at_local string")
    tracks = spark.createDataFrame([("t2", "Home", ["a1"], 1), ("t1", "Home", ["a1"], 1), ("t0", "home", ["a1"], 1)], schemas.TRACKS)
    artists = spark.createDataFrame([("a1", "X", [])], schemas.ARTISTS)
    result = legacy.import_plays(spark, old, tracks, artists, path)
    valid = sorted(time for time in TIMES.values() if time)
    assert (result.rows_added, result.rejected_rows) == (len(valid) + 1, len(TIMES) - len(valid))
    stored = read_history(spark, path).select("user_id", _utc("played_at").alias("time"), "track_id", "artist_id", F.col("play_date").cast("string").alias("day")).collect()
    assert sorted(tuple(r) for r in stored if r.user_id == 7) == [(7, time, "t1", "a1", time[:10]) for time in valid]
    assert [(r.track_id, r.artist_id) for r in stored if r.user_id == 8] == [(None, None)]
    assert legacy.import_plays(spark, old, tracks, artists, path).rows_added == 0
    assert legacy.import_plays(spark, old.limit(3), tracks, artists, path).rows_added == 0


def test_import_reads_the_old_table_twice(spark, scratch_dir):
    """Once to name the load, once to restore the times."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    texts = [text for text in TIMES if text]
    old = spark.createDataFrame([(n, "Home", "X", "pop", 9, text) for n, text in enumerate(texts)], "user_id long, track_name string, artist_name string, genres string, duration_seconds long, played_at_local string")
    tracks, artists = spark.createDataFrame([], schemas.TRACKS), spark.createDataFrame([], schemas.ARTISTS)
    legacy.import_plays(spark, old.withColumn("played_at_local", counted("played_at_local")), tracks, artists, os.path.join(scratch_dir, "history"))
    assert read.value == 2 * len(texts)
