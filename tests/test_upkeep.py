"""Summaries kept by loads, interrupted loads and merged files."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import ingest
from encore.sources import compaction, summaries
from encore.sources import history as history_io

START = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)
KEPT = (summaries.LISTENER_MARKS, summaries.SONG_TOTALS)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def _poll(spark, poll_id, user, minutes):
    """A poll with one play for each of ``minutes`` and an invalid time, made up for the test."""
    items = [((START + timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ"), (f"t{m}", f"Song {m % 2}", 60_000, [("a1", "X")])) for m in minutes]
    return spark.createDataFrame([(poll_id, user, START + timedelta(hours=poll_id), [*items, ("junk", None)])], schemas.PLAY_FEED)


def _artists(spark):
    return spark.createDataFrame([("a1", "X", ["pop"])], schemas.ARTISTS)


def _assert_current(spark, path):
    history = history_io.read_history(spark, path)
    for summary in KEPT:
        names = [c.name for c in summaries.read(spark, summary, path).schema]
        assert _rows(summaries.read(spark, summary, path)) == _rows(summary.over(history, summary.counted).select(*names))


@pytest.mark.parametrize("stopped_at", ["append", "summary"])
def test_summaries_survive_an_interrupted_load(spark, scratch_dir, monkeypatch, stopped_at):
    path, artists = os.path.join(scratch_dir, "history"), _artists(spark)
    ingest.load_play_feed(spark, _poll(spark, 1, 1, [0, 5]), artists, path)
    for summary in (*KEPT, summaries.POLLS):
        ingest.keep_summary(spark, summary, path)
    _assert_current(spark, path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(*((history_io, "append_history") if stopped_at == "append" else (summaries, "add")), stop)
        with pytest.raises(RuntimeError):
            ingest.load_play_feed(spark, _poll(spark, 2, 1, [5, 9, 12]), artists, path)
    # The next load finishes the stopped one first, so it knows its plays.
    monkeypatch.setattr(summaries, "PARTS", 1)
    later = ingest.load_play_feed(spark, _poll(spark, 3, 1, [9, 12, 14]), artists, path)
    assert later.rows_added == 1
    _assert_current(spark, path)
    # Neither a retry nor a poll that comes once more counts anything again.
    assert ingest.load_play_feed(spark, _poll(spark, 2, 1, [5, 9, 12]), artists, path).rows_added == 0
    again = ingest.load_play_feed(spark, _poll(spark, 2, 1, [5, 9, 12]), artists, path, batch_id="again")
    assert (again.rows_added, again.invalid_items) == (0, 0)
    _assert_current(spark, path)
    figures = summaries.read(spark, summaries.POLLS, path).select("poll_id", "deliveries", "invalid_items", "rows_added")
    assert _rows(figures) == [(2, 2, 1, 2), (3, 1, 1, 1)]
    ingest.keep_summary(spark, summaries.LISTENER_MARKS, path)
    _assert_current(spark, path)


def test_loads_read_stored_marks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    ingest.load_play_feed(spark, _poll(spark, 1, 1, [0, 5]), _artists(spark), path)
    ingest.keep_summary(spark, summaries.LISTENER_MARKS, path)
    marks = spark.createDataFrame([(1, START + timedelta(minutes=30), 9)], summaries.LISTENER_MARKS.schema)
    summaries.write_base(spark, summaries.LISTENER_MARKS, path, marks)
    # By the marks, not by the history, these plays are late.
    assert ingest.load_play_feed(spark, _poll(spark, 2, 1, [20, 31]), _artists(spark), path).rows_added == 1


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def _small_files(spark, path):
    rows = [(u, START + timedelta(days=u % 3, minutes=u), None if u % 4 else "t", "T", None, "A", "", u, "x", (START + timedelta(days=u % 3)).date()) for u in range(90)]
    history = spark.createDataFrame(rows, schemas.HISTORY)
    history.where("user_id % 3 = 0").coalesce(1).write.mode("append").partitionBy("play_date").parquet(path)
    history.where("user_id % 3 > 0").repartition(6).write.mode("append").partitionBy("play_date").parquet(path)


def test_merges_small_files_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    _small_files(spark, path)
    rows, before = _rows(history_io.read_history(spark, path)), _files(path)
    assert compaction.compact_history(spark, path) == 12
    after = _files(path)
    assert len(after) == 3 and _rows(history_io.read_history(spark, path)) == rows
    assert {f for f in before if "2024-03-01" in f} <= after  # one file, left alone
    assert compaction.compact_history(spark, path) == 0
    assert _files(path) == after


@pytest.mark.parametrize("moves", [0, 5, 13])
def test_a_stopped_merge_is_finished_by_the_next_load(spark, scratch_dir, monkeypatch, moves):
    path = os.path.join(scratch_dir, "history")
    _small_files(spark, path)
    rows, left, move = _rows(history_io.read_history(spark, path)), iter(range(moves)), compaction.move

    def stopping(*arguments):
        if next(left, None) is None:
            raise RuntimeError("stopped")
        move(*arguments)

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "move", stopping)
        with pytest.raises(RuntimeError):
            compaction.compact_history(spark, path)
    assert ingest.load_play_feed(spark, _poll(spark, 1, 500, [1]), _artists(spark), path).rows_added == 1
    assert _rows(history_io.read_history(spark, path).where("user_id < 500")) == rows
