"""The history table: created once, never overwritten; in-place backfill."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from encore import schemas
from encore.operators import incremental
from encore.plans import ingest
from encore.sources import history as history_io


def _row(user, hour, track_id, track_name, artist_id, artist_name):
    played = datetime(2024, 1, 5, hour, tzinfo=timezone.utc)
    return (user, played, track_id, track_name, artist_id, artist_name, "", 100, "x", played.date())


def test_init_creates_once_and_keeps_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    assert history_io.init_history(spark, path).count() == 0
    history_io.append_history(spark.createDataFrame([_row(1, 1, "t", "T", "a", "A")], schemas.HISTORY), path)
    assert history_io.init_history(spark, path).count() == 1
    assert history_io.init_history(spark, path).count() == 1


def test_backfill_matches_title_and_first_artist_exactly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    rows = [
        _row(1, 1, None, "Home", None, "X"),
        _row(1, 2, None, "home", None, "X"),
        _row(1, 3, None, "Home", "a9", "Y"),
        _row(1, 4, None, "Home", None, None),
        _row(1, 5, "t7", "Home", "a1", "X"),
        _row(2, 1, None, "Intro", None, "X"),
    ]
    history_io.append_history(spark.createDataFrame(rows, schemas.HISTORY), path)
    tracks = spark.createDataFrame(
        [("t3", "Home", ["a1"], 1), ("t2", "Home", ["a1", "a2"], 1), ("t4", "Home", ["a2"], 1), ("t2", "Home", ["a1", "a2"], 1)],
        schemas.TRACKS,
    )
    artists = spark.createDataFrame([("a1", "X", []), ("a2", "Y", [])], schemas.ARTISTS)
    updates = ingest.backfill_track_ids(spark, path, tracks, artists)
    got = sorted(((r.user_id, r.track_id, r.artist_id) for r in updates.collect()), key=str)
    assert got == sorted([
        (1, "t2", "a1"), (1, None, None), (1, "t4", "a9"), (1, None, None), (2, None, None),
    ], key=str)
    stored = history_io.read_history(spark, path)
    assert stored.count() == 6
    assert stored.where("track_id = 't7'").count() == 1
    assert stored.where("track_id IS NULL").count() == 3


def test_backfill_rerun_with_same_id_reapplies_staged_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    history_io.append_history(spark.createDataFrame([_row(1, 1, None, "Home", None, "X")], schemas.HISTORY), path)
    tracks = spark.createDataFrame([("t3", "Home", ["a1"], 1)], schemas.TRACKS)
    artists = spark.createDataFrame([("a1", "X", [])], schemas.ARTISTS)
    first = ingest.backfill_track_ids(spark, path, tracks, artists, run_id="r1")
    again = ingest.backfill_track_ids(spark, path, tracks, artists, run_id="r1")
    assert [r.track_id for r in first.collect()] == [r.track_id for r in again.collect()] == ["t3"]
    assert [(r.track_id, r.artist_id) for r in history_io.read_history(spark, path).collect()] == [("t3", "a1")]


def _files(path):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet"))


def test_backfill_leaves_dates_without_a_match_alone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    rows = [_row(1, 1, None, "Home", None, "X"), _row(1, 2, "t9", "Other", "a1", "X")]
    unmatched = datetime(2024, 1, 6, 1, tzinfo=timezone.utc)
    rows.append((1, unmatched, None, "Local file", None, None, "", 1, "x", unmatched.date()))
    history_io.append_history(spark.createDataFrame(rows, schemas.HISTORY), path)
    tracks = spark.createDataFrame([("t3", "Home", ["a1"], 1)], schemas.TRACKS)
    artists = spark.createDataFrame([("a1", "X", [])], schemas.ARTISTS)
    before = _files(path)
    ingest.backfill_track_ids(spark, path, tracks, artists)
    after = _files(path)
    assert {f for f in before if "2024-01-06" in f} == {f for f in after if "2024-01-06" in f}
    assert {f for f in before if "2024-01-05" in f}.isdisjoint(after)
    assert history_io.read_history(spark, path).count() == 3
    # A second run finds nothing more to match.
    ingest.backfill_track_ids(spark, path, tracks, artists)
    assert _files(path) == after


def test_appends_write_few_files_per_date(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    rows = [_row(user, 1 + user % 20, "t", "T", "a", "A") for user in range(400)]
    history_io.append_history(spark.createDataFrame(rows, schemas.HISTORY).repartition(40), path)
    assert len(_files(path)) <= 2


def test_key_violations_finds_duplicates(spark):
    rows = [_row(1, 1, "t", "T", "a", "A"), _row(1, 1, "u", "U", "a", "A"), _row(2, 1, "t", "T", "a", "A")]
    found = incremental.key_violations(spark.createDataFrame(rows, schemas.HISTORY)).collect()
    assert [(r.user_id, r.copies) for r in found] == [(1, 2)]


def test_replay_check_reads_only_the_batch_dates(spark):
    days = [datetime(2024, 1, d, tzinfo=timezone.utc) for d in (1, 2, 3)]
    stored = spark.createDataFrame([(1, d, None, "T", None, None, "", 1, "x", d.date()) for d in days], schemas.HISTORY)
    batch = stored.where("play_date != '2024-01-02'")
    read = incremental.history_on_batch_dates(stored, batch).select("play_date").collect()
    assert sorted(r.play_date.day for r in read) == [1, 3]
