"""Batch loads on hand-made polls: replays, late plays, same-second plays,
several listeners, reruns and empty batches."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import feed as feed_ops
from encore.operators import incremental
from encore.plans import ingest
from encore.sources import history as history_io


def _artists(spark):
    return spark.createDataFrame(
        [("a1", "X", ["pop", "rock"]), ("a2", "Y", ["rock", "pop"]), ("a3", "Z", [])],
        schemas.ARTISTS,
    )


def _item(played_at, track="t1", artists=(("a1", "X"),), ms=200500):
    return (played_at, ("id-" + track, "Song " + track, ms, [a for a in artists]))


def _feed(spark, polls):
    return spark.createDataFrame(polls, schemas.PLAY_FEED)


def _stored(spark, path, rows):
    """Write stored plays (user, iso time) as the existing history."""
    df = spark.createDataFrame(
        [(u, t) for u, t in rows], "user_id long, t string"
    ).select(
        "user_id", F.to_timestamp(F.concat("t", F.lit("Z")), "yyyy-MM-dd'T'HH:mm:ssX").alias("played_at"),
    )
    full = df.select(
        "user_id", "played_at", F.lit("id-old").alias("track_id"), F.lit("Old").alias("track_name"),
        F.lit("a1").alias("artist_id"), F.lit("X").alias("artist_name"), F.lit("pop, rock").alias("genres"),
        F.lit(100).cast("long").alias("duration_seconds"), F.lit("x").alias("played_at_local"),
        F.to_date(F.from_utc_timestamp("played_at", "UTC")).alias("play_date"),
    )
    history_io.append_history(full, path)


def _times(df):
    return sorted((r.user_id, r.t) for r in df.select("user_id", F.date_format(F.to_utc_timestamp("played_at", F.current_timezone()), "HH:mm:ss").alias("t")).collect())


def test_incremental_load_drops_replays_same_second_and_late(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    _stored(spark, path, [(1, "2024-01-11T10:00:00")])
    polled = "2024-01-11 11:00:00"
    feed = _feed(spark, [(1, 1, _ts(polled), [
        _item("2024-01-11T10:05:00.9Z", "a"),
        _item("2024-01-11T10:05:00.1Z", "b"),
        _item("2024-01-11T10:00:00.5Z", "c"),
        _item("2024-01-11T09:00:00.0Z", "d"),
        _item("junk", "e"),
        _item(None, "f"),
    ])])
    result = ingest.load_play_feed(spark, feed, _artists(spark), path)
    assert _times(result.added) == [(1, "10:05:00")]
    assert result.added.first().track_id == "id-a"
    assert result.rows_added == 1
    assert result.invalid_items == 2
    assert sorted(r.reason for r in result.rejected_items.collect()) == ["missing", "unparseable"]
    again = ingest.load_play_feed(spark, feed, _artists(spark), path, batch_id="another")
    assert again.rows_added == 0 and again.added.count() == 0
    # Without an id, the same polls are the same batch.
    again = ingest.load_play_feed(spark, feed, _artists(spark), path)
    assert again.rows_added == 0 and again.added.count() == 1
    assert history_io.read_history(spark, path).count() == 2


def test_keep_late_adds_old_plays_but_not_stored_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    _stored(spark, path, [(1, "2024-01-11T10:00:00")])
    feed = _feed(spark, [(1, 1, _ts("2024-01-11 11:00:00"), [
        _item("2024-01-11T10:05:00.9Z", "a"),
        _item("2024-01-11T10:05:00.1Z", "b"),
        _item("2024-01-11T10:00:00.5Z", "c"),
        _item("2024-01-11T09:00:00.0Z", "d"),
    ])])
    result = ingest.load_play_feed(spark, feed, _artists(spark), path, late="keep")
    assert _times(result.added) == [(1, "09:00:00"), (1, "10:05:00")]


def test_listeners_have_their_own_marks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    _stored(spark, path, [(1, "2024-01-11T10:00:00")])
    feed = _feed(spark, [(7, 2, _ts("2024-01-11 11:00:00"), [
        _item("2024-01-11T10:00:00Z", "a"), _item("2024-01-11T09:00:00Z", "b"),
    ])])
    result = ingest.load_play_feed(spark, feed, _artists(spark), path)
    assert _times(result.added) == [(2, "09:00:00"), (2, "10:00:00")]


def test_enrichment_uses_first_artist_and_its_genres(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    feed = _feed(spark, [(1, 1, _ts("2024-07-01 05:00:00"), [
        _item("2024-07-01T03:00:00.999Z", "a", artists=(("a2", "Y"), ("a1", "X")), ms=215999),
        _item("2024-07-01T02:00:00Z", "b", artists=()),
        _item("2024-07-01T01:00:00Z", "c", artists=(("zz", "Unknown"),)),
    ])])
    rows = {r.track_id: r for r in ingest.load_play_feed(spark, feed, _artists(spark), path).added.collect()}
    assert (rows["id-a"].artist_name, rows["id-a"].genres, rows["id-a"].duration_seconds) == ("Y", "rock, pop", 215)
    assert rows["id-a"].played_at_local == "2024-06-30 | 23:00:00"
    assert str(rows["id-a"].play_date) == "2024-07-01"
    assert (rows["id-b"].artist_id, rows["id-b"].artist_name, rows["id-b"].genres) == (None, None, "")
    assert (rows["id-c"].artist_name, rows["id-c"].genres) == ("Unknown", "")


def test_empty_batch_writes_nothing_and_succeeds(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    result = ingest.load_play_feed(spark, _feed(spark, []), _artists(spark), path)
    assert result.rows_added == 0
    assert history_io.read_history(spark, path).count() == 0


def test_retry_of_a_staged_batch_adds_the_rest(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    _stored(spark, path, [(1, "2024-01-11T10:00:00")])
    feed = _feed(spark, [(1, 1, _ts("2024-01-11 12:00:00"), [
        _item("2024-01-11T11:00:00Z", "a"), _item("2024-01-11T10:30:00Z", "b"),
    ])])
    first = ingest.load_play_feed(spark, feed, _artists(spark), path, batch_id="b1")
    assert first.rows_added == 2
    # A replay of the same batch id reuses the staged rows and adds nothing more.
    again = ingest.load_play_feed(spark, feed, _artists(spark), path, batch_id="b1")
    assert again.rows_added == 0 and again.added.count() == 2
    assert history_io.read_history(spark, path).count() == 3


def test_per_poll_loads_raise_the_mark_poll_by_poll(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    feed = _feed(spark, [
        (1, 1, _ts("2024-01-11 12:00:00"), [_item("2024-01-11T11:00:00Z", "a")]),
        (2, 1, _ts("2024-01-11 13:00:00"), [_item("2024-01-11T12:30:00Z", "b"), _item("2024-01-11T10:30:00Z", "c")]),
    ])
    whole = ingest.load_play_feed(spark, feed, _artists(spark), os.path.join(scratch_dir, "h1"))
    assert _times(whole.added) == [(1, "10:30:00"), (1, "11:00:00"), (1, "12:30:00")]
    polls = ingest.load_play_feed(spark, feed, _artists(spark), path, per_poll=True)
    assert _times(polls.added) == [(1, "11:00:00"), (1, "12:30:00")]


def test_classification_and_marks(spark):
    history = spark.createDataFrame(
        [(1, "2024-01-11 10:00:00", "2024-01-11"), (1, "2024-01-10 10:00:00", "2024-01-10")],
        "user_id long, t string, d string",
    ).select("user_id", F.to_utc_timestamp(F.to_timestamp("t"), F.current_timezone()).alias("played_at"), F.to_date("d").alias("play_date"))
    plays = spark.createDataFrame(
        [(1, "2024-01-11 10:00:00", "2024-01-11"), (1, "2024-01-11 09:00:00", "2024-01-11"), (1, "2024-01-11 11:00:00", "2024-01-11")],
        "user_id long, t string, d string",
    ).select("user_id", F.to_utc_timestamp(F.to_timestamp("t"), F.current_timezone()).alias("played_at"), F.to_date("d").alias("play_date"))
    labels = sorted(r.status for r in incremental.classify_plays(plays, history).collect())
    assert labels == ["late", "new", "replayed"]
    marks = incremental.latest_play(history).collect()
    assert marks[0].stored_plays == 2


def _ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_a_load_computes_its_items_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    polls = [(1, 1, datetime(2024, 12, 5, tzinfo=timezone.utc), [_item("2024-12-04T10:00:00Z"), _item("2024-12-04T11:00:00Z"), _item("yesterday")])]
    items = feed_ops.as_feed_items(feed_ops.scan_play_feed(_feed(spark, polls)))
    result = ingest.load_items(spark, items.withColumn("played_at_text", counted("played_at_text")), _artists(spark), os.path.join(scratch_dir, "history"))
    assert (result.rows_added, result.invalid_items, read.value) == (2, 1, 3)


def test_history_files_are_small(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    _stored(spark, path, [(1, "2024-12-04T10:00:00")])
    files = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert {pq.ParquetFile(name).metadata.row_group(0).column(0).compression for name in files} == {"ZSTD"}
