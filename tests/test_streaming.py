"""Streaming loads resume after a restart without losing or repeating rows,
and give the same rows however polls are split into micro-batches."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from encore import schemas
from encore.plans import ingest
from encore.sources import history as history_io
from encore.streaming import ingest as streams


def _ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _item(played_at, track):
    return (played_at, ("id-" + track, "Song " + track, 180000, [("a1", "X")]))


POLLS = [
    (1, 1, _ts("2024-01-11 12:00:00"), [_item("2024-01-11T11:00:00Z", "a"), _item("2024-01-11T10:00:00Z", "b")]),
    (2, 1, _ts("2024-01-11 13:00:00"), [_item("2024-01-11T12:30:00Z", "c"), _item("2024-01-11T10:30:00Z", "d")]),
    (2, 1, _ts("2024-01-11 13:00:00"), [_item("2024-01-11T12:30:00Z", "c"), _item("2024-01-11T10:30:00Z", "d")]),
    (3, 2, _ts("2024-01-11 13:30:00"), [_item("2024-01-11T13:00:00Z", "e"), _item("bad", "f")]),
    (4, 1, _ts("2024-01-11 15:00:00"), [_item("2024-01-11T14:00:00.5Z", "g"), _item("2024-01-11T14:00:00.1Z", "h"), _item("2024-01-11T12:30:00Z", "c")]),
]


def _land(spark, landing, polls):
    spark.createDataFrame(polls, schemas.PLAY_FEED).coalesce(1).write.mode("append").parquet(landing)


def _artists(spark):
    return spark.createDataFrame([("a1", "X", ["pop"])], schemas.ARTISTS)


def _keys(df):
    rows = df.select("user_id", F.unix_seconds("played_at").alias("s"), "track_id").collect()
    return sorted((r.user_id, r.s, r.track_id) for r in rows)


def _run(load):
    load.query.awaitTermination()
    assert load.query.exception() is None


def test_stream_restart_matches_one_batch_per_poll(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    history = os.path.join(scratch_dir, "history")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _land(spark, landing, POLLS[:2])
    _land(spark, landing, POLLS[2:3])
    first = streams.start_ingest(spark, landing, _artists(spark), history, checkpoint, trigger="available_now", max_files_per_trigger=1)
    _run(first)
    before = history_io.read_history(spark, history).count()
    _land(spark, landing, POLLS[3:])
    second = streams.start_ingest(spark, landing, _artists(spark), history, checkpoint, trigger="available_now", max_files_per_trigger=1)
    _run(second)

    expected_path = os.path.join(scratch_dir, "expected_history")
    whole = ingest.load_play_feed(spark, spark.createDataFrame(POLLS, schemas.PLAY_FEED), _artists(spark), expected_path, per_poll=True)
    expected = _keys(whole.added)
    assert _keys(second.added(spark)) == expected
    assert _keys(history_io.read_history(spark, history)) == expected
    assert before == 3
    assert [r.track_id for r in second.added(spark).orderBy("played_at").collect()] == ["id-b", "id-a", "id-c", "id-e", "id-g"]
    metrics = second.batch_metrics(spark)
    assert metrics.agg(F.sum("rows_added")).first()[0] == 5
    assert metrics.agg(F.sum("invalid_items")).first()[0] == 1

    third = streams.start_ingest(spark, landing, _artists(spark), history, checkpoint, trigger="available_now", max_files_per_trigger=1)
    _run(third)
    assert history_io.read_history(spark, history).count() == 5


def test_stream_keeps_latest_play_state_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    history = os.path.join(scratch_dir, "history")
    history_io.init_history(spark, history)
    output = os.path.join(scratch_dir, "marks")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _land(spark, landing, POLLS[:3])
    _run(streams.start_latest_play(spark, landing, history, output, checkpoint, trigger="available_now"))
    _land(spark, landing, POLLS[3:])
    marks = streams.start_latest_play(spark, landing, history, output, checkpoint, trigger="available_now")
    _run(marks)
    got = {r.user_id: r.latest_played_at for r in marks.latest(spark).select("user_id", F.unix_seconds("latest_played_at").alias("latest_played_at")).collect()}
    assert got == {1: int(_ts("2024-01-11 14:00:00").timestamp()), 2: int(_ts("2024-01-11 13:00:00").timestamp())}


def test_payload_stream_skips_redelivered_polls_across_restarts(spark, scratch_dir):
    # Poll response bodies made up for the test; poll 3 is deliberately truncated.
    body = '{"items": [{"played_at": "2024-01-11T10:00:00Z", "track": {"id": "t%d", "name": "N"}}]}'
    first = [(1, 7, _ts("2024-01-11 11:00:00"), body % 1), (3, 7, _ts("2024-01-11 11:30:00"), '{"items": [')]
    second = [first[0], first[1], (2, 8, _ts("2024-01-12 09:00:00"), body % 2)]
    landing = os.path.join(scratch_dir, "landing")
    output = os.path.join(scratch_dir, "parsed")
    spark.createDataFrame(first, schemas.FEED_PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
    _run(streams.start_payload_parsing(spark, landing, output, trigger="available_now"))
    spark.createDataFrame(second, schemas.FEED_PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
    parsed = streams.start_payload_parsing(spark, landing, output, trigger="available_now")
    _run(parsed)
    assert sorted((r.poll_id, r.track_id) for r in parsed.items(spark).collect()) == [(1, "t1"), (2, "t2")]
    assert [(r.poll_id, r.reason) for r in parsed.rejected(spark).collect()] == [(3, "malformed")]
