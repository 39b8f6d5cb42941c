"""Raw poll responses: body validation, quarantine reasons and item parsing.

The bodies below are made up for the test; several are deliberately broken.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from encore import schemas
from encore.plans import ingest

NOW = datetime(2024, 12, 27, tzinfo=timezone.utc)

GOOD = '{"items": [{"played_at": "2024-12-26T10:00:00.123Z", "context": null, "track": {"id": "t1", "name": "Caf\\u00e9", "duration_ms": 1000, "explicit": false, "artists": [{"id": "a1", "name": "X", "type": "artist"}, {"id": null, "name": "Y"}]}}, {"played_at": "2024-12-26T09:00:00Z", "track": {"id": "t2", "name": "Café"}}], "limit": 50, "next": null}'
EMPTY_ITEMS = '{"items": [], "limit": 50}'
ERROR = '{"error": {"status": 429, "message": "rate limited"}}'
TRUNCATED = '{"items": [{"played_at": "2024-12-26T10:00:00Z", "track": {"id": "t1"'
NOT_AN_OBJECT = '[{"items": []}]'
ITEMS_NOT_ARRAY = '{"items": {"played_at": "x"}}'


def _raw(spark, bodies):
    rows = [(i + 1, 7, NOW, body) for i, body in enumerate(bodies)]
    rows.append((1, 7, NOW, bodies[0]))
    return spark.createDataFrame(rows, schemas.FEED_PAYLOADS)


def test_bodies_are_validated_and_items_parsed(spark, scratch_dir):
    raw = _raw(spark, [GOOD, EMPTY_ITEMS, ERROR, TRUNCATED, NOT_AN_OBJECT, ITEMS_NOT_ARRAY, "", None])
    parsed = ingest.parse_payload_table(spark, raw, os.path.join(scratch_dir, "quarantine"))
    assert (parsed.accepted_bodies, parsed.rejected_bodies) == (2, 6)
    reasons = {r.poll_id: r.reason for r in parsed.rejected.collect()}
    assert reasons == {3: "no_items", 4: "malformed", 5: "malformed", 6: "malformed", 7: "empty", 8: "missing"}
    items = sorted(parsed.items.collect(), key=lambda r: r.item_pos)
    assert [(r.poll_id, r.item_pos, r.track_id) for r in items] == [(1, 0, "t1"), (1, 1, "t2")]
    assert items[0].track_name == items[1].track_name == "Café"
    assert items[0].artist_ids == ["a1", None] and items[0].artist_names == ["X", "Y"]
    assert items[1].artist_ids is None and items[1].duration_ms is None


def test_payload_load_quarantines_and_appends(spark, scratch_dir):
    history = os.path.join(scratch_dir, "history")
    artists = spark.createDataFrame([("a1", "X", ["pop"])], schemas.ARTISTS)
    result = ingest.load_payloads(spark, _raw(spark, [GOOD, ERROR]), artists, history)
    assert result.rows_added == 2
    assert [r.reason for r in result.rejected_bodies.collect()] == ["no_items"]
    rows = {r.track_id: r for r in result.added.collect()}
    assert (rows["t1"].artist_id, rows["t1"].genres) == ("a1", "pop")
    assert (rows["t2"].artist_id, rows["t2"].genres) == (None, "")


def test_a_badly_typed_field_costs_only_itself(spark, scratch_dir):
    body = (
        '{"items": [{"played_at": "2024-12-26T10:00:00Z", "track": {"id": "t1", "name": "A", "duration_ms": 1000.5}},'
        ' {"played_at": "2024-12-26T09:00:00Z", "track": {"id": "t2", "duration_ms": "x", "artists": {"id": "a"}}},'
        ' {"played_at": "2024-12-26T08:00:00Z", "track": "lost"}, "odd", null,'
        ' {"played_at": "2024-12-26T07:00:00Z", "track": {"id": "t3", "duration_ms": 7, "artists": []}}]}'
    )
    parsed = ingest.parse_payload_table(spark, _raw(spark, [body]), os.path.join(scratch_dir, "quarantine"))
    items = {r.item_pos: r for r in parsed.items.collect()}
    assert [items[n].track_id for n in range(6)] == ["t1", "t2", None, None, None, "t3"]
    assert [items[n].duration_ms for n in range(6)] == [None] * 5 + [7]
    assert items[5].artist_ids == [] and items[1].artist_ids is None
    assert items[2].played_at == "2024-12-26T08:00:00Z"


def test_anything_but_one_json_object_is_malformed(spark, scratch_dir):
    bodies = [EMPTY_ITEMS + " junk", EMPTY_ITEMS + "]", EMPTY_ITEMS + "}", EMPTY_ITEMS + EMPTY_ITEMS, EMPTY_ITEMS + "], [1", "{'items': []}", '{"items": [], "limit": NaN}']
    parsed = ingest.parse_payload_table(spark, _raw(spark, bodies), os.path.join(scratch_dir, "quarantine"))
    assert {r.poll_id: r.reason for r in parsed.rejected.collect()} == {n: "malformed" for n in range(1, len(bodies) + 1)}
