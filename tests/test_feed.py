"""Feed scanning, validation, deduplication and batch figures."""

import pytest

from encore.plans import feed
from encore.plans.sql import statement
from tests.oracle import assert_same

FEED_JOBS = [
    "scan_play_feed", "rejected_feed_items", "flatten_plays", "dedupe_batch", "latest_play",
    "history_key_violations", "scan_history", "classify_feed_items", "inserted_counts",
]


def test_parse_feed_payloads_matches_sql(spark, sf001, odd):
    from encore.plans import ingest

    for tables_dir in (sf001, odd):
        assert_same(ingest.parse_feed_payloads(spark, tables_dir), tables_dir, statement("parse_feed_payloads"))


def test_payload_rejections_match_sql(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        assert_same(feed.payload_rejections(spark, tables_dir), tables_dir, statement("payload_rejections"))
