"""The command-line runner lists every job with its summary."""

from datetime import datetime, timedelta, timezone

from encore import __main__ as cli
from encore.plans import ingest
from encore.sources import tables

from encore.__main__ import JOBS, main


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(JOBS)
    assert any(line.startswith("top_songs ") and "top 50" in line for line in lines)


def test_reports_end_now_unless_told_otherwise():
    year_end = datetime(2024, 12, 31, tzinfo=timezone.utc)
    assert cli.report_time("top_songs_30d", year_end) == {"as_of": year_end}
    assert abs(datetime.now(timezone.utc) - cli.report_time("top_songs_30d", None)["as_of"]) < timedelta(minutes=1)
    assert cli.report_time("top_songs", year_end) == {}


def test_batch_names_follow_the_polls(spark, sf001):
    feed = tables.play_feed(spark, sf001)
    assert ingest.batch_name(feed) == ingest.batch_name(feed.repartition(3))
    assert ingest.batch_name(feed) != ingest.batch_name(feed.where("poll_id % 2 = 0"))
