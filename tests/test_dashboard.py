"""The dashboard job returns all ten tables, consistent with the reports."""

from pyspark.sql import functions as F

from encore.plans import dashboard, reports


def test_dashboard_has_ten_labelled_tables(spark, sf001):
    report = dashboard.listening_report(spark, sf001)
    counts = {r["report"]: r["n"] for r in report.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts) == set(dashboard.TABS)
    # All tables are made from what was stored; none reads the history again.
    assert not any("listening_history" in file for file in report.inputFiles())
    assert counts["recent_plays"] == 100
    assert counts["top_songs"] == 50
    assert counts["top_artists"] == 25
    assert {"Artist", "Song", "Genre", "Streams", "Time Listened", "Similarity"} <= set(report.columns)
    top = report.where(F.col("report") == "top_songs").orderBy("rank").first()
    expected = reports.top_songs(spark, sf001).orderBy("rank").first()
    assert (top["Artist"], top["Song"], top["Streams"]) == (expected["artist_name"], expected["track_name"], expected["streams"])


def test_dashboard_per_listener_matches_per_listener_reports(spark, sf001):
    report = dashboard.listening_report_by_listener(spark, sf001)
    assert set(r["report"] for r in report.select("report").distinct().collect()) == set(dashboard.TABS)
    mine = report.where(F.col("report") == "top_artists").select("user_id", "rank", "Artist", "Streams")
    expected = reports.top_artists_by_listener(spark, sf001).select("user_id", "rank", "artist_name", "streams")
    assert sorted(mine.collect()) == sorted(expected.collect())
    recent = report.where(F.col("report") == "recent_plays").groupBy("user_id").count()
    assert recent.agg(F.max("count")).first()[0] <= 100
