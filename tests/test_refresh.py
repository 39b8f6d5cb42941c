"""Refreshing what is stored: rankings, and artist details of stored plays."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import artist_details, evaluate, ingest, refresh
from encore.plans.recommend import Recommender
from encore.sources import compaction, rankings, summaries
from encore.sources import history as history_io

START = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def _plays(spark, *plays):
    """Plays of (listener, minute, song number), made up for the test; odd songs are by a2."""
    rows = []
    for user, minute, song in plays:
        at, artist = START + timedelta(minutes=minute), f"a{1 + song % 2}"
        rows.append((user, at, f"t{song}", f"Song {song}", artist, f"Old {artist}", "pop", 60, "", at.date()))
    return spark.createDataFrame(rows, schemas.HISTORY)


def _recommender(spark, history, shift=0.0):
    features = [(f"t{i}", 0.1, 0.2, 0.3, 100.0 + i + shift * (i % 3), 0.5) for i in range(8)]
    return Recommender(
        history=history,
        tracks=spark.createDataFrame([(f"t{i}", f"Song {i}", [f"a{1 + i % 2}"], 1) for i in range(8)], schemas.TRACKS),
        artists=spark.createDataFrame([("a1", "Old a1", ["pop"]), ("a2", "Old a2", ["rock"])], schemas.ARTISTS),
        features=spark.createDataFrame(features, schemas.AUDIO_FEATURES),
    )


def _by_listener(ranking):
    found = {}
    for row in ranking.orderBy("user_id", "rank").collect():
        found.setdefault(row.user_id, []).append((row.rank, row.track_id, round(row.average_distance, 6)))
    return found


def test_only_listeners_with_changed_plays_are_ranked_again(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "ranked")
    before = _plays(spark, (1, 0, 1), (2, 0, 2), (3, 0, 3))
    first = _by_listener(refresh.refresh_ranking(spark, _recommender(spark, before), root))
    assert set(first) == {1, 2, 3}

    # Listener 1 has a new play, 3 has none left, 4 is new. Other distances tell who was ranked again.
    after = _plays(spark, (1, 0, 1), (1, 5, 4), (2, 0, 2), (4, 0, 5))
    changed = _recommender(spark, after, shift=7.0)
    expected = _by_listener(changed.ranking)
    with monkeypatch.context() as patch:
        patch.setattr(rankings, "write_ranking", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh.refresh_ranking(spark, changed, root)
    assert _by_listener(rankings.read_ranking(spark, root, schemas.RANKING)) == first

    second = _by_listener(refresh.refresh_ranking(spark, changed, root))
    assert second == {1: expected[1], 2: first[2], 4: expected[4]} and first[2] != expected[2]
    newest = rankings.latest_version(spark, root)
    refresh.refresh_ranking(spark, changed, root)
    assert rankings.latest_version(spark, root) == newest
    assert _by_listener(refresh.refresh_ranking(spark, changed, root, everyone=True)) == expected


@pytest.mark.parametrize("stopped_at", [None, "switch", "totals"])
def test_artist_details_change_in_place(spark, scratch_dir, monkeypatch, stopped_at):
    path = os.path.join(scratch_dir, "history")
    plays = _plays(spark, (1, 0, 1), (1, 5, 2), (2, 0, 3), (2, 3000, 4), (3, 6000, 5))
    plays = plays.withColumn("artist_id", F.when(F.col("user_id") < 3, F.col("artist_id")))
    history_io.append_history(plays, path)
    ingest.keep_summary(spark, summaries.SONG_TOTALS, path)
    artists = spark.createDataFrame([("a2", "New a2", ["rock", "folk"]), ("a9", "X", None)], schemas.ARTISTS)
    if stopped_at:
        def stop(*_):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(*((compaction, "create_marker") if stopped_at == "switch" else (ingest, "keep_summary")), stop)
            with pytest.raises(RuntimeError):
                artist_details.refresh_artist_details(spark, path, artists)
    changed = artist_details.refresh_artist_details(spark, path, artists)
    assert changed.count() == (0 if stopped_at else 2)

    renamed = F.col("artist_id").eqNullSafe(F.lit("a2"))
    expected = plays.withColumns({
        "artist_name": F.when(renamed, "New a2").otherwise(F.col("artist_name")),
        "genres": F.when(renamed, "rock, folk").otherwise(F.col("genres")),
    })
    history = history_io.read_history(spark, path)
    rows = lambda table: sorted(map(tuple, table.select(*schemas.HISTORY_COLUMNS).collect()), key=str)
    assert rows(history) == rows(expected)
    names = {r.artist_name for r in summaries.read(spark, summaries.SONG_TOTALS, path).collect()}
    assert names == {"Old a1", "New a2", "Old a2"}  # the last is the play without an artist id
    assert artist_details.refresh_artist_details(spark, path, artists).isEmpty()


def test_later_plays_never_change_the_tested_ranking(spark):
    split = START + timedelta(minutes=60)
    recommender = _recommender(spark, _plays(spark, (1, 0, 1), (1, 90, 1), (1, 95, 3), (2, 0, 2), (3, 90, 2)))
    got = {r.user_id: r for r in evaluate.later_hits(recommender, split).collect()}
    ranked = _by_listener(replace(recommender, history=_plays(spark, (1, 0, 1), (2, 0, 2))).ranking)
    assert set(got) == {1, 2}
    assert got[1].recommended == len(ranked[1])
    assert (got[1].later_tracks, got[1].hits, got[1].new_hits) == (2, 2, 1)
    assert got[1].first_hit_rank == min(rank for rank, track, _ in ranked[1] if track in ("t1", "t3"))
    assert (got[2].later_tracks, got[2].hits, got[2].new_hits, got[2].first_hit_rank) == (0, 0, 0, None)
