"""Recommender operators on hand-made and random catalogs.

Candidate generation prunes by genre groups; a Python brute force over
every (listener, track) pair checks that the pruning never changes the
top-k, with a small k so that cut-offs and ties are exercised.
"""

from __future__ import annotations

import random

import pytest

from encore import schemas
from encore.operators import candidates, catalog, reports, similarity


def _features(spark, rows):
    return spark.createDataFrame(rows, schemas.AUDIO_FEATURES)


def test_mean_of_distances_not_centroid(spark):
    profile = _features(spark, [("p1", 0.0, 0.0, 0.0, 100.0, 0.0), ("p2", 0.0, 0.0, 0.0, 110.0, 0.0)])
    cands = _features(spark, [
        ("c1", 0.0, 0.0, 0.0, 105.0, 0.0), ("c2", 1.0, 1.0, 1.0, 100.0, 1.0), ("c3", 0.0, 0.0, 0.0, 120.0, 0.0),
    ])
    means = similarity.mean_distance(similarity.pair_distances(cands, profile))
    got = {r.track_id: (round(r.average_distance, 5), r.profile_size) for r in means.collect()}
    assert got == {"c1": (5.0, 2), "c2": (6.09902, 2), "c3": (15.0, 2)}


def test_incomplete_feature_records_are_dropped(spark):
    rows = [("a", 1.0, 1.0, 1.0, 1.0, 1.0), ("b", None, 1.0, 1.0, 1.0, 1.0), ("c", None, None, None, None, None)]
    assert [r.track_id for r in catalog.track_features(_features(spark, rows)).collect()] == ["a"]


def _history(spark, rows):
    return spark.createDataFrame(rows, "user_id long, artist_name string, track_name string, duration_seconds long")


def test_time_against_plays_and_namesakes(spark):
    plays = [(1, "X", "a", 60)] * 3 + [(1, "Y", "b", 600)]
    h = _history(spark, plays)
    assert reports.top_artists(h, 1).first().artist_name == "Y"
    assert reports.count_top(h, ["artist_name"], 1).first().artist_name == "X"
    songs = [(1, "X", "Intro", 1)] * 2 + [(1, "Y", "Intro", 1)] * 2 + [(1, "Z", "Solo", 1)] * 3
    h = _history(spark, songs)
    assert reports.top_songs(h, 1).first().track_name == "Solo"
    first_title = reports.count_top(h, ["track_name"], 1).first()
    assert (first_title.track_name, first_title.play_count) == ("Intro", 4)


def test_track_credits_in_order_skipping_unknown(spark):
    tracks = spark.createDataFrame(
        [("t1", "A", ["a2", "zz", "a1"], 1), ("t2", "B", [], 1), ("t1", "A", ["a2", "zz", "a1"], 1)], schemas.TRACKS
    )
    artists = spark.createDataFrame([("a1", "X", []), ("a2", "Y", ["pop"])], schemas.ARTISTS)
    got = {r.track_id: r.artist_name for r in catalog.track_credits(catalog.distinct_tracks(tracks), artists).collect()}
    assert got == {"t1": "Y, X", "t2": ""}


def _brute_force(tracks, artist_genres, seeds, k):
    out = {}
    for user, seed_ids in seeds.items():
        tags = {f"artist:{a}" for a in seed_ids} | {f"genre:{g}" for a in seed_ids for g in artist_genres.get(a, [])}
        scored = []
        for tid, ids in tracks.items():
            ttags = {f"artist:{a}" for a in ids} | {f"genre:{g}" for a in ids for g in artist_genres.get(a, [])}
            score = len(tags & ttags)
            if score > 0:
                scored.append((-score, tid))
        out[user] = [(tid, -neg) for neg, tid in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("seed,k,prolific", [(1, 4, False), (2, 3, False), (3, 2, False), (4, 5, False), (5, 1, False), (6, 3, True), (7, 5, True)])
def test_candidates_match_brute_force(spark, seed, k, prolific):
    rng = random.Random(seed)
    genres = [f"g{i}" for i in range(8)]
    artist_ids = [f"a{i:02d}" for i in range(30)]
    artist_genres = {a: rng.sample(genres, rng.randint(0, 3)) for a in artist_ids[:26]}
    tracks = {}
    for i in range(150):
        credits = rng.sample(artist_ids, rng.randint(1, 2))
        if prolific and rng.random() < 0.6:
            # One artist credited on most tracks, alone or with others.
            credits = ["a00"] + [a for a in credits if a != "a00"][: rng.randint(0, 1)]
        tracks[f"t{i:03d}"] = credits
    seeds = {u: rng.sample(artist_ids, rng.randint(1, 3)) for u in range(1, 9)}
    if prolific:
        seeds[1] = ["a00"] + [a for a in seeds[1] if a != "a00"][:1]

    tracks_df = spark.createDataFrame([(t, t, ids, 1) for t, ids in tracks.items()], schemas.TRACKS)
    artists_df = spark.createDataFrame([(a, a, g) for a, g in artist_genres.items()], schemas.ARTISTS)
    resolved_artists = spark.createDataFrame([(u, a) for u, ids in seeds.items() for a in ids], "user_id long, artist_id string")
    resolved_tracks = spark.createDataFrame([], "user_id long, track_id string")
    got = candidates.generate_candidates(resolved_tracks, resolved_artists, tracks_df, artists_df, ("user_id",), k)
    actual = {}
    for r in got.orderBy("user_id", "rank").collect():
        actual.setdefault(r.user_id, []).append((r.track_id, r.score))
    expected = {u: v for u, v in _brute_force(tracks, artist_genres, seeds, k).items() if v}
    assert actual == expected


def test_profile_counts_only_known_tracks(spark):
    h = spark.createDataFrame(
        [(1, "t1"), (1, "t1"), (1, None), (1, None), (1, None), (1, "t2")], "user_id long, track_id string"
    )
    rows = similarity.profile_tracks(h, 5, ("user_id",)).orderBy("rank").collect()
    assert [(r.track_id, r.play_count) for r in rows] == [("t1", 2), ("t2", 1)]


def test_listeners_with_enough_close_groups_meet_no_others(spark):
    close = [["g0", "g1", "g2", f"x{i:02d}"] for i in range(5)]
    far = [["g0", f"y{i:03d}"] for i in range(200)]
    groups = spark.createDataFrame(
        [("-".join(g), f"t{i:03d}", g) for i, g in enumerate(far + close)], "genre_set string, first_track string, group_genres array<string>"
    )
    listeners = spark.createDataFrame([(1, ["g2", "g0", "g1"]), (2, ["g0"]), (3, [])], "user_id long, seed_genres array<string>")
    met = {(r.user_id, r.genre_set) for r in candidates.genre_group_matches(listeners, groups, ("user_id",), 5).collect()}
    assert met == {(1, "-".join(g)) for g in close} | {(2, "-".join(g)) for g in far[:5]}


def test_only_the_best_of_many_close_groups_are_paired(spark, monkeypatch):
    monkeypatch.setattr(candidates, "LISTENERS_AT_ONCE", 2)
    monkeypatch.setattr(candidates, "GROUPS_AT_ONCE", 40)
    rng = random.Random(11)
    names = [f"g{i}" for i in range(9)]
    groups = {f"t{i:03d}": ["g0", "g1", "g2", *rng.sample(names[3:], rng.randint(0, 4)), f"x{i}"] for i in range(150)}
    listeners = {1: ["g0", "g1", "g2"], 2: names, 3: ["g7"], 4: ["none"], 5: [], 6: ["g3", "x9"]}
    met = candidates.genre_group_matches(
        spark.createDataFrame(list(listeners.items()), "user_id long, seed_genres array<string>"),
        spark.createDataFrame([(f"s{t}", t, g) for t, g in groups.items()], "genre_set string, first_track string, group_genres array<string>"),
        ("user_id",), 4,
    )
    best = lambda seeds: sorted((-len({*seeds} & {*g}), t) for t, g in groups.items() if {*seeds} & {*g})[:4]
    assert sorted((r.user_id, -r.score, r.first_track) for r in met.collect()) == [(u, *b) for u, seeds in listeners.items() for b in best(seeds)]
