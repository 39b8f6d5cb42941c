"""Likeness of tracks and unheard tracks equal a plain computation."""

from __future__ import annotations

import math
import random

from encore.operators.colistening import neighbouring_tracks, unheard_neighbours


def test_neighbours_and_unheard_tracks_match_brute_force(spark):
    rng = random.Random(3)
    plays = {u: set(rng.sample([f"t{i:02d}" for i in range(14)], 5)) | {f"only{u}"} for u in range(12)}
    profiles = spark.createDataFrame([(u, t) for u, tracks in plays.items() for t in tracks], "user_id long, track_id string")
    fans = {t: {u for u in plays if t in plays[u]} for t in set().union(*plays.values())}
    near = {}
    for t in fans:
        alike = [(-round(len(fans[t] & fans[o]) / math.sqrt(len(fans[t]) * len(fans[o])), 12), o) for o in fans if o != t and len(fans[t] & fans[o]) > 1]
        near[t] = [(o, -score) for score, o in sorted(alike)[:3]]
    found = neighbouring_tracks(profiles, 3)
    assert sorted((r.track_id, r.near_id, float(r.likeness)) for r in found.collect()) == sorted((t, *n) for t in near for n in near[t])

    new = {(r.user_id, r["rank"]): (r.track_id, round(float(r.score), 9)) for r in unheard_neighbours(profiles, profiles, found, 2).collect()}
    for u, tracks in plays.items():
        scores = {}
        for o, score in (n for t in tracks for n in near[t]):
            scores[o] = scores.get(o, 0) + score
        best = sorted((-round(score, 9), o) for o, score in scores.items() if o not in tracks)[:2]
        assert [new.get((u, i)) for i in (1, 2)] == ([(o, -score) for score, o in best] + [None, None])[:2]
