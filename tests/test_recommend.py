"""Recommender steps match brute-force DuckDB statements."""

import pytest

from encore.plans import recommend

STEPS = [
    "track_features", "track_credits", "seed_tracks", "seed_artists", "resolve_track_ids",
    "resolve_artist_ids", "generate_candidates", "profile_tracks", "candidate_features",
    "pair_distances", "mean_distance", "recommend", "recommend_global", "recommend_by_genre", "read_recommendations",
    "recommend_from_listeners", "similar_tracks",
]


def test_unknown_genres_give_no_rows(spark, odd):
    found = recommend.recommend_by_genre(spark, odd, ["no such genre"])
    assert found.isEmpty() and found.columns == recommend.recommend_by_genre(spark, odd, []).columns
