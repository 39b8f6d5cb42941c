-- Distance from each candidate to each profile track, both with features.
{{> recommender_steps}}
SELECT user_id, candidate_id, profile_id, distance FROM pairs
