-- Seed titles mapped to the smallest matching catalog id.
{{> recommender_steps}}
SELECT user_id, track_name, track_id FROM rt
