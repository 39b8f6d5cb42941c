-- Seed artist names mapped to the smallest matching catalog id.
{{> recommender_steps}}
SELECT user_id, artist_name, artist_id FROM ra
