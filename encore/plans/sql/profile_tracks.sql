-- Per listener, the 50 most played track ids.
{{> recommender_steps}}
SELECT user_id, rank, track_id, play_count FROM prof
