-- Per listener, the 5 artist names with most plays.
{{> recommender_steps}}
SELECT user_id, rank, artist_name, play_count FROM sa
