-- Per listener, the 5 most played titles.
{{> recommender_steps}}
SELECT user_id, rank, track_name, play_count FROM st
