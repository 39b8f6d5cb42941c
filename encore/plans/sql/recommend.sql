-- Per listener, candidates ranked by mean distance, closest first.
{{> recommender_steps}}
SELECT user_id, rank, track_id, track_name, artist_name, average_distance FROM ranked
