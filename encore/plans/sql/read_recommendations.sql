-- The stored ranking as displayed: song, artist, similarity.
{{> recommender_steps}}
SELECT user_id, rank, track_id, track_name AS song, artist_name AS artist, average_distance AS similarity FROM ranked
