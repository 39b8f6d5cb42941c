-- Plays and listening time per listener and song after the streaming load.
SELECT user_id, artist_name, track_name, count(*) AS streams, sum(duration_seconds)::BIGINT AS total_time, max(played_at) AS last_played_at
FROM (SELECT * FROM listening_history UNION ALL BY NAME SELECT * FROM {{stream_ingest}})
GROUP BY user_id, artist_name, track_name
