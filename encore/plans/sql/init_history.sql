-- The history after creating it if absent: the stored rows, unchanged.
SELECT user_id, played_at, track_id, track_name, artist_id, artist_name, genres, duration_seconds, played_at_local, play_date FROM listening_history
