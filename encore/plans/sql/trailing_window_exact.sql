-- Plays from exactly 30 days before the report time onwards.
SELECT user_id, played_at, track_id, track_name, artist_id, artist_name, genres, duration_seconds, played_at_local, play_date FROM listening_history WHERE played_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
