-- Each listener's 100 newest plays.
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC)::INTEGER AS rank
    FROM listening_history) WHERE rank <= 100
)
SELECT rank, user_id, played_at, track_id, track_name, artist_id, artist_name, genres, duration_seconds, played_at_local, play_date FROM recent
