-- The 100 newest plays of the whole table.
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY played_at DESC, user_id ASC)::INTEGER AS rank
    FROM listening_history) WHERE rank <= 100
)
SELECT rank, user_id, played_at, track_id, track_name, artist_id, artist_name, genres, duration_seconds, played_at_local, play_date FROM recent
