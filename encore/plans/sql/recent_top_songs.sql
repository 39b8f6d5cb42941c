-- Top 5 songs among the listener's 100 latest plays, with time listened.
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC)::INTEGER AS rank
    FROM listening_history) WHERE rank <= 100
), totals AS (
  SELECT user_id, artist_name, track_name, count(*)::BIGINT AS streams, sum(duration_seconds)::BIGINT AS total_time
  FROM recent WHERE artist_name IS NOT NULL AND track_name IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streams DESC, artist_name, track_name)::INTEGER AS r FROM totals
)
SELECT user_id, r AS rank, artist_name, track_name, streams,
       CASE WHEN total_time IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', total_time // 3600, (total_time % 3600) // 60, total_time % 60) END AS total_time_hms
FROM ranked WHERE r <= 5
