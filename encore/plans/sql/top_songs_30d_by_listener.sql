-- Per listener, the 5 most played (artist, title) pairs of the trailing window, with plays and time.
WITH totals AS (
  SELECT user_id, artist_name, track_name, count(*)::BIGINT AS streams,
         sum(duration_seconds)::BIGINT AS total_time
  FROM listening_history
  WHERE played_at >= TIMESTAMPTZ '2024-12-01 05:00:00+00'
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streams DESC,
         artist_name ASC NULLS LAST, track_name ASC NULLS LAST)::INTEGER AS rank
  FROM totals
)
SELECT user_id, rank, artist_name, track_name, streams, total_time,
       CASE WHEN total_time IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', total_time // 3600, (total_time % 3600) // 60, total_time % 60) END AS total_time_hms
FROM ranked WHERE rank <= 5
