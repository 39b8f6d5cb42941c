-- Per listener, the top 5 artists by listening time in the trailing window.
WITH totals AS (
  SELECT user_id, artist_name, sum(duration_seconds)::BIGINT AS total_time,
         count(*)::BIGINT AS streams
  FROM listening_history
  WHERE played_at >= TIMESTAMPTZ '2024-12-01 05:00:00+00'
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_time DESC NULLS LAST,
         artist_name ASC NULLS LAST)::INTEGER AS rank
  FROM totals
)
SELECT user_id, rank, artist_name, total_time, streams,
       CASE WHEN total_time IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', total_time // 3600, (total_time % 3600) // 60, total_time % 60) END AS total_time_hms
FROM ranked WHERE rank <= 5
