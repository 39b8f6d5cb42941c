-- The top 25 artists by listening time.
WITH totals AS (
  SELECT artist_name, sum(duration_seconds)::BIGINT AS total_time,
         count(*)::BIGINT AS streams
  FROM listening_history
  
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_time DESC NULLS LAST,
         artist_name ASC NULLS LAST)::INTEGER AS rank
  FROM totals
)
SELECT rank, artist_name, total_time, streams,
       CASE WHEN total_time IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', total_time // 3600, (total_time % 3600) // 60, total_time % 60) END AS total_time_hms
FROM ranked WHERE rank <= 25
