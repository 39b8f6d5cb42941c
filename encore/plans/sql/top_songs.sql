-- The 50 most played (artist, title) pairs, with plays and time.
WITH totals AS (
  SELECT artist_name, track_name, count(*)::BIGINT AS streams,
         sum(duration_seconds)::BIGINT AS total_time
  FROM listening_history
  
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY streams DESC,
         artist_name ASC NULLS LAST, track_name ASC NULLS LAST)::INTEGER AS rank
  FROM totals
)
SELECT rank, artist_name, track_name, streams, total_time,
       CASE WHEN total_time IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', total_time // 3600, (total_time % 3600) // 60, total_time % 60) END AS total_time_hms
FROM ranked WHERE rank <= 50
