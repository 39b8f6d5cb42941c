-- The top 5 genre strings by plays.
WITH counts AS (
  SELECT genres, count(*)::BIGINT AS streams
  FROM listening_history
  
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY streams DESC, genres ASC NULLS LAST)::INTEGER AS rank
  FROM counts
)
SELECT rank, genres, streams FROM ranked WHERE rank <= 5
