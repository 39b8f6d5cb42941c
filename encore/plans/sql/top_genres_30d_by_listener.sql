-- Per listener, the top 5 genre strings by plays in the trailing window.
WITH counts AS (
  SELECT user_id, genres, count(*)::BIGINT AS streams
  FROM listening_history
  WHERE played_at >= TIMESTAMPTZ '2024-12-01 05:00:00+00'
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streams DESC, genres ASC NULLS LAST)::INTEGER AS rank
  FROM counts
)
SELECT user_id, rank, genres, streams FROM ranked WHERE rank <= 5
