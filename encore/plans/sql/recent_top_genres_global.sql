-- Top 5 genres among the whole table's 100 latest plays.
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY played_at DESC, user_id ASC)::INTEGER AS rank
    FROM listening_history) WHERE rank <= 100
), counts AS (
  SELECT genres, count(*)::BIGINT AS streams FROM recent  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY streams DESC, genres ASC NULLS LAST)::INTEGER AS r FROM counts
)
SELECT r AS rank, genres, streams FROM ranked WHERE r <= 5
