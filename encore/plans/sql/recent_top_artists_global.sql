-- Top 5 artist_name among the whole table's 100 latest plays.
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY played_at DESC, user_id ASC)::INTEGER AS rank
    FROM listening_history) WHERE rank <= 100
), counts AS (
  SELECT artist_name, count(*)::BIGINT AS streams FROM recent WHERE artist_name IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY streams DESC, artist_name ASC NULLS LAST)::INTEGER AS r FROM counts
)
SELECT r AS rank, artist_name, streams FROM ranked WHERE r <= 5
