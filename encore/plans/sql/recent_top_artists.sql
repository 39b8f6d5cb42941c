-- Top 5 artist_name among the listener's 100 latest plays.
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC)::INTEGER AS rank
    FROM listening_history) WHERE rank <= 100
), counts AS (
  SELECT user_id, artist_name, count(*)::BIGINT AS streams FROM recent WHERE artist_name IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streams DESC, artist_name ASC NULLS LAST)::INTEGER AS r FROM counts
)
SELECT user_id, r AS rank, artist_name, streams FROM ranked WHERE r <= 5
