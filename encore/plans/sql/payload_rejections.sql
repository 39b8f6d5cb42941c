-- Rejected poll responses per reason, with bodies and listeners affected.
WITH polls AS (
  SELECT * FROM feed_payloads QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
), classified AS (
  SELECT user_id,
         CASE WHEN body IS NULL THEN 'missing'
              WHEN trim(body) = '' THEN 'empty'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(body, '$.items') IS NULL OR json_type(body, '$.items') = 'NULL' THEN 'no_items'
              WHEN json_type(body, '$.items') <> 'ARRAY' THEN 'malformed'
         END AS reason
  FROM polls
)
SELECT reason, count(*)::BIGINT AS bodies, count(DISTINCT user_id)::BIGINT AS listeners
FROM classified WHERE reason IS NOT NULL GROUP BY reason
