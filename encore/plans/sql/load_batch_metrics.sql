-- Figures of the streaming load of poll responses per 90 minutes of their arrival.
WITH polls AS (
  SELECT *, body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY' AS accepted
  FROM feed_payloads QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
), added AS (
  SELECT poll_id, count(*) AS n FROM {{payloads_added_by_poll}} GROUP BY poll_id
), invalid AS (
  SELECT poll_id, count(*) AS n FROM {{parse_feed_payloads}}
  WHERE NOT coalesce(regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
                   AND try_strptime(left(played_at, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)
  GROUP BY poll_id
)
SELECT to_timestamp(floor(epoch(received_at) / 5400) * 5400) AS batch_start,
       coalesce(sum(added.n), 0)::BIGINT AS rows_added, coalesce(sum(invalid.n), 0)::BIGINT AS invalid_items,
       count(*) FILTER (accepted IS NOT TRUE) AS rejected_bodies
FROM polls LEFT JOIN added USING (poll_id) LEFT JOIN invalid USING (poll_id)
GROUP BY batch_start
