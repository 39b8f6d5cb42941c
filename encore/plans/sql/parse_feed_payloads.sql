-- One row per item of every accepted poll response body.
WITH polls AS (
  SELECT * FROM feed_payloads QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
), accepted AS (
  SELECT poll_id, user_id, received_at,
         from_json(json_extract(body, '$.items'),
           '[{"played_at":"VARCHAR","track":{"id":"VARCHAR","name":"VARCHAR","duration_ms":"BIGINT","artists":[{"id":"VARCHAR","name":"VARCHAR"}]}}]') AS items
  FROM polls
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.items') = 'ARRAY'
), items AS (
  SELECT poll_id, user_id, received_at, r.i::INTEGER AS item_pos, items[r.i + 1] AS item
  FROM accepted, range(len(items)) AS r(i)
)
SELECT poll_id, user_id, received_at, item_pos, item.played_at AS played_at,
       item.track.id AS track_id, item.track.name AS track_name, item.track.duration_ms AS duration_ms,
       list_transform(item.track.artists, lambda a: a.id) AS artist_ids,
       list_transform(item.track.artists, lambda a: a.name) AS artist_names
FROM items
