-- By poll, rows the streaming load of poll responses appends, each poll after the earlier ones.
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
  SELECT poll_id, user_id, received_at AS polled_at, r.i::INTEGER AS item_pos, items[r.i + 1] AS item
  FROM accepted, range(len(items)) AS r(i)
), parsed AS (
  SELECT poll_id, user_id, polled_at, item_pos, item.played_at AS played_at_text,
         item.track.id AS track_id, item.track.name AS track_name,
         item.track.duration_ms AS duration_ms, item.track.artists AS artists,
         CASE WHEN regexp_full_match(item.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
              THEN timezone('UTC', try_strptime(left(item.played_at, 19), '%Y-%m-%dT%H:%M:%S')) END AS played_at
  FROM items
), flat AS (
  SELECT p.poll_id, p.item_pos, p.user_id, p.played_at, p.track_id, p.track_name,
         p.artists[1].id AS artist_id, p.artists[1].name AS artist_name,
         coalesce(array_to_string(a.genres, ', '), '') AS genres,
         floor(p.duration_ms / 1000)::BIGINT AS duration_seconds,
         strftime(timezone('US/Eastern', p.played_at), '%Y-%m-%d | %H:%M:%S') AS played_at_local,
         timezone('UTC', p.played_at)::DATE AS play_date,
         p.polled_at, p.played_at_text
  FROM parsed p LEFT JOIN artists a ON a.artist_id = p.artists[1].id
  WHERE p.played_at IS NOT NULL
), marks AS (
  SELECT user_id, max(played_at) AS mark FROM listening_history GROUP BY user_id
), firsts AS (
  SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY poll_id, played_at ORDER BY item_pos) = 1
), poll_newest AS (
  SELECT user_id, poll_id, polled_at, max(played_at) AS newest FROM flat GROUP BY user_id, poll_id, polled_at
), earlier AS (
  SELECT poll_id, max(newest) OVER (PARTITION BY user_id ORDER BY polled_at, poll_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mark
  FROM poll_newest
)
SELECT f.poll_id, user_id, played_at, track_id, track_name, artist_id, artist_name, genres, duration_seconds, played_at_local, play_date FROM firsts f JOIN earlier e USING (poll_id) LEFT JOIN marks m USING (user_id)
WHERE (coalesce(greatest(m.mark, e.earlier_mark), m.mark, e.earlier_mark) IS NULL
       OR f.played_at > coalesce(greatest(m.mark, e.earlier_mark), m.mark, e.earlier_mark))
  AND NOT EXISTS (SELECT 1 FROM listening_history h WHERE h.user_id = f.user_id AND h.played_at = f.played_at)
