-- Per polled listener, the plays one batch load of the whole feed adds.
WITH polls AS (
  SELECT * FROM play_feed QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
), items AS (
  SELECT poll_id, user_id, polled_at, r.i::INTEGER AS item_pos, items[r.i + 1] AS item
  FROM polls, range(len(items)) AS r(i)
), parsed AS (
  SELECT poll_id, user_id, polled_at, item_pos, item.played_at AS played_at_text,
         item.track.id AS track_id, item.track.name AS track_name,
         item.track.duration_ms AS duration_ms, item.track.artists AS artists,
         CASE WHEN regexp_full_match(item.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
              THEN timezone('UTC', try_strptime(left(item.played_at, 19), '%Y-%m-%dT%H:%M:%S')) END AS played_at
  FROM items
), marks AS (
  SELECT user_id, max(played_at) AS mark FROM listening_history GROUP BY user_id
), firsts AS (
  SELECT * FROM parsed WHERE played_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, played_at ORDER BY polled_at, poll_id, item_pos) = 1
), added AS (
  SELECT f.* FROM firsts f LEFT JOIN marks m USING (user_id)
  WHERE (m.mark IS NULL OR f.played_at > m.mark)
    AND NOT EXISTS (SELECT 1 FROM listening_history h WHERE h.user_id = f.user_id AND h.played_at = f.played_at)
), listeners AS (SELECT DISTINCT user_id FROM play_feed)
SELECT l.user_id, (SELECT count(*) FROM added a WHERE a.user_id = l.user_id)::BIGINT AS inserted
FROM listeners l
