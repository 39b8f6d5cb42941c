-- Per polled listener: distinct polled plays that are replays, late or new; unusable items.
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
), keys AS (
  SELECT DISTINCT user_id, played_at FROM parsed WHERE played_at IS NOT NULL
), labelled AS (
  SELECT k.user_id,
         CASE WHEN EXISTS (SELECT 1 FROM listening_history h
                           WHERE h.user_id = k.user_id AND h.played_at = k.played_at) THEN 'replayed'
              WHEN k.played_at <= m.mark THEN 'late' ELSE 'new' END AS status
  FROM keys k LEFT JOIN marks m USING (user_id)
), counts AS (
  SELECT user_id, count(*) FILTER (WHERE status = 'replayed') AS replayed,
         count(*) FILTER (WHERE status = 'late') AS late,
         count(*) FILTER (WHERE status = 'new') AS new_plays
  FROM labelled GROUP BY user_id
), invalid AS (
  SELECT user_id, count(*) AS invalid FROM parsed WHERE played_at IS NULL GROUP BY user_id
), listeners AS (SELECT DISTINCT user_id FROM play_feed)
SELECT l.user_id, coalesce(c.replayed, 0)::BIGINT AS replayed, coalesce(c.late, 0)::BIGINT AS late,
       coalesce(c.new_plays, 0)::BIGINT AS new_plays, coalesce(i.invalid, 0)::BIGINT AS invalid
FROM listeners l LEFT JOIN counts c USING (user_id) LEFT JOIN invalid i USING (user_id)
