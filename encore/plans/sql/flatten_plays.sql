-- Every valid polled item as a history-shaped row.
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
)
SELECT poll_id, item_pos, user_id, played_at, track_id, track_name, artist_id, artist_name,
       genres, duration_seconds, played_at_local, play_date
FROM flat
