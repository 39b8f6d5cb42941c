-- Plays imported from old tables that hold one row per listener and local play time.
WITH old AS (
  SELECT user_id, track_name, artist_name, genres, duration_seconds, played_at_local,
         strptime(played_at_local, '%Y-%m-%d | %H:%M:%S') AS wall
  FROM listening_history QUALIFY row_number() OVER (PARTITION BY user_id, played_at_local ORDER BY played_at) = 1
), timed AS (
  SELECT *, timezone('US/Eastern', wall) AS some_time,
         CASE WHEN timezone('US/Eastern', some_time - INTERVAL 1 HOUR) = wall THEN some_time - INTERVAL 1 HOUR ELSE some_time END AS played_at
  FROM old
), lookup AS (
  SELECT c.track_name, a.artist_name, min(c.track_id) AS track_id, arg_min(c.artist_ids[1], c.track_id) AS artist_id
  FROM (SELECT DISTINCT track_id, track_name, artist_ids FROM tracks) c JOIN artists a ON a.artist_id = c.artist_ids[1]
  GROUP BY c.track_name, a.artist_name
)
SELECT t.user_id, t.played_at, l.track_id, t.track_name, l.artist_id, t.artist_name, t.genres, t.duration_seconds,
       t.played_at_local, timezone('UTC', t.played_at)::DATE AS play_date
FROM timed t LEFT JOIN lookup l ON l.track_name = t.track_name AND l.artist_name = t.artist_name
