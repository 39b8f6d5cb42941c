-- Plays without a track id, filled by an exact title and first-artist-name match.
WITH cat AS (SELECT DISTINCT track_id, track_name, artist_ids FROM tracks),
lookup AS (
  SELECT c.track_name, a.artist_name, min(c.track_id) AS track_id, arg_min(c.artist_ids[1], c.track_id) AS first_artist
  FROM cat c JOIN artists a ON a.artist_id = c.artist_ids[1]
  GROUP BY c.track_name, a.artist_name
)
SELECT h.user_id, h.played_at, coalesce(h.track_id, l.track_id) AS track_id,
       coalesce(h.artist_id, l.first_artist) AS artist_id
FROM listening_history h LEFT JOIN lookup l ON l.track_name = h.track_name AND l.artist_name = h.artist_name
WHERE h.track_id IS NULL
