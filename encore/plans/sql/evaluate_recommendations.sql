-- The ranking from plays before December 2024, held against the plays since.
WITH listening_history AS (SELECT * FROM main.listening_history WHERE played_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
ranked AS {{recommend}},
later AS (
  SELECT DISTINCT user_id, track_id FROM main.listening_history
  WHERE played_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND track_id IS NOT NULL
),
known AS (SELECT DISTINCT user_id, track_id, true AS known FROM listening_history WHERE track_id IS NOT NULL),
hits AS (SELECT user_id, rank, known FROM ranked JOIN later USING (user_id, track_id) LEFT JOIN known USING (user_id, track_id))
SELECT user_id, count(*) AS recommended,
       (SELECT count(*) FROM later l WHERE l.user_id = r.user_id) AS later_tracks,
       (SELECT count(*) FROM hits t WHERE t.user_id = r.user_id) AS hits,
       (SELECT count(*) FROM hits t WHERE t.user_id = r.user_id AND known IS NULL) AS new_hits,
       (SELECT min(rank) FROM hits t WHERE t.user_id = r.user_id) AS first_hit_rank
FROM ranked r GROUP BY user_id
