-- Unheard tracks that share listeners with each listener's 50 most played ones.
WITH profile AS (
  SELECT user_id, track_id FROM listening_history WHERE track_id IS NOT NULL GROUP BY user_id, track_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id) <= 50
),
known AS (SELECT * FROM profile WHERE track_id IN (SELECT track_id FROM tracks)),
sizes AS (SELECT track_id, count(*) AS n FROM known GROUP BY ALL),
near AS (
  SELECT a.track_id, b.track_id AS near_id, (count(*) / sqrt(any_value(sa.n) * any_value(sb.n)))::DECIMAL(24, 12) AS likeness
  FROM known a JOIN known b ON a.user_id = b.user_id AND a.track_id <> b.track_id
  JOIN sizes sa ON sa.track_id = a.track_id JOIN sizes sb ON sb.track_id = b.track_id
  GROUP BY a.track_id, b.track_id HAVING count(*) >= 2
  QUALIFY row_number() OVER (PARTITION BY a.track_id ORDER BY likeness DESC, near_id) <= 50
),
best AS (
  SELECT user_id, near_id AS track_id, sum(likeness) AS score FROM profile JOIN near USING (track_id)
  WHERE (user_id, near_id) NOT IN (SELECT (user_id, track_id) FROM listening_history WHERE track_id IS NOT NULL)
  GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INTEGER AS rank, track_id, track_name, score::DOUBLE AS score
FROM best JOIN (SELECT DISTINCT track_id, track_name FROM tracks) USING (track_id)
QUALIFY rank <= 50
