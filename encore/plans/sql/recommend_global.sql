-- The recommender with the whole table as one listener.
WITH h AS (SELECT * FROM (SELECT 0::BIGINT AS user_id, * EXCLUDE (user_id) FROM listening_history)),
cat AS (SELECT DISTINCT track_id, track_name, artist_ids FROM tracks),
feats AS (
  SELECT track_id, danceability::DOUBLE AS danceability, energy::DOUBLE AS energy, valence::DOUBLE AS valence, tempo::DOUBLE AS tempo, liveness::DOUBLE AS liveness FROM audio_features
  WHERE danceability IS NOT NULL AND energy IS NOT NULL AND valence IS NOT NULL AND tempo IS NOT NULL AND liveness IS NOT NULL
),
st AS (
  SELECT * FROM (
    SELECT user_id, track_name, count(*)::BIGINT AS play_count,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_name ASC NULLS LAST)::INTEGER AS rank
    FROM h GROUP BY user_id, track_name) WHERE rank <= 5
),
sa AS (
  SELECT * FROM (
    SELECT user_id, artist_name, count(*)::BIGINT AS play_count,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_name ASC NULLS LAST)::INTEGER AS rank
    FROM h GROUP BY user_id, artist_name) WHERE rank <= 5
),
rt AS (
  SELECT s.user_id, s.track_name, min(c.track_id) AS track_id
  FROM st s JOIN cat c ON lower(regexp_replace(c.track_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.track_name, '^\s+|\s+$', '', 'g'))
  GROUP BY s.user_id, s.track_name
),
ra AS (
  SELECT s.user_id, s.artist_name, min(a.artist_id) AS artist_id
  FROM sa s JOIN artists a ON lower(regexp_replace(a.artist_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.artist_name, '^\s+|\s+$', '', 'g'))
  WHERE s.artist_name IS NOT NULL
  GROUP BY s.user_id, s.artist_name
),
seed_ids AS (
  SELECT user_id, artist_id FROM ra
  UNION SELECT rt.user_id, unnest(c.artist_ids) AS artist_id FROM rt JOIN cat c USING (track_id)
),
seed_tags AS (
  SELECT DISTINCT user_id, tag FROM (
    SELECT user_id, 'artist:' || artist_id AS tag FROM seed_ids
    UNION ALL SELECT s.user_id, 'genre:' || unnest(a.genres) AS tag FROM seed_ids s JOIN artists a USING (artist_id)
  ) WHERE tag IS NOT NULL
),
credited AS (SELECT track_id, unnest(artist_ids) AS artist_id FROM cat),
track_tags AS (
  SELECT DISTINCT track_id, tag FROM (
    SELECT track_id, 'artist:' || artist_id AS tag FROM credited
    UNION ALL SELECT c.track_id, 'genre:' || unnest(a.genres) AS tag FROM credited c JOIN artists a USING (artist_id)
  ) WHERE tag IS NOT NULL
),
scores AS (
  SELECT s.user_id, t.track_id, count(*)::BIGINT AS score
  FROM seed_tags s JOIN track_tags t USING (tag) GROUP BY s.user_id, t.track_id
),
cands AS (
  SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INTEGER AS rank,
           track_id, score FROM scores) WHERE rank <= 50
),
positions AS (
  SELECT track_id, unnest(artist_ids) AS artist_id, unnest(range(len(artist_ids))) AS pos FROM cat
),
credits AS (
  SELECT c.track_id, c.track_name,
         coalesce(string_agg(a.artist_name, ', ' ORDER BY p.pos), '') AS artist_name
  FROM cat c LEFT JOIN positions p USING (track_id) LEFT JOIN artists a ON a.artist_id = p.artist_id
  GROUP BY c.track_id, c.track_name
),
prof AS (
  SELECT * FROM (
    SELECT user_id, track_id, count(*)::BIGINT AS play_count,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id)::INTEGER AS rank
    FROM h WHERE track_id IS NOT NULL GROUP BY user_id, track_id) WHERE rank <= 50
),
cand_feats AS (
  SELECT c.user_id, c.track_id, cr.track_name, cr.artist_name, f.danceability, f.energy, f.valence, f.tempo, f.liveness
  FROM cands c JOIN feats f USING (track_id) JOIN credits cr USING (track_id)
),
pairs AS (
  SELECT c.user_id, c.track_id AS candidate_id, p.track_id AS profile_id,
         sqrt((c.danceability - fp.danceability) * (c.danceability - fp.danceability) + (c.energy - fp.energy) * (c.energy - fp.energy) + (c.valence - fp.valence) * (c.valence - fp.valence) + (c.tempo - fp.tempo) * (c.tempo - fp.tempo) + (c.liveness - fp.liveness) * (c.liveness - fp.liveness)) AS distance
  FROM cand_feats c JOIN prof p ON p.user_id = c.user_id JOIN feats fp ON fp.track_id = p.track_id
),
means AS (
  SELECT user_id, candidate_id AS track_id, count(*)::INTEGER AS profile_size, avg(distance) AS average_distance
  FROM pairs GROUP BY user_id, candidate_id
),
ranked AS (
  SELECT m.user_id, row_number() OVER (PARTITION BY m.user_id ORDER BY m.average_distance, m.track_id)::INTEGER AS rank,
         m.track_id, c.track_name, c.artist_name, m.average_distance
  FROM means m JOIN cand_feats c USING (user_id, track_id)
)
SELECT rank, track_id, track_name, artist_name, average_distance FROM ranked
