-- From candidates to their ranking by distance.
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
