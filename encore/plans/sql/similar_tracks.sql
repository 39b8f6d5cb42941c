-- Every catalog track's 10 closest others by audio features.
WITH f AS (
  SELECT track_id, danceability AS a, energy AS b, valence AS c, tempo AS d, liveness AS e FROM audio_features
  WHERE track_id IN (SELECT track_id FROM tracks) AND isfinite(danceability) AND isfinite(energy) AND isfinite(valence) AND isfinite(tempo) AND isfinite(liveness)
),
pairs AS (
  SELECT x.track_id, y.track_id AS similar_track_id,
         round(sqrt((x.a - y.a) * (x.a - y.a) + (x.b - y.b) * (x.b - y.b) + (x.c - y.c) * (x.c - y.c) + (x.d - y.d) * (x.d - y.d) + (x.e - y.e) * (x.e - y.e)), 9) AS distance
  FROM f x JOIN f y ON x.track_id <> y.track_id
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY distance, similar_track_id)::INTEGER AS rank, similar_track_id, distance
FROM pairs QUALIFY rank <= 10
