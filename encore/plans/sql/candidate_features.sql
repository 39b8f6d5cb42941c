-- Candidates with complete features, title and credits.
{{> recommender_steps}}
SELECT user_id, track_id, track_name, artist_name, danceability, energy, valence, tempo, liveness FROM cand_feats
