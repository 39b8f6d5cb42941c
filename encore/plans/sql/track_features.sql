-- Complete five-value audio feature records.
SELECT track_id, danceability, energy, valence, tempo, liveness FROM audio_features WHERE danceability IS NOT NULL AND energy IS NOT NULL AND valence IS NOT NULL AND tempo IS NOT NULL AND liveness IS NOT NULL
