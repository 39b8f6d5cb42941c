-- Per listener, the 50 tracks sharing most tags with the seed artists (brute force).
{{> recommender_steps}}
SELECT user_id, rank, track_id, score FROM cands
