-- The recommender with only tracks of the entered genres as candidates.
{{> recommender_seeds}}
entered AS (SELECT unnest(['rock', 'jazz']) AS genre),
eligible AS (SELECT DISTINCT c.track_id FROM credited c JOIN artists a USING (artist_id) JOIN entered e ON list_contains(a.genres, e.genre)),
tags AS (SELECT user_id, tag FROM seed_tags UNION SELECT u.user_id, 'genre:' || genre FROM (SELECT DISTINCT user_id FROM h) u, entered),
cands AS (
  SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id)::INTEGER AS rank, track_id, count(*)::BIGINT AS score
    FROM tags JOIN track_tags USING (tag) JOIN eligible USING (track_id) GROUP BY user_id, track_id) WHERE rank <= 50
),
{{> recommender_ranking}}
SELECT user_id, rank, track_id, track_name, artist_name, average_distance FROM ranked
