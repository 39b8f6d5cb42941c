-- All steps of the recommender, to select from.
{{> recommender_seeds}}
cands AS (
  SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INTEGER AS rank,
           track_id, score FROM scores) WHERE rank <= 50
),
{{> recommender_ranking}}
