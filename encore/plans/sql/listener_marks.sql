-- Each listener's newest play and number of plays after the batch load.
SELECT user_id, max(played_at) AS latest_played_at, count(*) AS stored_plays
FROM (SELECT user_id, played_at FROM listening_history UNION ALL SELECT user_id, played_at FROM {{ingest_plays}})
GROUP BY user_id
