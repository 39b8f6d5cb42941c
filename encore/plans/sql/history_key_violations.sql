-- Listener-seconds held by more than one stored row.
SELECT user_id, played_at, count(*)::BIGINT AS copies
FROM listening_history GROUP BY user_id, played_at HAVING count(*) > 1
