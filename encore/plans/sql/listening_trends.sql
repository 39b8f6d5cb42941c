-- Plays and listening time per listener, month and hour of US/Eastern wall time.
SELECT user_id, date_trunc('month', timezone('US/Eastern', played_at))::DATE AS month,
       hour(timezone('US/Eastern', played_at))::INTEGER AS hour,
       count(*) AS streams, sum(duration_seconds)::BIGINT AS total_time
FROM listening_history GROUP BY ALL
