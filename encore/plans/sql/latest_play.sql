-- Newest stored play and stored play count per listener.
SELECT user_id, max(played_at) AS latest_played_at, count(*)::BIGINT AS stored_plays
FROM listening_history GROUP BY user_id
