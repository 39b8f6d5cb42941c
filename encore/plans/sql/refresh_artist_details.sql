-- Stored plays whose artist has another name or other genres in the catalog, with the current ones.
SELECT h.user_id, h.played_at, h.artist_id, a.artist_name, a.genres
FROM listening_history h
JOIN (SELECT artist_id, artist_name, coalesce(array_to_string(genres, ', '), '') AS genres FROM artists) a USING (artist_id)
WHERE (h.artist_name, h.genres) IS DISTINCT FROM (a.artist_name, a.genres)
