-- Every catalog track with its credited artist names in credit order.
{{> recommender_steps}}
SELECT track_id, track_name, artist_name FROM credits
