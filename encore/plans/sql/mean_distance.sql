-- Mean distance of each candidate to the profile tracks with features.
{{> recommender_steps}}
SELECT user_id, track_id, profile_size, average_distance FROM means
