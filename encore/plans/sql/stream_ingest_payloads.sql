-- Rows the streaming load of poll responses appends, each poll after the earlier ones.
SELECT * EXCLUDE (poll_id) FROM {{payloads_added_by_poll}}
