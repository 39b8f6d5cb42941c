-- Rows the streaming load appends: each poll loads alone, in poll order, after the
-- stored history and the earlier polls, so the listener's mark rises poll by poll.
SELECT * EXCLUDE (poll_id) FROM {{stream_added_by_poll}}
