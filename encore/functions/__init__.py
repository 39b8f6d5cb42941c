"""Column expressions: pure, JVM-side functions used by the operators."""

from encore.functions.text import join_credits, join_genres, match_key
from encore.functions.time import (
    local_wall_text,
    parse_played_at,
    played_at_is_valid,
    utc_date,
    window_cutoff,
)
from encore.functions.units import ms_to_seconds, seconds_to_hms
from encore.functions.vectors import euclidean_distance

__all__ = [
    "euclidean_distance",
    "join_credits",
    "join_genres",
    "local_wall_text",
    "match_key",
    "ms_to_seconds",
    "parse_played_at",
    "played_at_is_valid",
    "seconds_to_hms",
    "utc_date",
    "window_cutoff",
]
