"""Text helpers: genre and credit strings, and the loose catalog match key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends before a catalog lookup: space, tab,
# line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE = " \t\n\u000b\f\r"


def join_genres(genres: Column | str) -> Column:
    """An artist's genres joined by ', ' in list order; '' for none or unknown."""
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.coalesce(F.array_join(genres, ", "), F.lit(""))


def join_credits(names: Column | str) -> Column:
    """Credited artist names joined by ', ' in credit order."""
    names = F.col(names) if isinstance(names, str) else names
    return F.array_join(names, ", ")


def match_key(text: Column | str) -> Column:
    """Title or name as matched against the catalog: outer white space
    removed and lower-cased; inner white space and Unicode form are kept."""
    text = F.col(text) if isinstance(text, str) else text
    return F.lower(F.trim(text, F.lit(_WHITE_SPACE)))
