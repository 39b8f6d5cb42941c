"""Play-time parsing and time-zone rendering.

Every expression here gives the same answer whatever the session time zone:
instants are handled as epoch seconds, zone offsets come from
``from_utc_timestamp`` and dates from ``date_from_unix_date``.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polled play times: UTC ISO-8601 with an optional 1-6 digit fraction and a
# literal upper-case Z. Anything else, including surrounding white space,
# another offset or a lower-case z, is invalid.
PLAYED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"

DEFAULT_ZONE = "US/Eastern"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def played_at_is_valid(text: Column | str) -> Column:
    """True when the text is well formed and names a real date-time."""
    return parse_played_at(text).isNotNull()


def parse_played_at(text: Column | str) -> Column:
    """The UTC instant of a polled play time, truncated to the second.

    Null for null, malformed or impossible values (Feb 30, hour 24, ...).
    The fraction is checked by the pattern and then dropped, so plays in the
    same second share one key.
    """
    text = _col(text)
    whole_seconds = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    parsed = F.try_to_timestamp(whole_seconds, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(PLAYED_AT_PATTERN), parsed)


def _epoch_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, the history's partition value."""
    return _epoch_date(F.unix_seconds(_col(ts)))


def local_month_and_hour(ts: Column | str, zone: str = DEFAULT_ZONE) -> tuple[Column, Column]:
    """First day of the month and hour of the day of the wall time in ``zone``."""
    local = F.unix_seconds(F.from_utc_timestamp(_col(ts), zone))
    month = F.trunc(_epoch_date(local), "month")
    return month, F.floor(F.pmod(local, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def local_wall_text(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` as ``yyyy-MM-dd | HH:mm:ss``.

    Daylight saving applies; two instants in a repeated autumn hour give the
    same text, which is why the history is keyed on the instant instead.
    """
    local = F.unix_seconds(F.from_utc_timestamp(_col(ts), zone))
    day_start = F.floor(local / SECONDS_PER_DAY) * SECONDS_PER_DAY
    of_day = local - day_start
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(of_day / 3600),
        F.floor((of_day % 3600) / 60),
        of_day % 60,
    )
    return F.concat(_epoch_date(local).cast("string"), F.lit(" | "), clock)


def parse_wall_text(text: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The instant of a wall time in ``zone``, written as ``local_wall_text``
    does. In the hour that autumn repeats it is the first one. Null for other
    text, impossible dates and times that spring skips."""
    text = _col(text)
    digits = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 14, 8), F.lit("Z"))
    wall = F.try_to_timestamp(digits, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    instant = F.to_utc_timestamp(wall, zone)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \| \d{2}:\d{2}:\d{2}\z") & (F.from_utc_timestamp(instant, zone) == wall), instant)


def as_utc(moment: datetime) -> datetime:
    """An aware UTC datetime; naive values are taken to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def window_cutoff(as_of: datetime, days: int = 30, zone: str = DEFAULT_ZONE, exact: bool = False) -> datetime:
    """Start of the trailing window, as an aware UTC datetime.

    ``exact=True`` gives the instant ``days`` before ``as_of``. Otherwise the
    window starts at local midnight (in ``zone``) of the UTC date of that
    instant, the way the dashboard has always counted "the last 30 days".
    """
    start = as_utc(as_of) - timedelta(days=days)
    if exact:
        return start
    midnight = datetime.combine(start.date(), time(0, 0), ZoneInfo(zone))
    return midnight.astimezone(timezone.utc)


def timestamp_literal(moment: datetime) -> Column:
    """A session-independent timestamp literal; folds to a constant, so a
    comparison against it is pushed down to the Parquet scan."""
    utc = as_utc(moment)
    micros = int((utc - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))
