"""Helpers for dates, validity intervals and run timestamps.

Periods arrive and are stored as ``yyyy-MM-dd`` strings, which sort chronologically. Interval bounds
are inclusive. Timestamps are interpreted as UTC regardless of the session time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName, as_column

DateLike = dt.date | str

# Sentinel end date for a version that is still current.
OPEN_END_DATE = "9999-12-31"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def to_iso_date(day: DateLike) -> str:
    """Format a date as ``yyyy-MM-dd``. Raise ``ValueError`` for an invalid date string."""
    return dt.date.fromisoformat(str(day)).isoformat()


def date_literal(day: DateLike) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{to_iso_date(day)}'")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def as_date(text: ColumnOrName) -> Column:
    """Cast a validated period string to a date.

    Uses ``try_cast`` because the optimizer may evaluate the cast before the validation.
    """
    return as_column(text).try_cast("date")


def coalesce_open_end(end_date: ColumnOrName) -> Column:
    """Replace a null end date string, which marks an open version, with ``OPEN_END_DATE``."""
    return F.coalesce(end_date, F.lit(OPEN_END_DATE))


def end_date_from_next_start(next_start: ColumnOrName) -> Column:
    """Return the day before the next version starts, or ``OPEN_END_DATE`` if there is none."""
    return F.coalesce(F.date_sub(next_start, 1), date_literal(OPEN_END_DATE))


def month_label(day: ColumnOrName) -> Column:
    """Return ``yyyy-MM`` for a date or period string, and ``undated`` for anything else."""
    month = F.substring(as_column(day).cast("string"), 1, 7)
    return F.when(month.contains("-") & F.isnotnull(as_date(month)), month).otherwise(
        "undated"
    )


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def timestamp_literal(ts: dt.datetime) -> Column:
    """Return a timestamp literal truncated to seconds. Naive datetimes are treated as UTC."""
    aware_ts = ts.replace(microsecond=0, tzinfo=ts.tzinfo or dt.timezone.utc)
    return F.lit(aware_ts.isoformat()).cast("timestamp")


def utc_now() -> dt.datetime:
    """Return the current UTC time, used as the default run time for jobs."""
    return dt.datetime.now(dt.timezone.utc)
