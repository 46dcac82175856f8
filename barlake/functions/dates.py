"""Date parsing, calendar labels and date arithmetic."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_REFERENCE_MONDAY = dt.date(2001, 1, 1)


def matches_date_format(text: Column) -> Column:
    """Check that a string is exactly ``yyyy-MM-dd``, with no whitespace or time component."""
    return text.rlike(_ISO_DATE_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    return F.when(matches_date_format(text), text.try_cast("date"))


def format_date(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``, the format stored in bronze."""
    return date.cast("string")


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date)


def quarter_label(month: Column) -> Column:
    """Return ``Q1`` to ``Q4`` for months 1 to 12, and null otherwise."""
    return F.when(
        month.between(1, 12), F.concat(F.lit("Q"), F.ceil(month / 3).cast("string"))
    )


def period_label(year: Column, month: Column) -> Column:
    """Format a year and month as zero-padded ``YYYY-MM``."""
    return format_date(F.make_date(year, month, F.lit(1))).substr(1, 7)


def weekdays_between(earlier: Column, later: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (_weekdays_before(later) - _weekdays_before(F.date_add(earlier, 1))).cast(
        "int"
    )


def _weekdays_before(date: Column) -> Column:
    days = F.datediff(date, F.lit(_REFERENCE_MONDAY))
    return 5 * F.floor(days / 7) + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def to_timestamp_ntz(timestamp: dt.datetime) -> Column:
    """Return the wall-clock time as a ``timestamp_ntz``, regardless of the session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    parts = (F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))
    return F.make_timestamp_ntz(*parts)


def epoch_minutes(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole epoch minutes, regardless of the session time zone."""
    days = F.unix_date(time.cast("date")).cast("long")
    return 60 * (24 * days + F.hour(time)) + F.minute(time)
