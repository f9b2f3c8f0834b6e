"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, returning null for anything else.

    A plain cast is too lenient: it would also turn ``2020`` or ``2020-1-5`` into a date.
    """
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_period_index(timestamp: Column, hours: int) -> Column:
    """Return the index of the timestamp's `hours`-long period, counted from 1970-01-01 UTC."""
    return F.floor(F.unix_seconds(timestamp) / (hours * 3600))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(to_period_index(timestamp, 24).cast("int"))


def add_hours(timestamp: Column, hours: int) -> Column:
    """Add the given number of elapsed hours to the timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def to_month_index(date_col: Column) -> Column:
    """Convert a date to a sequential month index, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
