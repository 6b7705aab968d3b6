"""Date expressions for booking text.

Booking exports carry check-in and check-out as free text. Only a four-digit
year, a one- or two-digit month and a one- or two-digit day joined by hyphens
that name a real calendar day count as a date; everything else is NULL. The
checks are plain Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

# Shape of a valid date text: yyyy-M-d with one or two digits for month and day.
# ``\z`` anchors at the very end, so a trailing newline does not pass.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Label used when a booking has no usable check-in year.
UNKNOWN_YEAR = "Unknown"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_date_text(c: Column | str) -> Column:
    """True when the text has the yyyy-M-d shape (the calendar check comes later)."""
    return _as_column(c).rlike(DATE_TEXT_PATTERN)


def parse_date_text(c: Column | str) -> Column:
    """Parse yyyy-M-d text into a DATE; other text, impossible days and NULL give NULL.

    ``try_to_date`` resolves strictly, so 2015-02-30 and month 13 become NULL
    instead of raising under ANSI mode.
    """
    c = _as_column(c)
    return F.when(is_date_text(c), F.try_to_date(c, "yyyy-M-d"))


def invalid_date_text(c: Column | str) -> Column:
    """True when text is present but is not a valid date; NULL text is not invalid."""
    c = _as_column(c)
    return c.isNotNull() & parse_date_text(c).isNull()


def year_text(d: Column | str) -> Column:
    """Calendar year of a DATE as four-digit text (NULL for NULL)."""
    return F.lpad(F.year(_as_column(d)).cast("string"), 4, "0")


def year_label(c: Column | str, data_type=None) -> Column:
    """Year of a date, timestamp or date text as four-digit text, else ``Unknown``.

    ``data_type`` is the column's Spark type when known; text is parsed with
    :func:`parse_date_text`, dates and timestamps are used directly.
    """
    c = _as_column(c)
    if data_type is None or isinstance(data_type, StringType):
        d = parse_date_text(c)
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        d = c
    else:
        return F.lit(UNKNOWN_YEAR)
    return F.coalesce(year_text(d), F.lit(UNKNOWN_YEAR))


def search_time(c: Column | str = "date_time") -> Column:
    """A search time, ``yyyy-MM-dd HH:mm:ss``, as a point in time in UTC, whatever the session's zone; else NULL."""
    return F.try_to_timestamp(F.concat(_as_column(c), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def search_date(c: Column | str = "date_time") -> Column:
    """The date of a search time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(search_time(c)) / 86400).cast("int"))
