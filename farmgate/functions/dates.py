"""Column expressions for date and timestamp parsing and calendar month arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    month,
    replace,
    reverse,
    split,
    trunc,
    when,
    year,
)

from farmgate.functions.text import strip

# Bulletin date formats: day/month/year, day-month-year, month/year and year-month-day.
_YEAR_LAST_PATTERN = r"\A(\d\d?/\d\d?/|\d\d?-\d\d?-|\d\d?/)(?!0000)\d{4}\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_date(text: Column) -> Column:
    """Parse the four bulletin date formats, returning null for other formats and invalid dates.

    A missing day defaults to the first of the month. The text is rearranged into ISO order and cast
    once, because trying Spark's formatters in turn would throw for every non-matching format.
    """
    trimmed = strip(text)
    parts = split(replace(trimmed, lit("/"), lit("-")), "-")
    iso_text = when(trimmed.rlike(_YEAR_LAST_PATTERN), array_join(reverse(parts), "-"))
    return iso_text.when(trimmed.rlike(_YEAR_FIRST_PATTERN), trimmed).try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with no time zone and up to six fractional digits, or return null."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal, ignoring the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_before(timestamp: Column, cutoff: date) -> Column:
    """Return whether a ``timestamp_ntz`` is earlier than ``cutoff``. Null inputs return false."""
    return timestamp.isNotNull() & (timestamp < timestamp_ntz_literal(cutoff))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of the month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, for calendar month differences."""
    return year(date_col) * 12 + month(date_col) - 1


def year_month(date_col: Column) -> Column:
    """Return a date as a ``yyyyMM`` integer, such as 202403, or 0 if it is null."""
    return coalesce(year(date_col) * 100 + month(date_col), lit(0))
