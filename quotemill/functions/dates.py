"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    extract,
    lit,
    month,
    weekday,
    weekofyear,
    when,
    year,
)

from quotemill.functions.columns import as_column, quoted

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def _floor_micros_sql(col_name: str, unit_micros: int) -> str:
    micros = f"unix_micros({quoted(col_name)})"
    return f"({micros} - pmod({micros}, {unit_micros}))"


def utc_day(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int({_floor_micros_sql(col_name, MICROS_PER_DAY)} div {MICROS_PER_DAY}))"
    )


def utc_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    return expr(f"timestamp_micros({_floor_micros_sql(col_name, MICROS_PER_HOUR)})")


def format_iso_date(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return as_column(date).cast("string")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD`` string, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``weekday`` expressions, where Monday is 0."""
    date = as_column(date)
    return {"year": year(date), "month": month(date), "weekday": weekday(date)}


def iso_week(date: Column | str) -> Column:
    """Return the ISO 8601 week number."""
    return weekofyear(as_column(date))


def iso_year(date: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year."""
    return extract(lit("YEAROFWEEK"), as_column(date))
