"""String cleaning expressions for a scraped company list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_substr,
    replace,
    substring_index,
    trim,
)

from quotemill.functions.columns import as_column


def normalize_header(header: Column | str) -> Column:
    """Lowercase a header and replace spaces with underscores."""
    return replace(lower(as_column(header)), lit(" "), lit("_"))


def normalize_ticker(symbol: Column | str) -> Column:
    """Convert a share class suffix to the quote feed's format: ``ABC.B`` becomes ``ABC-B``."""
    return replace(as_column(symbol), lit("."), lit("-"))


def extract_leading_year(text: Column | str) -> Column:
    """Extract the leading four-digit year, or null if there is none: ``1987 (1950)`` becomes 1987."""
    return regexp_substr(as_column(text), lit("^[0-9]{4}")).cast("int")


def extract_region(address: Column | str) -> Column:
    """Extract the region from ``Town, Region``: the text after the last comma and space, or else the whole string."""
    return substring_index(as_column(address), ", ", -1)


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    text = as_column(text)
    return text.isNull() | (trim(text) == "")
