"""Expressions for missing values, numeric parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from quotemill.functions.columns import as_column, quoted

DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null. Apply this before any comparison, because Spark orders NaN above every number."""
    return expr(f"nanvl({quoted(col_name)}, NULL)")


def fill_non_finite(col_name: str, fallback: int | None) -> Column:
    """Replace null, NaN and infinite values with ``fallback``, preserving the column type."""
    value = quoted(col_name)
    return expr(
        f"if(abs(double({value})) < double('inf'), {value}, {'NULL' if fallback is None else fallback})"
    )


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent. Return null for other strings, such as ``nan`` or ``-``."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse like `parse_number`, truncating towards zero. Plain integers keep full precision; overflow returns null."""
    text = as_column(text)
    truncated = parse_number(text).try_cast(data_type)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type)).otherwise(
        truncated
    )


def round_significant(col_name: str, digits: int = 6) -> Column:
    """Round to ``digits`` significant digits, using half-even rounding only for exact ties.

    The fast path scales and rounds. Values that scale to a tie, or are very large or small, fall back to decimal
    formatting, which uses the exact binary value, unlike ``bround``.
    """
    value, pattern = quoted(col_name), f"'0.{'#' * (digits - 1)}E0'"
    scale = f"pow(10, {digits - 1}D - floor(log10(abs({value}))))"
    scaled = f"{value} * {scale}"
    # The formatter only detects ties in whole numbers if they have an integer type. Formatted infinity casts to null.
    as_bigint = "try_cast(x AS BIGINT)"
    formatted = f"if(x = {as_bigint}, format_number({as_bigint}, {pattern}), format_number(x, {pattern}))"
    # A lambda keeps the rare fallback out of codegen; with ten columns, the generated code was too large to compile.
    exact = f"transform(array({value}), x -> coalesce(try_cast({formatted} AS DOUBLE), x))[0]"
    use_fast_path = (
        f"abs({scaled} - rint({scaled})) < 0.5 AND {scale} >= 1 AND {scale} <= 1e22"
    )
    return expr(f"if({use_fast_path}, rint({scaled}) / {scale}, {exact})")
