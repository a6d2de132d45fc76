"""Helpers to union DataFrames, deduplicate and filter by key, and compare row versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from quotemill.operators.ranking import first_per_group

# Maximum number of values in an IN filter.
MAX_FILTER_VALUES = 500
# Number of hash buckets for key ranges. Caps the broadcast size regardless of key cardinality.
RANGE_BUCKETS = 1 << 20


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_latest(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``. Nulls are treated as oldest.

    Each task deduplicates locally before the shuffle, so hot keys add no extra cost.
    """
    return first_per_group(
        df, key, [desc(name) for name in order_cols], 1, "_age"
    ).drop("_age")


def build_pushdown_filter(lookup: DataFrame, column: str) -> Column:
    """Build a pre-join filter that keeps at least the rows whose string ``column`` value occurs in ``lookup``.

    With few distinct values this is an IN predicate, which lets the scan skip non-matching row groups and pages.
    """
    values = lookup.select(column).dropna().distinct().take(MAX_FILTER_VALUES + 1)
    if not 0 < len(values) <= MAX_FILTER_VALUES:
        return lit(bool(values))
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for (value,) in values)
    return expr(f"{column} IN ({literals})")


def filter_by_key_ranges(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` for a join without shuffling it, keeping at least the rows whose key occurs in ``lookup``.

    For each value of the first key column, the other key columns must be within their min/max range in ``lookup``.
    This avoids comparing recently downloaded bars with a ticker's older history. Values in the same hash bucket
    share their ranges.
    """
    bucket_col, *range_cols = key
    if not range_cols:
        return df
    bucket = pmod(xxhash64(bucket_col), lit(RANGE_BUCKETS))
    bounds = (
        expr(f"{agg}({name}) AS _{agg}_{name}")
        for name in range_cols
        for agg in ("min", "max")
    )
    ranges = lookup.groupBy(bucket.alias("_bucket")).agg(*bounds)
    in_range = expr(
        " AND ".join(
            f"{name} BETWEEN _min_{name} AND _max_{name}" for name in range_cols
        )
    )
    return df.join(
        broadcast(ranges), (bucket == col("_bucket")) & in_range, "left_semi"
    )


def has_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in key))


def changed_fields(old_alias: str, new_alias: str, fields: Sequence[str]) -> Column:
    """Return the names of the ``fields`` that differ between two aliased tables, using null-safe equality."""
    diff_exprs = ", ".join(
        f"if({old_alias}.{field} <=> {new_alias}.{field}, array(), array('{field}'))"
        for field in fields
    )
    return expr(f"concat({diff_exprs})")
