"""Approximate aggregations using fixed-size sketches, for when an exact result would shuffle the whole table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from quotemill.functions.dates import utc_day
from quotemill.operators.trades import DEFAULT_STRATEGY, Strategy, generate_signals

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.04% of the total row count.
TRACKED_TICKERS = 10_000
# Per-task frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 64
# The rank error of a quantile is at most the inverse of this.
QUANTILE_ACCURACY = 1_000


def approx_daily_distinct_counts(quotes: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct ticker and bar counts per ``fetch_day``."""

    def build_distinct_count_sql(*columns: str) -> str:
        not_null_condition = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        hash_expr = f"if({not_null_condition}, xxhash64({', '.join(columns)}), NULL)"
        return (
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))"
        )

    return quotes.groupBy(utc_day("fetched_at").alias("fetch_day")).agg(
        expr("count(*) AS n_rows"),
        expr(f"{build_distinct_count_sql('ticker')} AS approx_tickers"),
        expr(f"{build_distinct_count_sql('ticker', 'date')} AS approx_bars"),
    )


def find_frequent_tickers(quotes: DataFrame, min_fraction: float = 0.004) -> DataFrame:
    """Find tickers estimated to account for at least ``min_fraction`` of rows with a non-null ticker, in one pass."""
    valid_quotes = quotes.filter("ticker IS NOT NULL").withColumn(
        "merge_group", spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches = valid_quotes.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(ticker, {TRACKED_TICKERS}) AS sketch"),
        expr("count(*) AS n_rows"),
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_TICKERS}) AS sketch"),
        expr("sum(n_rows) AS total_rows"),
    )
    # At most 1 / min_fraction tickers can qualify. Request twice as many to allow for overestimates.
    n_candidates = min(math.ceil(2 / min_fraction), TRACKED_TICKERS)
    return (
        merged_sketch.selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {n_candidates}))"
        )
        .filter(col("count") >= min_fraction * col("total_rows"))
        .selectExpr("item AS ticker", "count AS approx_rows", "total_rows")
    )


def estimate_required_capital(
    scores: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Estimate required capital per model and threshold from the approximate 75th percentile of daily trade counts."""
    daily_counts = (
        generate_signals(scores, strategy)
        .groupBy("model_name", "threshold", "date")
        .count()
    )
    summary = daily_counts.groupBy("model_name", "threshold").agg(
        expr("count(*) AS n_days"),
        expr("avg(count) AS avg_daily_trades"),
        expr(f"percentile_approx(count, 0.75, {QUANTILE_ACCURACY}) AS approx_q75"),
    )
    return summary.withColumn(
        "estimated_capital", col("approx_q75") * strategy.capital_per_daily_trade
    )
