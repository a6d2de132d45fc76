"""Convert downloaded quotes to bars: cleaning, deduplication and change detection against stored data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from quotemill.functions.columns import quoted
from quotemill.functions.dates import utc_day
from quotemill.functions.numbers import nan_as_null
from quotemill.operators.keys import (
    changed_fields,
    has_key,
    deduplicate_latest,
    union_by_name,
    filter_by_key_ranges,
)
from quotemill.operators.summaries import first_rows
from quotemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    QUOTE_RECENCY,
)
from quotemill.session import stage

HISTORY_START = dt.date(2015, 1, 1)
# A bar is considered final if it was fetched at least this many days after its date.
SETTLING_LAG_DAYS = 2


def clean_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with nulls."""
    return bars.withColumns(
        {name: nan_as_null(name) for name in PRICE_COLUMNS if name in bars.columns}
    )


def unpivot_quotes(
    wide_df: DataFrame, id_columns: Sequence[str] = ("frame_id", "date")
) -> DataFrame:
    """Unpivot one struct column per ticker into one bar per row. Bars without values are kept."""
    ticker_columns = [
        quoted(name) for name in wide_df.columns if name not in id_columns
    ]
    long_df = wide_df.unpivot(list(id_columns), ticker_columns, "ticker", "bar")
    value_exprs = [f"bar.{name} AS {name}" for name in BAR_VALUE_COLUMNS]
    return clean_prices(
        long_df.selectExpr(*id_columns, "upper(ticker) AS ticker", *value_exprs)
    )


def find_quotes_missing_keys(quotes: DataFrame) -> DataFrame:
    """Return rows with a missing date or ticker, adding a ``reason`` column."""
    reason = when(col("ticker").isNull(), "no ticker").otherwise("no date")
    return quotes.filter(~has_key(BAR_KEY)).withColumn("reason", reason)


def filter_finalized_quotes(
    quotes: DataFrame, start: dt.date = HISTORY_START
) -> DataFrame:
    """Filter to quotes on or after ``start`` whose trading day had ended in all markets at fetch time."""
    return quotes.filter(
        col("date").between(start, date_sub(utc_day("fetched_at"), SETTLING_LAG_DAYS))
    )


def latest_quotes(quotes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Clean and deduplicate quotes by ticker, date and any ``within`` columns, keeping the most recently fetched."""
    valid_quotes = quotes.filter(has_key(BAR_KEY)).select(
        *BAR_COLUMNS, *QUOTE_RECENCY, *within
    )
    return clean_prices(
        deduplicate_latest(valid_quotes, [*BAR_KEY, *within], QUOTE_RECENCY)
    )


def latest_bars(quotes: DataFrame) -> DataFrame:
    """Return `latest_quotes` with only the bar columns."""
    return latest_quotes(quotes).select(*BAR_COLUMNS)


def first_bars(quotes: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of `latest_bars`, ordered by ticker and date.

    Only quotes for the first ``limit`` tickers are shuffled.
    """
    tickers = first_rows(
        quotes.filter(has_key(BAR_KEY)).select("ticker").distinct(), ["ticker"], limit
    )
    candidate_quotes = quotes.filter(
        col("ticker") <= tickers.agg(F.max("ticker")).scalar()
    )
    return first_rows(latest_bars(candidate_quotes), BAR_KEY, limit)


def key_bounds(bars: DataFrame) -> DataFrame:
    """Return the keys of each ticker's first and last bar, which define the key ranges covered by ``bars``."""
    date_ranges = bars.groupBy("ticker").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    return date_ranges.unpivot("ticker", ["first", "last"], "end", "date").select(
        *BAR_KEY
    )


def find_key_violations(quotes: DataFrame) -> DataFrame:
    """Find null and duplicate keys within each download, with the number of distinct versions of each."""
    key = ["download_id", "date", "ticker"]
    versions = clean_prices(quotes).groupBy(*key, *BAR_VALUE_COLUMNS).count()
    key_counts = versions.groupBy(*key).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_versions")
    )
    violation = when(~has_key(BAR_KEY), "null_key").when(
        col("n_rows") > 1, "repeated_key"
    )
    return key_counts.select(
        *key, violation.alias("problem"), "n_rows", "n_versions"
    ).filter("problem IS NOT NULL")


def bars_after_stored(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Return bars after their ticker's ``last_stored_date``. For a new ticker it is null and all bars are kept."""
    last_dates = stored.groupBy("ticker").agg(F.max("date").alias("last_stored_date"))
    return (
        bars.join(last_dates, "ticker", "left")
        .filter("last_stored_date IS NULL OR date > last_stored_date")
        .select(*BAR_COLUMNS, "last_stored_date")
    )


def find_revised_bars(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find stored bars that differ from their latest quote, and report the changes."""
    joined = (
        clean_prices(stored)
        .alias("old")
        .join(latest_quotes(quotes).alias("new"), list(BAR_KEY))
    )
    return joined.select(
        "date",
        "ticker",
        "quote_id",
        changed_fields("old", "new", BAR_VALUE_COLUMNS).alias("changed_fields"),
        col("old.close").alias("old_close"),
        col("new.close").alias("new_close"),
        try_divide("new.close", "old.close").alias("close_ratio"),
    ).filter("size(changed_fields) > 0")


def summarize_upsert(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ticker: the bars in ``batch``, those that ``stored`` lacks and those that it holds with other values."""
    existing = clean_prices(filter_by_key_ranges(stored, batch, BAR_KEY)).withColumn(
        "is_stored", lit(True)
    )
    has_changes = size(changed_fields("old", "new", BAR_VALUE_COLUMNS)) > 0
    joined = batch.alias("new").join(existing.alias("old"), list(BAR_KEY), "left")
    return joined.groupBy("ticker").agg(
        count("*").alias("batch_rows"),
        count_if(isnull("is_stored")).alias("inserted_rows"),
        count_if(col("is_stored") & has_changes).alias("changed_rows"),
    )


def upsert_ticker_histories(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the full history of each ticker in ``quotes`` as it would be after an upsert.

    ``is_new`` flags inserted bars, and ``touched`` flags inserted or changed bars.
    """
    versions = union_by_name(
        clean_prices(stored).selectExpr(*BAR_COLUMNS, "false AS quoted"),
        latest_bars(quotes).selectExpr("*", "true AS quoted"),
    )
    # Stage the ticker list so that, when small, it is broadcast and filters the stored bars before the shuffle.
    filtered = versions.join(stage(quotes.select("ticker").distinct()), "ticker")
    # Each quote sorts directly after the stored bar it replaces. Indicators can reuse this shuffle and sort.
    bar = f"struct(date, {', '.join(BAR_VALUE_COLUMNS)})"
    over_clause = "OVER (PARTITION BY ticker ORDER BY date, quoted)"
    windowed = filtered.selectExpr(
        "*",
        f"lag({bar}) {over_clause} AS previous",
        f"lead(date) {over_clause} AS next_date",
    )
    return windowed.filter("next_date IS DISTINCT FROM date").selectExpr(
        *BAR_COLUMNS,
        "quoted AND previous.date IS DISTINCT FROM date AS is_new",
        f"quoted AND previous IS DISTINCT FROM {bar} AS touched",
    )
