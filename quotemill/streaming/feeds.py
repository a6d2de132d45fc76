"""Streaming tables built from the quote and company listing feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, inline, lit

from quotemill.functions.dates import utc_hour
from quotemill.operators.companies import latest_companies, rejected_listings
from quotemill.operators.features import (
    TREND_COLUMNS,
    TREND_INDICATORS,
    TREND_LOOKBACK_BARS,
)
from quotemill.operators.indicators import compute_last_bar_indicators
from quotemill.operators.keys import has_key, deduplicate_latest, build_pushdown_filter
from quotemill.operators.quotes import (
    clean_prices,
    find_quotes_missing_keys,
    latest_quotes,
)
from quotemill.operators.ranking import first_per_group
from quotemill.schemas import (
    BAR_KEY,
    BAR_SCHEMA,
    COMPANY_SCHEMA,
    COMPANY_KEY,
    LISTING_RECENCY,
    QUOTE_RECENCY,
)
from quotemill.sources.workspace import Workspace
from quotemill.streaming.live import LiveTable

LIVE_PRICES_SCHEMA = f"{BAR_SCHEMA}, fetched_at TIMESTAMP, quote_id BIGINT"
LIVE_COMPANIES_SCHEMA = f"{COMPANY_SCHEMA}, scraped_at TIMESTAMP, listing_id BIGINT"
FRESHNESS_SCHEMA = "ticker STRING, first_date DATE, last_date DATE, last_fetched_at TIMESTAMP, last_close DOUBLE"

TAIL_FIELDS = ("date", "open", "close", *QUOTE_RECENCY)
LATEST_INDICATORS_SCHEMA = (
    f"ticker STRING, date DATE, close DOUBLE, {', '.join(f'{name} DOUBLE' for name in TREND_COLUMNS)}, "
    "tail ARRAY<STRUCT<date: DATE, open: DOUBLE, close: DOUBLE, fetched_at: TIMESTAMP, quote_id: BIGINT>>, "
    "quoted BOOLEAN"
)

LOAD_COUNTS_SCHEMA = "hour_start TIMESTAMP, n_rows BIGINT, n_downloads BIGINT, n_keyless BIGINT, n_missing_close BIGINT"


def live_prices(
    quotes: DataFrame, workspace: Workspace, initial_df: DataFrame
) -> LiveTable:
    """Build the streaming price table. Bars store their fetch time and ID, so late data never overwrites newer data."""
    table = workspace.table("live_prices", LIVE_PRICES_SCHEMA, BAR_KEY, QUOTE_RECENCY)
    table.create_if_missing(
        initial_df.selectExpr("*", "NULL AS fetched_at", "NULL AS quote_id")
    )

    def prepare_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        workspace.quarantine(
            f"streamed_quotes/batch={batch_id}", find_quotes_missing_keys(batch)
        )
        return latest_quotes(batch)

    return LiveTable(quotes, table, prepare_updates)


def live_companies(
    listings: DataFrame, workspace: Workspace, initial_df: DataFrame
) -> LiveTable:
    """Build the streaming company table. Rows store their scrape time and ID, so late data never overwrites newer data."""
    table = workspace.table(
        "live_companies", LIVE_COMPANIES_SCHEMA, COMPANY_KEY, LISTING_RECENCY
    )
    table.create_if_missing(
        initial_df.selectExpr("*", "NULL AS scraped_at", "NULL AS listing_id")
    )

    def prepare_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        workspace.quarantine(
            f"streamed_listings/batch={batch_id}", rejected_listings(batch)
        )
        return latest_companies(batch)

    return LiveTable(listings, table, prepare_updates)


def _compute_latest_indicators(bars: DataFrame, quoted: bool) -> DataFrame:
    """Compute indicators for each ticker's latest bar, storing the lookback window in ``tail``."""
    lookback_bars = clean_prices(
        first_per_group(bars, ["ticker"], [desc("date")], TREND_LOOKBACK_BARS, "age")
    )
    tail_expr = f"collect_list(struct({', '.join(TAIL_FIELDS)}))"
    latest_df = compute_last_bar_indicators(
        lookback_bars,
        TREND_INDICATORS,
        date="max(date)",
        close="max_by(close, date)",
        tail=tail_expr,
    )
    return latest_df.withColumn("quoted", lit(quoted))


def live_indicators(
    quotes: DataFrame, workspace: Workspace, initial_df: DataFrame
) -> LiveTable:
    """Track each ticker's latest moving averages, MACD and RSI. ``quoted`` flags tickers seen in the stream.

    Bars are never deleted, so only a ticker's latest 100 can affect future results. The table stores just those,
    sorted by ticker, and each micro-batch reads and recomputes only the tickers it contains.
    """
    table = workspace.table("latest_indicators", LATEST_INDICATORS_SCHEMA, ["ticker"])
    history = initial_df.selectExpr(
        "*", "timestamp(NULL) AS fetched_at", "bigint(NULL) AS quote_id"
    )
    table.create_if_missing(
        _compute_latest_indicators(history, quoted=False).sortWithinPartitions("ticker")
    )

    def prepare_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        tickers = batch.select("ticker").distinct()
        existing_df = (
            table.read()
            .filter(build_pushdown_filter(tickers, "ticker"))
            .join(tickers, "ticker", "left_semi")
        )
        bar_versions = batch.select("ticker", *TAIL_FIELDS).unionByName(
            existing_df.select("ticker", inline("tail"))
        )
        return _compute_latest_indicators(
            deduplicate_latest(bar_versions, BAR_KEY, QUOTE_RECENCY), quoted=True
        )

    return LiveTable(
        quotes.filter(has_key(BAR_KEY)).select("ticker", *TAIL_FIELDS),
        table,
        prepare_updates,
    )


def live_freshness(quotes: DataFrame, workspace: Workspace) -> LiveTable:
    """Track each ticker's date range, last fetch time and latest close. The state store holds one row per ticker."""
    freshness = (
        clean_prices(quotes.filter(has_key(BAR_KEY)))
        .groupBy("ticker")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("max(fetched_at) AS last_fetched_at"),
            expr("max(struct(date, fetched_at, quote_id, close)).close AS last_close"),
        )
    )
    return LiveTable(
        freshness, workspace.table("ticker_freshness", FRESHNESS_SCHEMA, ["ticker"])
    )


def live_load_counts(quotes: DataFrame, workspace: Workspace) -> LiveTable:
    """Count rows, downloads and invalid rows per hour of fetch time. A micro-batch writes only the hours it updates.

    Each row is unpivoted into a quote ID and a download ID, which are deduplicated before counting. Duplicates are
    dropped however late they arrive, so the IDs stay in the state store indefinitely.
    """
    unpivoted_df = quotes.select(
        utc_hour("fetched_at").alias("hour_start"),
        expr("stack(2, true, quote_id, false, download_id) AS (is_quote, number)"),
        (~has_key(BAR_KEY)).alias("keyless"),
        expr("close IS NULL OR isnan(close) AS no_close"),
    )
    deduplicated_df = unpivoted_df.dropDuplicates(["hour_start", "is_quote", "number"])
    counts = deduplicated_df.groupBy("hour_start").agg(
        expr("count_if(is_quote) AS n_rows"),
        expr("count_if(NOT is_quote) AS n_downloads"),
        expr("count_if(is_quote AND keyless) AS n_keyless"),
        expr("count_if(is_quote AND no_close) AS n_missing_close"),
    )
    return LiveTable(
        counts, workspace.table("load_counts", LOAD_COUNTS_SCHEMA, ["hour_start"])
    )
