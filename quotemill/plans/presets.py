"""Job presets that supply the sample market's tickers and dates to the jobs that require them.

The underlying jobs have no defaults for these arguments. Use these presets as templates for another market.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import (
    enrichment,
    exploration,
    price_extracts,
    warehouse,
    watchlists,
    workflow,
)
from quotemill.sources.inputs import Folders

MARKET_INDEX = "^ZQX"
FOLLOWED_TICKER = "KVQR"
FOLLOWED_SINCE = dt.date(2025, 3, 21)
TICKER_SETS = (
    ("KVQR", "ZELQ", "QUMB", "XARV", "VYNQ"),
    ("^ZQX", "SPY", "VOO", "KVQR"),
    (),
)
CACHED_UNTIL = dt.date(2025, 8, 30)
LANDED_UNTIL = dt.date(2025, 9, 25)


def ticker_history(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the bars and indicators for `FOLLOWED_TICKER`."""
    return enrichment.ticker_history(spark, data_dir, FOLLOWED_TICKER, FOLLOWED_SINCE)


def warehouse_analysis(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Query the warehouse before and after a refresh, and report on `FOLLOWED_TICKER`."""
    return warehouse.warehouse_analysis(
        spark, data_dir, FOLLOWED_TICKER, start=FOLLOWED_SINCE
    )


def watchlist_vs_index(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each watchlist's growth with the market index."""
    return watchlists.watchlist_vs_index(spark, data_dir, MARKET_INDEX)


def market_risk(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each ticker's risk metrics against the market index."""
    return exploration.market_risk(spark, data_dir, MARKET_INDEX)


def ticker_set_runs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Refresh five stocks, then the index with its funds, and then every listed company."""
    return workflow.ticker_set_runs(spark, data_dir, TICKER_SETS)


def ingest_quote_files(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Ingest the watchlist tickers' landed quotes dated before `LANDED_UNTIL`."""
    return price_extracts.ingest_quote_files(spark, data_dir, end=LANDED_UNTIL)


def offline_extract_prices(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract the watchlists' cached bars, preferring the files that end at `CACHED_UNTIL`."""
    return price_extracts.offline_extract_prices(spark, data_dir, end=CACHED_UNTIL)


def offline_refresh(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Refresh a warehouse from cached files, preferring those that end at `CACHED_UNTIL`."""
    return workflow.offline_refresh(spark, data_dir, end=CACHED_UNTIL)
