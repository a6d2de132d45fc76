"""Per-watchlist queries and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.functions.tickers import INDEX_SECTOR
from quotemill.operators import performance, price_stats, trades, watchlists
from quotemill.operators.trades import DEFAULT_STRATEGY, Strategy
from quotemill.sources.inputs import Folders, Inputs


def resolve_universe(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each watchlist's tickers with their listing status and stored bar count."""
    inputs = Inputs(spark, data_dir)
    return watchlists.resolve(inputs.watchlists, inputs.companies, inputs.prices)


def missing_tickers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return requested tickers missing from the quote feed, with the number of watchlists requesting each."""
    inputs = Inputs(spark, data_dir)
    return watchlists.unanswered(
        watchlists.universe(inputs.watchlists, inputs.companies), inputs.quotes
    )


def yearly_avg_for_selection(
    spark: SparkSession,
    data_dir: Folders,
    sectors: Sequence[str] = ("Technology", INDEX_SECTOR),
) -> DataFrame:
    """Compute the yearly mean close of each watchlist's tickers in ``sectors``.

    An empty watchlist filters by sector only.
    """
    inputs = Inputs(spark, data_dir)
    yearly_averages = price_stats.yearly_averages(
        inputs.prices, inputs.companies, sectors, by_ticker=True
    )
    watchlist_averages = watchlists.per_watchlist(
        inputs.watchlists, yearly_averages, lit(True), "inner"
    )
    return watchlist_averages.select("watchlist_id", "year", "ticker", "avg_price")


def watchlist_vs_index(spark: SparkSession, data_dir: Folders, index: str) -> DataFrame:
    """Compare each watchlist's equal-weighted buy-and-hold growth with ``index`` over the trailing 18 months."""
    inputs = Inputs(spark, data_dir)
    return watchlists.growth_against_index(
        inputs.watchlists, inputs.companies, inputs.prices, index
    )


def watchlist_best_model(
    spark: SparkSession, data_dir: Folders, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Rank models per watchlist, using each model's best threshold for that watchlist's tickers."""
    inputs = Inputs(spark, data_dir)
    scores_with_outcomes = trades.with_outcome(
        inputs.scores, trades.outcomes(inputs.prices)
    )
    report = performance.watchlist_report(
        scores_with_outcomes, inputs.watchlists, inputs.companies, strategy
    )
    output_columns = [
        "threshold",
        "total_trades",
        "sharpe_ratio",
        "hit_rate",
        "total_return",
        "max_drawdown",
        "model_rank",
    ]
    return performance.best_models(report).select(
        "watchlist_id", "model_name", *output_columns
    )
