"""Exploratory analysis of the stored tables and the feed: averages, counts, distributions and profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemill.functions.dates import iso_week, iso_year
from quotemill.functions.text import extract_leading_year
from quotemill.operators import price_stats, sketches, summaries
from quotemill.operators.companies import with_listed_sector
from quotemill.operators.keys import union_by_name
from quotemill.operators.periods import filter_date_range
from quotemill.operators.quotes import clean_prices
from quotemill.session import checkpoint
from quotemill.sources.inputs import Folders, Inputs

RECENT_START = dt.date(2024, 10, 1)


def _read_bars_since(
    spark: SparkSession, data_dir: Folders, start: dt.date
) -> DataFrame:
    return filter_date_range(Inputs(spark, data_dir).prices, start)


def yearly_avg_by_ticker(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the mean close per year and ticker."""
    return price_stats.yearly_averages_by_ticker(Inputs(spark, data_dir).prices)


def yearly_avg_by_sector(
    spark: SparkSession,
    data_dir: Folders,
    sectors: Sequence[str] = (),
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean close per year and sector, optionally filtered by sector and ticker."""
    inputs = Inputs(spark, data_dir)
    return price_stats.yearly_averages(
        inputs.prices, inputs.companies, sectors, tickers
    )


def price_table_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize the price table: row count, date range, ticker count and number of up-to-date tickers."""
    return price_stats.table_summary(Inputs(spark, data_dir).prices)


def price_faults(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report each ticker's date gaps and suspect bars, which silently distort indicators over row-based windows."""
    return price_stats.compute_quality_metrics(Inputs(spark, data_dir).prices)


def recent_bars_with_week(
    spark: SparkSession, data_dir: Folders, start: dt.date = RECENT_START
) -> DataFrame:
    """Return the bars since ``start`` with their ISO week number."""
    return clean_prices(_read_bars_since(spark, data_dir, start)).withColumn(
        "week_number", iso_week("date")
    )


def recent_price_means(
    spark: SparkSession, data_dir: Folders, start: dt.date = RECENT_START
) -> DataFrame:
    """Compute each ticker's mean low, high and close since ``start``."""
    return price_stats.price_means(
        _read_bars_since(spark, data_dir, start), "ticker"
    ).drop("n_bars")


def weekly_price_means(
    spark: SparkSession, data_dir: Folders, start: dt.date = RECENT_START
) -> DataFrame:
    """Compute each ticker's mean low, high and close per ISO week since ``start``."""
    week_columns = iso_year("date").alias("iso_year"), iso_week("date").alias(
        "week_number"
    )
    return price_stats.price_means(
        _read_bars_since(spark, data_dir, start), "ticker", *week_columns
    )


def mean_close_histogram(
    spark: SparkSession, data_dir: Folders, start: dt.date = RECENT_START
) -> DataFrame:
    """Build a ten-bin histogram of the tickers' mean closes since ``start``."""
    return summaries.histogram(
        checkpoint(recent_price_means(spark, data_dir, start).select("avg_close")),
        "avg_close",
    )


def sector_coverage(
    spark: SparkSession, data_dir: Folders, start: dt.date = RECENT_START
) -> DataFrame:
    """Count the tickers with a bar since ``start``, grouped by their sector in the company list."""
    tickers = _read_bars_since(spark, data_dir, start).select("ticker").distinct()
    ticker_sectors = with_listed_sector(tickers, Inputs(spark, data_dir).companies)
    return summaries.value_counts(ticker_sectors, "sector", "n_tickers")


def recent_volatility_ranking(
    spark: SparkSession, data_dir: Folders, start: dt.date = RECENT_START
) -> DataFrame:
    """Rank tickers by ascending volatility since ``start``, overall and within their sector."""
    inputs = Inputs(spark, data_dir)
    return price_stats.volatility_ranking(inputs.prices, inputs.companies, start)


def market_risk(spark: SparkSession, data_dir: Folders, index: str) -> DataFrame:
    """Compute each ticker's beta and correlation against ``index``, and the maximum drawdown of both."""
    return price_stats.risk_against_index(Inputs(spark, data_dir).prices, index)


def sector_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the listed companies per sector."""
    return summaries.value_counts(
        Inputs(spark, data_dir).companies, "sector", "n_companies"
    )


def top_locations(spark: SparkSession, data_dir: Folders, count: int = 10) -> DataFrame:
    """Return the locations with the most listed companies."""
    return summaries.top_values(
        Inputs(spark, data_dir).companies, "location", count, "n_companies"
    )


def founded_year_histogram(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build a ten-bin histogram of company founding years."""
    return summaries.histogram(Inputs(spark, data_dir).companies, "founded_year")


def year_added_histogram(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build a ten-bin histogram of the years in which companies were added to the list."""
    years = Inputs(spark, data_dir).companies.select(
        extract_leading_year("date_added").alias("year_added")
    )
    return summaries.histogram(years, "year_added")


def founded_since(
    spark: SparkSession, data_dir: Folders, year: int = 2020
) -> DataFrame:
    """Return the companies founded in or after ``year``."""
    return Inputs(spark, data_dir).companies.filter(col("founded_year") >= year)


def table_profile(
    spark: SparkSession,
    data_dir: Folders,
    tables: Sequence[str] = ("tickers_prices", "tickers_info", "quote_feed"),
) -> DataFrame:
    """Report the data type and non-null count of every column in ``tables``."""
    inputs = Inputs(spark, data_dir)
    profiles = {name: summaries.profile(inputs.as_stored(name)) for name in tables}
    return union_by_name(
        *(
            df.select(lit(name).alias("table_name"), "*")
            for name, df in profiles.items()
        )
    )


def top_tickers_by_rows(
    spark: SparkSession, data_dir: Folders, count: int = 30
) -> DataFrame:
    """Return the tickers with the most rows in the quote feed."""
    return summaries.top_values(
        Inputs(spark, data_dir).quotes, "ticker", count, "n_rows"
    )


def approx_frequent_tickers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the frequent tickers (heavy hitters) in the quote feed, with approximate counts."""
    return sketches.find_frequent_tickers(Inputs(spark, data_dir).quotes)


def approx_feed_distincts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the distinct ticker and bar counts per fetch day, for sizing a load in advance."""
    return sketches.approx_daily_distinct_counts(Inputs(spark, data_dir).quotes)
