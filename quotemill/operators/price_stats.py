"""Statistics of the price table per ticker, sector and period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, year

from quotemill.functions.dates import format_iso_date
from quotemill.functions.tickers import INDEX_SECTOR
from quotemill.operators.companies import with_sector
from quotemill.operators.features import price_features
from quotemill.operators.periods import filter_date_range
from quotemill.operators.quotes import clean_prices
from quotemill.operators.ranking import with_row_number
from quotemill.operators.rolling import TICKER_WINDOW_SPEC
from quotemill.session import checkpoint

# Round volatilities to this many decimals when ranking, so floating-point noise cannot affect the order.
VOLATILITY_DECIMALS = 9


def filter_sectors_and_tickers(
    df: DataFrame, sectors: Sequence[str] = (), tickers: Sequence[str] = ()
) -> DataFrame:
    """Filter to rows that match both ``sectors`` and ``tickers``. An empty list disables that filter."""
    for column, allowed_values in (("sector", sectors), ("ticker", tickers)):
        if allowed_values:
            df = df.filter(col(column).isin(*allowed_values))
    return df


def _yearly_totals(bars: DataFrame) -> DataFrame:
    grouped = clean_prices(bars).groupBy(year("date").alias("year"), "ticker")
    return grouped.agg(F.sum("close").alias("total"), count("close").alias("n_closes"))


def yearly_averages_by_ticker(bars: DataFrame) -> DataFrame:
    """Compute the mean close per year and ticker as ``avg_price``."""
    return _yearly_totals(bars).selectExpr(
        "year", "ticker", "try_divide(total, n_closes) AS avg_price"
    )


def yearly_averages(
    bars: DataFrame,
    companies: DataFrame,
    sectors: Sequence[str] = (),
    tickers: Sequence[str] = (),
    by_ticker: bool = False,
) -> DataFrame:
    """Compute the mean close per year and sector for the selected sectors and tickers, weighting each bar equally.

    Groups by ticker instead if ``by_ticker`` is set or only the index sector is selected, since index levels
    are not comparable. Bars are pre-aggregated per ticker before the join with the company list.
    """
    group_column = (
        "ticker" if by_ticker or list(sectors) == [INDEX_SECTOR] else "sector"
    )
    totals = filter_sectors_and_tickers(
        with_sector(_yearly_totals(bars), companies), sectors, tickers
    )
    return totals.groupBy("year", group_column).agg(
        expr("try_divide(sum(total), sum(n_closes)) AS avg_price")
    )


def yearly_subtotals(enriched_bars: DataFrame) -> DataFrame:
    """Pre-aggregate bars per year, sector and ticker.

    The result can be filtered with `filter_sectors_and_tickers` before calling `aggregate_yearly_subtotals`.
    """
    grouped = clean_prices(enriched_bars).groupBy(
        year("date").alias("year"), "sector", "ticker"
    )
    agg_exprs = (
        "count(*) AS n_bars",
        "max(date) AS last_date",
        "sum(close) AS total",
        "count(close) AS n_closes",
    )
    return grouped.agg(*map(expr, agg_exprs))


def aggregate_yearly_subtotals(subtotals: DataFrame, group_by: str) -> DataFrame:
    """Roll up `yearly_subtotals` to the bar count, last date and mean close per year and sector or ticker."""
    return subtotals.groupBy("year", col(group_by).alias("group_name")).agg(
        F.sum("n_bars").alias("n_bars"),
        F.max("last_date").alias("last_date"),
        expr("try_divide(sum(total), sum(n_closes)) AS avg_price"),
    )


def price_means(bars: DataFrame, *groups: Column | str) -> DataFrame:
    """Compute the bar count and the mean low, high and close for each group."""
    avg_exprs = [avg(name).alias(f"avg_{name}") for name in ("low", "high", "close")]
    return (
        clean_prices(bars).groupBy(*groups).agg(count("*").alias("n_bars"), *avg_exprs)
    )


def table_summary(bars: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, and ticker counts overall and on the last date."""
    ticker_stats = bars.groupBy("ticker").agg(
        count("*").alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    by_last_date = ticker_stats.groupBy("last_date").agg(
        F.sum("n_bars").alias("n_bars"),
        F.min("first_date").alias("first_date"),
        count("*").alias("n_tickers"),
    )
    return by_last_date.agg(
        expr("coalesce(sum(n_bars), 0) AS total_rows"),
        expr("coalesce(sum(n_tickers), 0) AS n_tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        format_iso_date(F.max("last_date")).alias("last_date_text"),
        expr("coalesce(max_by(n_tickers, last_date), 0) AS tickers_on_last_date"),
    )


def compute_quality_metrics(bars: DataFrame) -> DataFrame:
    """Compute each ticker's date range, longest gap between consecutive bars, and data quality issue counts."""
    gap_days = expr(f"datediff(date, lag(date) OVER ({TICKER_WINDOW_SPEC}))")
    agg_exprs = (
        "count(*) AS n_bars",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "max(step) AS longest_step_days",
        "count_if(close IS NULL) AS n_missing_close",
        "count_if(least(open, high, low, close) <= 0) AS n_nonpositive_price",
        "count_if(high < low) AS n_high_below_low",
        "count_if(coalesce(volume, 0) <= 0) AS n_without_volume",
    )
    return (
        clean_prices(bars)
        .withColumn("step", gap_days)
        .groupBy("ticker")
        .agg(*map(expr, agg_exprs))
    )


def volatility_ranking(
    bars: DataFrame, companies: DataFrame, start: dt.date
) -> DataFrame:
    """Rank tickers by ascending mean volatility since ``start``, overall and within their sector.

    Uses the volatility model feature, whose lookback window also includes bars before ``start``.
    """
    recent = filter_date_range(price_features(bars), start).filter(
        "volatility IS NOT NULL"
    )
    means = recent.groupBy("ticker").agg(
        count("*").alias("n_bars"), avg("volatility").alias("avg_volatility")
    )
    ticker_stats = checkpoint(
        with_sector(means, companies).select(
            "ticker", "sector", "n_bars", "avg_volatility"
        )
    )
    sort_keys = [F.round("avg_volatility", VOLATILITY_DECIMALS), "ticker"]
    ranked = with_row_number(ticker_stats, [], sort_keys, "overall_rank")
    return with_row_number(ranked, ["sector"], sort_keys, "sector_rank")


def risk_against_index(bars: DataFrame, index_ticker: str) -> DataFrame:
    """Compute each ticker's beta and correlation to the index, and the maximum drawdown of both in percent.

    Only dates on which both have a finite, positive close are used. The index has one bar per date, so the
    broadcast size is bounded by the number of dates.
    """
    valid_bars = bars.filter("close > 0 AND close < double('inf')")
    index_levels = valid_bars.filter(col("ticker") == index_ticker).selectExpr(
        "date", "close AS level"
    )
    over_clause = f"OVER ({TICKER_WINDOW_SPEC})"
    daily_metrics = valid_bars.join(broadcast(index_levels), "date").selectExpr(
        "ticker",
        f"close / lag(close) {over_clause} - 1 AS own",
        f"level / lag(level) {over_clause} - 1 AS market",
        f"close / max(close) {over_clause} - 1 AS own_fall",
        f"level / max(level) {over_clause} - 1 AS market_fall",
    )
    agg_exprs = (
        "count(*) AS n_dates",
        "if(min(market) < max(market), try_divide(covar_pop(own, market), var_pop(market)), NULL) AS beta",
        "if(min(market) < max(market) AND min(own) < max(own),"
        " try_divide(covar_pop(own, market), stddev_pop(own) * stddev_pop(market)), NULL) AS correlation",
        "100 * min(own_fall) AS max_drawdown",
        "100 * min(market_fall) AS index_drawdown",
    )
    risk_metrics = daily_metrics.groupBy("ticker").agg(*map(expr, agg_exprs))
    return (
        bars.select("ticker")
        .distinct()
        .join(risk_metrics, "ticker", "left")
        .fillna({"n_dates": 0})
    )
