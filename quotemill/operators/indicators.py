"""Technical indicators over each ticker's bars.

Spans and offsets are measured in bars, not days. A null operand or division by zero yields null. All indicators
passed to one `with_indicators` call share a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StructField, StructType

from quotemill.operators import rolling
from quotemill.operators.batches import map_whole_tickers
from quotemill.operators.rolling import TICKER_WINDOW_SPEC

# Default spans, in bars.
AVERAGE_SPANS = (7, 10, 20, 30, 100)
FULL_AVERAGE_SPANS = (10, 20)
GROWTH_SPANS = (1, 3, 7, 30, 90, 365)
MACD_FAST_SPAN, MACD_SLOW_SPAN = 12, 24
CHANNEL_SPAN = 24
HOLDING_BARS = 30
TRADING_DAYS_PER_YEAR = 252


class Indicator(NamedTuple):
    """SQL expressions for the output columns, and the rolling statistics they depend on."""

    columns: dict[str, str]
    series: Sequence[rolling.RollingStatistic] = ()


def _combine_indicators(indicators: Sequence[Indicator]) -> Indicator:
    """Merge indicators into one, deduplicating shared rolling statistics so each is computed once."""
    stats: dict[str, rolling.RollingStatistic] = {}
    for stat in (stat for indicator in indicators for stat in indicator.series):
        existing = stats.get(stat.name, stat)
        stats[stat.name] = stat._replace(spans=sorted({*existing.spans, *stat.spans}))
    columns = {
        name: sql for indicator in indicators for name, sql in indicator.columns.items()
    }
    return Indicator(columns, list(stats.values()))


def with_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add the indicator columns. ``bars`` must be unique per ticker and date and contain no NaN values."""
    columns, stats = _combine_indicators(indicators)
    return rolling.with_rolling(bars, stats, columns)


def compute_last_bar_indicators(
    bars: DataFrame, indicators: Sequence[Indicator], **measures: str
) -> DataFrame:
    """Compute partial-window indicators for each ticker's latest bar, plus the aggregates in ``measures``.

    ``bars`` needs an ``age`` column starting at 1 for the latest bar, so one aggregation can replace the windows.
    """
    columns, stats = _combine_indicators(indicators)
    if not all(stat.aggregate for stat in stats):
        raise ValueError(
            "Indicators that need a full span can only be computed by with_indicators"
        )
    span_aggs = {
        f"{stat.name}_{span}": f"{stat.aggregate}({stat.value}) FILTER (WHERE age <= {span})"
        for stat in stats
        for span in stat.spans
    }
    totals = bars.groupBy("ticker").agg(
        *(expr(f"{sql} AS {name}") for name, sql in (measures | span_aggs).items())
    )
    return totals.selectExpr(
        "ticker", *measures, *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def _partial_means(
    spans: Sequence[int],
) -> tuple[dict[int, str], list[rolling.RollingStatistic]]:
    means = {n: f"try_divide(_close_sum_{n}, _close_count_{n})" for n in spans}
    return means, [
        rolling.partial_sum("_close_sum", "close", spans),
        rolling.partial_sum("_close_count", "int(close IS NOT NULL)", spans),
    ]


def moving_averages(spans: Sequence[int] = AVERAGE_SPANS) -> Indicator:
    """Define ``ma_<n>``: the mean of the non-null closes in the last ``n`` bars, allowing partial windows."""
    means, stats = _partial_means(spans)
    return Indicator({f"ma_{n}": mean for n, mean in means.items()}, stats)


def full_moving_averages(
    spans: Sequence[int] = FULL_AVERAGE_SPANS, prefix: str = "ma_"
) -> Indicator:
    """Define ``<prefix><n>``: the mean of the last ``n`` closes, or null if any are missing."""
    means = {f"{prefix}{n}": f"_close_total_{n} / {n}" for n in spans}
    return Indicator(means, [rolling.full_sum("_close_total", "close", spans)])


def macd(fast_span: int = MACD_FAST_SPAN, slow_span: int = MACD_SLOW_SPAN) -> Indicator:
    """Define ``macd``: the fast minus the slow moving average. Both averages are simple, not exponential."""
    means, stats = _partial_means((fast_span, slow_span))
    return Indicator({"macd": f"{means[fast_span]} - {means[slow_span]}"}, stats)


def gain_and_loss(span: int = CHANNEL_SPAN) -> Indicator:
    """Define ``gain`` and ``loss``: rolling sums of open-to-close moves. ``loss`` is null without a down bar."""
    stats = [
        rolling.partial_sum("_gain", "if(close > open, close - open, 0)", (span,)),
        rolling.partial_sum("_loss", "if(open > close, open - close, 0)", (span,)),
    ]
    return Indicator(
        {"gain": f"_gain_{span}", "loss": f"nullif(_loss_{span}, 0)"}, stats
    )


def rsi(span: int = CHANNEL_SPAN) -> Indicator:
    """Define ``rsi``: the unsmoothed relative strength index from `gain_and_loss`, null without a down bar."""
    columns, stats = gain_and_loss(span)
    return Indicator(
        {"rsi": f"100 - 100 / (1 + {columns['gain']} / {columns['loss']})"}, stats
    )


def price_channel(span: int = CHANNEL_SPAN) -> Indicator:
    """Define ``highest`` and ``lowest``: the rolling maximum high and minimum low."""
    stats = [
        rolling.highest("_high", "high", (span,)),
        rolling.lowest("_low", "low", (span,)),
    ]
    return Indicator({"highest": f"_high_{span}", "lowest": f"_low_{span}"}, stats)


def volatility(column: str = "close", span: int = 20, periods: int = 1) -> Indicator:
    """Define ``volatility``: the sample standard deviation over a full window, scaled by ``sqrt(periods)``."""
    sums = rolling.full_sum(f"_{column}_total", column, (span,))
    deviations = rolling.squared_deviations(f"_{column}_deviations", sums, span)
    stddev_expr = f"sqrt(try_divide({deviations.name}_{span}, {span - 1}) * {periods})"
    return Indicator({"volatility": stddev_expr}, [sums, deviations])


def momentum(offset: int = 5) -> Indicator:
    """Define ``momentum``: the close minus the close ``offset`` bars earlier."""
    return Indicator(
        {"momentum": f"close - lag(close, {offset}) OVER ({TICKER_WINDOW_SPEC})"}
    )


def next_day_return() -> Indicator:
    """Define ``next_day_return``: the simple return from the current close to the next bar's close."""
    return Indicator(
        {
            "next_day_return": f"try_divide(lead(close) OVER ({TICKER_WINDOW_SPEC}), close) - 1"
        }
    )


def growth(offsets: Sequence[int] = GROWTH_SPANS) -> Indicator:
    """Define ``growth_<n>d``: the close divided by the close ``n`` bars earlier, so 1 means no change."""
    return Indicator(
        {
            f"growth_{n}d": f"try_divide(close, lag(close, {n}) OVER ({TICKER_WINDOW_SPEC}))"
            for n in offsets
        }
    )


def future_growth(offset: int = HOLDING_BARS) -> Indicator:
    """Define ``growth_future_<n>d``: the close ``n`` bars later divided by the current close."""
    ratio = f"try_divide(lead(close, {offset}) OVER ({TICKER_WINDOW_SPEC}), close)"
    return Indicator({f"growth_future_{offset}d": ratio})


def daily_returns() -> Indicator:
    """Define ``daily_returns``: the simple return since the previous bar. Null closes are forward-filled."""
    prev_close = f"last(close, true) OVER ({TICKER_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return Indicator(
        {
            "daily_returns": f"try_divide(coalesce(close, {prev_close}), {prev_close}) - 1"
        }
    )


def with_ema(bars: DataFrame, span: int = 20) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of the close over a ticker's full history.

    A null close carries the previous EMA forward, but its weight still decays. The recurrence is not a window
    aggregate, so it runs in Python. Call this after `with_indicators` to reuse its shuffle.
    """
    name = f"ema_{span}"

    def append_ema(histories: pa.Table) -> pa.Table:
        closes = (
            histories.select(["ticker", "close"])
            .to_pandas()
            .groupby("ticker", sort=False)["close"]
        )
        ema = closes.ewm(span=span, adjust=False).mean()
        return histories.append_column(name, pa.array(ema.to_numpy(), from_pandas=True))

    return map_whole_tickers(
        bars,
        append_ema,
        StructType([*bars.schema.fields, StructField(name, DoubleType())]),
    )
