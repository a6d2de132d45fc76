"""Per-bar feature sets for analysis, the price export and the models.

The three sets are independent and reuse column names. ``ma_10`` starts at a ticker's first bar in `enrich_bars`
but requires ten closes in `quote_features`. ``volatility`` is computed from prices in `quote_features` and from
returns in `model_features`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.dates import calendar_parts
from quotemill.operators import indicators
from quotemill.operators.companies import with_sector, with_ticker_type
from quotemill.operators.indicators import Indicator, with_indicators
from quotemill.operators.quotes import clean_prices, upsert_ticker_histories
from quotemill.operators.rolling import highest

FUTURE_GROWTH = "growth_future_30d"
LABEL = "is_positive_growth_30d_future"
RETURN_VOLATILITY_SPAN = 30

TREND_INDICATORS = (indicators.moving_averages(), indicators.macd(), indicators.rsi())
TREND_COLUMNS = tuple(
    name for indicator in TREND_INDICATORS for name in indicator.columns
)
# Maximum lookback of any trend indicator, in bars, including the current bar.
TREND_LOOKBACK_BARS = max(indicators.AVERAGE_SPANS)


def with_trend(bars: DataFrame) -> DataFrame:
    """Add five moving averages, MACD and RSI."""
    return with_indicators(clean_prices(bars), *TREND_INDICATORS)


def enrich_bars(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the enriched table by adding trend indicators and the sector to each bar."""
    return with_sector(with_trend(bars), companies)


def enrich_changes(
    existing: DataFrame, quotes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Recompute the enriched rows that upserting ``quotes`` can affect.

    These are the inserted or updated (``touched``) bars, plus later bars whose lookback window includes them.
    """
    stale_flag = Indicator(
        {"stale": f"_touched_{TREND_LOOKBACK_BARS}"},
        [highest("_touched", "touched", [TREND_LOOKBACK_BARS])],
    )
    affected = with_indicators(
        upsert_ticker_histories(existing, quotes), *TREND_INDICATORS, stale_flag
    ).filter("stale")
    enriched = with_sector(affected.drop("is_new", "stale"), companies)
    return enriched.select(*enriched.drop("touched").columns, "touched")


def quote_features(bars: DataFrame) -> DataFrame:
    """Add full-window moving averages, an EMA, momentum, price volatility and the next-bar return."""
    windowed = with_indicators(
        clean_prices(bars),
        indicators.full_moving_averages(),
        indicators.momentum(),
        indicators.volatility(),
        indicators.next_day_return(),
    )
    feature_cols = (
        "ma_10",
        "ma_20",
        "ema_20",
        "momentum",
        "volatility",
        "next_day_return",
    )
    return indicators.with_ema(windowed).select(*bars.columns, *feature_cols)


def with_future_growth(bars: DataFrame) -> DataFrame:
    """Add the growth over the next 30 bars, used for labels and trade returns."""
    return with_indicators(clean_prices(bars), indicators.future_growth())


def price_features(bars: DataFrame) -> DataFrame:
    """Add the label and the model features that depend only on a ticker's own bars.

    Bars with unknown future growth, such as each ticker's last 30, are labelled 0.
    """
    growth = indicators.growth()
    with_calendar = clean_prices(bars).withColumns(calendar_parts("date"))
    with_returns = with_indicators(
        with_calendar, growth, indicators.future_growth(), indicators.daily_returns()
    )
    with_rolling_stats = with_indicators(
        with_returns,
        indicators.full_moving_averages(prefix="sma"),
        indicators.volatility(
            "daily_returns", RETURN_VOLATILITY_SPAN, indicators.TRADING_DAYS_PER_YEAR
        ),
    )
    return with_rolling_stats.selectExpr(
        *with_calendar.columns,
        *growth.columns,
        FUTURE_GROWTH,
        "sma10",
        "sma20",
        "if(sma10 > sma20, 1, 0) AS growing_moving_average",
        "try_divide(high - low, close) AS high_minus_low_relative",
        "daily_returns",
        "volatility",
        f"if({FUTURE_GROWTH} > 1, 1, 0) AS {LABEL}",
        "ln(volume) AS ln_volume",
    )


def model_features(bars: DataFrame, market_lists: DataFrame) -> DataFrame:
    """Add ``ticker_type`` and the `price_features`."""
    features = price_features(bars)
    feature_cols = features.columns[len(bars.columns) :]
    return with_ticker_type(features, market_lists).select(
        *bars.columns, "ticker_type", *feature_cols
    )
