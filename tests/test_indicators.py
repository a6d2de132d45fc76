import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.operators import features, indicators, rolling
from quotemill.operators.indicators import with_indicators
from quotemill.schemas import BAR_SCHEMA
from tests.support import INF, NAN, assert_same_rows, make_bars, column, day

FIVE_BARS = [
    (day(1), "AAA", 10.0, 12.0, 9.0, 11.0, 100),
    (day(2), "AAA", 11.0, 13.0, 11.0, 13.0, 0),
    (day(3), "AAA", 13.0, 14.0, 11.0, 12.0, 200),
    (day(4), "AAA", 12.0, 12.0, 12.0, 12.0, 50),
    (day(7), "AAA", 12.0, 16.0, 12.0, 15.0, 300),
]


def test_trend_indicators_of_five_bars(spark):
    trend_df = features.with_trend(spark.createDataFrame(FIVE_BARS, BAR_SCHEMA)).select(
        "date", "ma_7", "macd", "rsi"
    )
    assert_same_rows(
        trend_df,
        [
            (day(1), 11.0, 0.0, None),
            (day(2), 12.0, 0.0, None),
            (day(3), 12.0, 0.0, 75.0),
            (day(4), 12.0, 0.0, 75.0),
            (day(7), 12.6, 0.0, 600 / 7),
        ],
    )


def test_full_window_moving_average_and_ema_of_five_bars(spark):
    bars_df = with_indicators(
        spark.createDataFrame(FIVE_BARS, BAR_SCHEMA),
        indicators.full_moving_averages([3]),
    )
    bars_df = indicators.with_ema(bars_df, span=3)
    assert column(bars_df, "ma_3") == pytest.approx([None, None, 12, 37 / 3, 13])
    assert column(bars_df, "ema_3") == pytest.approx([11, 12, 12, 12, 13.5])


def test_ema_matches_recurrence_over_long_history_with_gaps(spark):
    rng = random.Random(3)
    closes = [rng.uniform(1, 9) if rng.random() < 0.9 else None for _ in range(9000)]
    closes = [None, None, *closes, *[None] * 8000, 5.0, *closes[:4000]]
    expected, ema, weight = [], None, 1.0
    for close in closes:
        weight *= 19 / 21
        if close is not None:
            ema, weight = (
                close
                if ema is None
                else (weight * ema + 2 / 21 * close) / (weight + 2 / 21)
            ), 1.0
        expected.append(ema)
    bars_df = spark.createDataFrame(
        make_bars(closes) + make_bars([None, 7.0], "BBB") + make_bars([None], "CCC"),
        BAR_SCHEMA,
    )
    assert_same_rows(
        indicators.with_ema(bars_df).select("ticker", "date", "ema_20"),
        [
            *(("AAA", day(i), ema) for i, ema in enumerate(expected)),
            *[("BBB", day(0), None), ("BBB", day(1), 7.0), ("CCC", day(0), None)],
        ],
    )


def test_missing_close_gives_null_growth_but_is_forward_filled_for_returns(spark):
    features_df = features.price_features(
        spark.createDataFrame(make_bars([10.0, NAN, 12.0, 0.0, 5.0]), BAR_SCHEMA)
    )
    assert column(features_df, "growth_1d") == [None, None, None, 0, None]
    assert column(features_df, "daily_returns") == pytest.approx(
        [None, 0, 0.2, -1, None]
    )


def test_flat_prices_have_no_trend_and_no_volatility(spark):
    rng = random.Random(5)
    flat_bars = [
        bar
        for i in range(200)
        for bar in make_bars([rng.uniform(0, 1e4)] * 20, f"T{i}")
    ]
    bars_df = spark.createDataFrame(flat_bars, BAR_SCHEMA)
    assert set(column(features.price_features(bars_df), "growing_moving_average")) == {
        0
    }
    assert set(
        column(with_indicators(bars_df, indicators.volatility()), "volatility")
    ) == {None, 0}


def test_outlier_outside_window_does_not_affect_moving_average(spark):
    bars_df = spark.createDataFrame(make_bars([1e300, INF, *[0.25] * 7]), BAR_SCHEMA)
    assert column(features.with_trend(bars_df), "ma_7")[-2:] == [INF, 0.25]


def test_features_have_no_lookahead_bias(spark):
    rng = random.Random(2)
    bars = make_bars([rng.uniform(1, 2) for _ in range(420)])
    feature_dfs = [
        features.with_trend(
            features.price_features(spark.createDataFrame(history, BAR_SCHEMA))
        )
        .drop(features.FUTURE_GROWTH, features.LABEL)
        .filter(f"date < '{day(400)}'")
        for history in (bars[:400], bars[::-1])
    ]
    assert_same_rows(*feature_dfs)


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one bar"):
        with_indicators(
            spark.createDataFrame([], BAR_SCHEMA), indicators.moving_averages([0])
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(span=st.integers(1, 140), seed=st.integers(0, 99))
def test_rolling_aggregates_match_brute_force_reference(spark, span, seed):
    rng = random.Random(seed)
    closes = [None if i in (0, 3, 4, 170) else 1e4 + rng.random() for i in range(200)]
    total = rolling.full_sum("total", "close", [span])
    aggregates = [
        rolling.partial_sum("part", "close", [span]),
        rolling.highest("top", "close", [span]),
        rolling.lowest("bottom", "close", [span]),
        total,
        rolling.squared_deviations("spread", total, span),
    ]
    output_columns = {agg.name: f"{agg.name}_{span}" for agg in aggregates}
    rolling_df = rolling.with_rolling(
        spark.createDataFrame(make_bars(closes), BAR_SCHEMA), aggregates, output_columns
    )

    expected = []
    for i in range(len(closes)):
        values = [
            close for close in closes[max(i - span + 1, 0) : i + 1] if close is not None
        ]
        full_window_stats = (
            (sum(values), statistics.pvariance(values) * span)
            if len(values) == span
            else (None, None)
        )
        expected.append(
            (
                day(i),
                sum(values),
                max(values, default=None),
                min(values, default=None),
                *full_window_stats,
            )
        )
    assert_same_rows(rolling_df.select("date", *output_columns), expected)
