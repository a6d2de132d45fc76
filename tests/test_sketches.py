"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict

import pytest

from quotemill.operators.trades import DEFAULT_STRATEGY
from quotemill.plans import exploration, signals
from tests.support import day, make_timestamp, read_table, write_tables


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write a feed whose ticker cardinality exceeds sketch capacity, with some tickers near the reporting threshold."""
    tickers = [f"T{i}" for i in range(60_000)] + ["HOT"] * 37_000
    tickers += [
        f"N{count}" for count in (290, 310, 400, 490, 505, 1005) for _ in range(count)
    ]
    random.Random(1).shuffle(tickers)
    quotes = [
        (i, 1, make_timestamp(i % 2), day(i % 999), ticker, *[None] * 5)
        for i, ticker in enumerate(tickers)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), quote_feed=quotes)


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data", "crowded_data"])
def feed_data(request):
    return request.getfixturevalue(request.param)


def test_approx_daily_distinct_counts_within_error_bounds(spark, feed_data):
    keys_by_day = defaultdict(list)
    for quote in read_table(feed_data, "quote_feed"):
        keys_by_day[quote["fetched_at"].date()].append((quote["ticker"], quote["date"]))
    estimates = exploration.approx_feed_distincts(spark, feed_data).collect()
    assert {row.fetch_day: row.n_rows for row in estimates} == {
        date: len(keys) for date, keys in keys_by_day.items()
    }
    for row in estimates:
        keys = set(keys_by_day[row.fetch_day])
        assert row.approx_tickers == pytest.approx(
            len({key[0] for key in keys} - {None}), rel=0.05, abs=2
        )
        assert row.approx_bars == pytest.approx(
            sum(None not in key for key in keys), rel=0.05, abs=2
        )


def test_approx_frequent_tickers_within_error_bounds(spark, feed_data):
    counts = Counter(
        quote["ticker"]
        for quote in read_table(feed_data, "quote_feed")
        if quote["ticker"] is not None
    )
    total = counts.total()
    estimates = exploration.approx_frequent_tickers(spark, feed_data).collect()
    assert {row.ticker for row in estimates} >= {
        ticker for ticker, n in counts.items() if n >= 0.005 * total
    }
    for row in estimates:
        assert row.total_rows == total
        assert counts[row.ticker] >= 0.003 * total
        assert abs(row.approx_rows - counts[row.ticker]) <= math.ceil(0.001 * total)


def test_approx_capital_estimate_within_error_bounds(spark, any_data):
    daily_trade_counts = defaultdict(Counter)
    for row in read_table(any_data, "model_scores"):
        for threshold in DEFAULT_STRATEGY.thresholds:
            if row["score"] is not None and row["score"] >= threshold:
                daily_trade_counts[row["model_name"], threshold][row["date"]] += 1
    estimates = signals.approx_capital_estimate(spark, any_data).collect()
    assert sorted(row[:2] for row in estimates) == sorted(daily_trade_counts)
    for row in estimates:
        counts = list(daily_trade_counts[row[:2]].values())
        assert (row.n_days, row.avg_daily_trades) == pytest.approx(
            (len(counts), sum(counts) / len(counts))
        )
        assert (
            row.approx_q75 in counts and row.estimated_capital == 3000 * row.approx_q75
        )
        assert sum(n <= row.approx_q75 for n in counts) >= 0.74 * len(counts) - 1
        assert sum(n < row.approx_q75 for n in counts) <= 0.76 * len(counts) + 1
