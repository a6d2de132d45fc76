"""Test the learners against MLlib and exhaustive search on small synthetic inputs."""

import operator
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from quotemill.ml.budget import TREE_BYTES_SETTING, broadcast_groups
from quotemill.operators.features import FUTURE_GROWTH, LABEL
from quotemill.session import configured
from tests.support import column, day

FEATURE_SCHEMA = (
    "ticker STRING, date DATE, month INT, weekday INT, ticker_type STRING, growth_1d DOUBLE, rsi DOUBLE, "
    f"{LABEL} INT"
)


@pytest.fixture(scope="module")
def rows():
    """Return rows whose label depends on growth, RSI, whether it is Monday, and two of the 600 tickers."""
    rng, rows = random.Random(11), []
    for ticker_id in range(600):
        for offset in range(400 if ticker_id < 4 else 3):
            growth = rng.randrange(10)
            rsi = rng.randrange(10)
            weekday = rng.randrange(3)
            prob = (
                0.2
                + 0.3 * (growth > 6)
                + 0.02 * rsi
                + 0.15 * (weekday == 0)
                + {0: 0.45, 1: -0.4}.get(ticker_id, 0)
            )
            label = int(rng.random() < prob)
            rows.append(
                (
                    f"T.{ticker_id}",
                    day(offset),
                    1,
                    weekday,
                    "US",
                    float(growth),
                    float(rsi),
                    label,
                )
            )
    return sorted(rows)


def scores(model, df):
    return np.array(column(model.transform(df), "score"))


def test_trees_are_grouped_by_broadcast_size_limit(spark):
    with configured(spark, {TREE_BYTES_SETTING: 10}):
        assert list(broadcast_groups(spark, [4, 6, 1, 12, 3, 3], int)) == [
            [4, 6],
            [1],
            [12],
            [3, 3],
        ]
