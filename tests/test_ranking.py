import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc

from quotemill.operators.ranking import with_row_number
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with one hot group key, a null group key and mostly tied scores."""
    rng = random.Random(4)
    groups = ["hot"] * 6 + ["a", "b", None]
    scores = [0.5] * 5 + [0.1, 0.9]
    return [
        (rng.choice(groups), rng.choice(scores), f"T{rng.random()}")
        for _ in range(3000)
    ]


@pytest.mark.parametrize("session", ["cluster_like", "spark"], ids=["sliced", "plain"])
@pytest.mark.parametrize("grouped", [True, False], ids=["grouped", "overall"])
def test_row_numbers_match_local_sort(request, rows, session, grouped):
    def group_key(row):
        return str(row[0]) if grouped else ""

    sorted_rows = sorted(rows, key=lambda row: (group_key(row), -row[1], row[2]))
    expected = [
        (*row, n)
        for _, group in groupby(sorted_rows, group_key)
        for n, row in enumerate(group, start=1)
    ]
    df = request.getfixturevalue(session).createDataFrame(
        rows, "team STRING, score DOUBLE, ticker STRING"
    )
    ranked_df = with_row_number(
        df, ["team"] if grouped else [], [desc("score"), "ticker"], "n"
    )
    assert_same_rows(ranked_df, expected)
