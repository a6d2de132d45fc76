"""Test how much of the price table a refresh shuffles and writes."""

import pyarrow.parquet as pq
import pytest

from quotemill.operators import features, quotes
from quotemill.operators.keys import filter_by_key_ranges
from quotemill.schemas import BAR_KEY, BAR_SCHEMA
from quotemill.session import spread
from quotemill.sources.inputs import Inputs
from quotemill.sources.workspace import Workspace
from tests.support import assert_same_rows, day
from tests.test_query_plans import get_plan_operators


def make_bars_df(spark, close, *keys):
    return spark.createDataFrame(
        [(day(n), ticker, 1.0, 1.0, 1.0, close, 1) for ticker, n in keys], BAR_SCHEMA
    )


@pytest.fixture
def prices(cluster_like, tmp_path):
    """Return a price table with a duplicate key in its initial load, followed by two upserts."""
    table = Workspace.at(cluster_like, tmp_path).prices
    table.create_if_missing(
        make_bars_df(
            cluster_like, 1.0, *((t, n) for t in "AB" for n in range(50)), ("B", 1)
        )
    )
    table.upsert(
        make_bars_df(cluster_like, 2.0, ("A", 1), ("A", 2), ("C", 1)), check_key=False
    )
    table.upsert(make_bars_df(cluster_like, None, ("A", 2), ("A", 50)), check_key=False)
    return table


def test_merge_on_read_shares_shuffle_with_indicators(prices, small_data):
    assert_same_rows(prices.read_clustered(), prices.read())
    operators = get_plan_operators(
        features.enrich_bars(
            prices.read_clustered(), Inputs(prices.spark, small_data).companies
        )
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (2, 2)


def test_versions_are_compressed_with_zstd(prices, tmp_path):
    footers = [pq.read_metadata(file) for file in tmp_path.glob("tables/*/*/*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_batch_is_compared_only_with_stored_bars_in_its_key_ranges(prices):
    batch_df = make_bars_df(
        prices.spark, 1.0, ("A", 49), ("A", 50), ("A", 51), ("B", 3), ("B", 5), ("D", 1)
    )
    in_range_df = filter_by_key_ranges(prices.read(), batch_df, BAR_KEY).select(
        *BAR_KEY
    )
    assert_same_rows(
        in_range_df,
        [("A", day(49)), ("A", day(50)), ("B", day(3)), ("B", day(4)), ("B", day(5))],
    )
    changed_df = prices.differing(batch_df)
    summary_df = quotes.summarize_upsert(batch_df, prices.read())
    assert "BroadcastHashJoin" in get_plan_operators(
        changed_df
    ) and "BroadcastHashJoin" in get_plan_operators(summary_df)
    assert_same_rows(
        changed_df.select(*BAR_KEY), [("A", day(50)), ("A", day(51)), ("D", day(1))]
    )
    assert_same_rows(summary_df, [("A", 3, 1, 1), ("B", 2, 0, 0), ("D", 1, 1, 0)])


def test_change_detection_with_key_bounds_handles_duplicate_and_null_keys(prices):
    batch_df = make_bars_df(
        prices.spark,
        1.0,
        ("A", 0),
        ("A", 1),
        ("A", 1),
        ("A", 49),
        ("B", 1),
        ("", 3),
        (None, 3),
    )
    batch_df = batch_df.union(
        batch_df.filter("ticker = 'B'").selectExpr("date(NULL)", *batch_df.columns[1:])
    )
    changed_df = prices.differing(batch_df, quotes.key_bounds(batch_df)).select(
        *BAR_KEY
    )
    assert_same_rows(
        changed_df,
        [("A", day(1)), ("A", day(1)), ("", day(3)), (None, day(3)), ("B", None)],
    )
    assert quotes.key_bounds(batch_df.limit(0)).isEmpty()


def test_spread_on_multi_file_table_triggers_no_spark_jobs(prices):
    sc = prices.spark.sparkContext
    parallelism = sc.defaultParallelism
    prices.upsert(
        make_bars_df(prices.spark, 1.0, *(("E", n) for n in range(parallelism))),
        check_key=False,
    )
    merged_df = prices.read_clustered()
    get_job_ids = sc.statusTracker().getJobIdsForGroup
    sc.setLocalProperty("spark.jobGroup.id", "spreading")
    try:
        spread(merged_df, "ticker")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("spreading") == []
