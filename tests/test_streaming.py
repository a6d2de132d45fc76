"""Tests that streams neither lose nor duplicate rows after a crash, on feed growth, or with late or duplicate input."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.operators.keys import union_by_name
from quotemill.plans.company_extracts import clean_companies
from quotemill.session import run_concurrently
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import Table
from quotemill.sources.workspace import Workspace
from quotemill.streaming import feeds, jobs, jobs_sql
from quotemill.streaming.live import NUM_REPLAY_BATCHES, read_file_stream
from tests import awkward_tables
from tests.support import assert_same_rows, fail_on_call, run_sql, write_tables

STREAMING_JOBS = [name for name in vars(jobs) if name.startswith("stream_")]


def assert_stream_matches_sql(spark, name, data_dir, output_dir):
    assert_same_rows(
        getattr(jobs, name)(spark, data_dir, output_dir),
        run_sql(getattr(jobs_sql, name.upper()), data_dir),
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_after_crash(spark, awkward_data, tmp_path, monkeypatch, name):
    fail_on_call(monkeypatch, Table, "upsert", 2, afterwards=True)
    with pytest.raises(StreamingQueryException, match="crash"):
        getattr(jobs, name)(spark, awkward_data, tmp_path)
    assert_stream_matches_sql(spark, name, awkward_data, tmp_path)


def test_concurrent_streams_process_rewritten_feeds_in_shared_workspace(
    spark, tmp_path
):
    tables = awkward_tables.build_tables()
    output_dir = tmp_path / "out"
    partial_feeds = {
        feed: tables[feed][::2]
        for feed in ("quote_feed", "company_feed", "model_scores")
    }
    for input_tables in (tables | partial_feeds, tables):
        data_dir = write_tables(tmp_path / "data", **input_tables)
        run_concurrently(
            spark,
            *(
                lambda name=name: assert_stream_matches_sql(
                    spark, name, data_dir, output_dir
                )
                for name in STREAMING_JOBS
            ),
        )
    commit_counts = [
        len(list(commits_dir.glob("[0-9]*")))
        for commits_dir in output_dir.glob("tables/*/progress/commits")
    ]
    assert commit_counts == [2 * NUM_REPLAY_BATCHES] * len(STREAMING_JOBS)


def test_appended_files_are_processed_exactly_once(spark, awkward_data, tmp_path):
    scores_df = Inputs(spark, awkward_data).scores
    data_dir = f"{tmp_path}/my data"
    for predicate in ("day(date) < 20", "day(date) >= 20", None):
        if predicate:
            scores_df.filter(predicate).write.parquet(
                f"{data_dir}/model_scores.parquet", mode="append"
            )
        totals_df = jobs.stream_trade_totals(
            spark, [data_dir, awkward_data], tmp_path / "out"
        )
    assert_same_rows(totals_df, run_sql(jobs_sql.STREAM_TRADE_TOTALS, awkward_data))


def test_stream_quarantines_same_rows_as_batch_job(spark, awkward_data, tmp_path):
    workspace = Workspace.at(spark, tmp_path)
    jobs.stream_upsert_companies(spark, awkward_data, tmp_path)
    valid_df = clean_companies(spark, awkward_data, tmp_path)
    quarantined_df = workspace.quarantined("listings")
    assert_same_rows(
        quarantined_df.drop("reason"),
        Inputs(spark, awkward_data).listings.join(valid_df, "listing_id", "left_anti"),
    )
    quarantined_batches = (
        workspace.quarantined(f"streamed_listings/batch={batch_id}")
        for batch_id in range(NUM_REPLAY_BATCHES)
    )
    assert_same_rows(union_by_name(*quarantined_batches), quarantined_df)


def test_late_and_duplicate_rows_do_not_change_results(spark, awkward_data, tmp_path):
    inputs = Inputs(spark, awkward_data)
    workspace = Workspace.at(spark, tmp_path)
    inbox_dir = f"{tmp_path}/inbox"
    quote_stream = read_file_stream(spark, inbox_dir, "quote_feed")
    prices = feeds.live_prices(quote_stream, workspace, inputs.prices)
    counts = feeds.live_load_counts(quote_stream, workspace)
    latest_quotes_df = inputs.quotes.orderBy("fetched_at", ascending=False).limit(500)
    for batch_id, batch_df in enumerate([latest_quotes_df, inputs.quotes]):
        batch_df.write.parquet(f"{inbox_dir}/{batch_id}")
        prices.catch_up()
        counts.catch_up(state_partitions=2)
    assert_same_rows(
        prices.table.read(), run_sql(jobs_sql.STREAM_UPSERT_PRICES, awkward_data)
    )
    assert_same_rows(
        counts.table.read(), run_sql(jobs_sql.STREAM_LOAD_COUNTS, awkward_data)
    )


@pytest.mark.parametrize("absent", ["close", "volume", "ticker", "date", "fetched_at"])
def test_missing_column_fails_stream_until_file_is_replaced(
    spark, awkward_data, tmp_path, absent
):
    existing_prices_df = Inputs(spark, awkward_data).prices
    quotes = pq.read_table(f"{awkward_data}/quote_feed.parquet")
    quote_stream = read_file_stream(spark, f"{tmp_path}/inbox", "quote_feed")
    prices = feeds.live_prices(
        quote_stream, Workspace.at(spark, tmp_path), existing_prices_df
    )
    initial_rows = prices.table.read().toArrow()

    pq.write_table(quotes.drop_columns(absent), tmp_path / "inbox" / "download.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"download.parquet lacks the column {absent}"
    ):
        prices.catch_up()
    assert_same_rows(prices.table.read(), initial_rows)

    pq.write_table(quotes, tmp_path / "inbox" / "download.parquet")
    prices.catch_up()
    assert_same_rows(
        prices.table.read(), run_sql(jobs_sql.STREAM_UPSERT_PRICES, awkward_data)
    )
