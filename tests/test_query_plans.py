"""Test the physical plan properties that the jobs need in order to scale."""

import contextlib
import io
import re

import pytest
from quotemill.operators import features, quotes, trades
from quotemill.plans import (
    company_extracts,
    exploration,
    model_inputs,
    presets,
    signals,
    watchlists,
)
from quotemill.sources.inputs import Inputs
from quotemill.sources.workspace import Workspace
from quotemill.streaming import feeds, scores
from tests.support import day


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture
def inputs(cluster_like, small_data):
    return Inputs(cluster_like, small_data)


@pytest.mark.parametrize(
    "derive", [features.with_trend, features.price_features, features.quote_features]
)
def test_all_indicators_share_one_shuffle_and_one_sort(inputs, derive):
    operators = get_plan_operators(derive(inputs.prices))
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert ("MapInArrow" in operators) == (derive is features.quote_features)


def test_large_company_join_does_not_reshuffle_bars(inputs):
    assert (
        get_plan_operators(features.enrich_bars(inputs.prices, inputs.companies)).count(
            "Exchange"
        )
        == 2
    )
    assert (
        get_plan_operators(
            features.model_features(inputs.prices, inputs.market_lists)
        ).count("Exchange")
        == 2
    )


def test_predicate_pushdown_and_column_pruning(spark, small_data):
    assert "EqualTo(ticker,KVQR)" in get_query_plan(
        presets.ticker_history(spark, small_data)
    )
    assert "GreaterThanOrEqual(date,2024-10-01)" in get_query_plan(
        exploration.recent_price_means(spark, small_data)
    )
    pnl_plan = get_query_plan(signals.trade_pnl(spark, small_data))
    assert (
        "GreaterThanOrEqual(score,0.5)" in pnl_plan
        and "struct<date:date,ticker:string,close:double>" in pnl_plan
    )


def capture_last_arguments(monkeypatch, target, name):
    """Spy on a callable and return a list that records the last positional argument of each call."""
    captured, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: captured.append(args[-1]) or original(*args)
    )
    return captured


def test_ingest_result_and_report_dynamically_prune_unwatched_tickers(
    spark, small_data, monkeypatch
):
    report_dfs = capture_last_arguments(monkeypatch, Workspace, "report")
    for df in (presets.ingest_quote_files(spark, small_data), report_dfs[0]):
        assert "dynamicpruningexpression(symbol" in get_query_plan(df)


@pytest.mark.parametrize(
    "job", [signals.recent_period_report, signals.validated_threshold]
)
def test_recent_period_reports_push_down_date_filter(
    spark, small_data, monkeypatch, job
):
    captured_dfs = capture_last_arguments(monkeypatch, trades, "outcomes")
    job(spark, small_data)
    assert "GreaterThanOrEqual(date," in get_query_plan(*captured_dfs)


@pytest.mark.parametrize("job", [company_extracts.offline_extract_companies])
def test_cached_files_are_parsed_once(spark, small_data, job):
    assert "content" not in get_query_plan(job(spark, small_data))


def test_python_udf_receives_only_cells_with_html_entities(spark, small_data):
    cells_df = company_extracts.html_first_table(spark, small_data)
    assert get_plan_operators(cells_df).count("ArrowEvalPython") == 1
    assert re.search(
        r"decode\(array_distinct\(filter\(.*Contains\(.*&", get_query_plan(cells_df)
    )


def test_live_table_read_skips_window_for_unchanged_rows(inputs, tmp_path):
    live = feeds.live_prices(
        inputs.quotes, Workspace.at(inputs.spark, tmp_path), inputs.prices
    )
    live.table.upsert(live.changes(inputs.quotes.limit(5), 0))
    changed_plan, _, unchanged_plan = (
        get_query_plan(live.table.read()).partition("\n\n")[0].partition("\n   +- ")
    )
    assert (
        "LeftSemi" in changed_plan
        and "LeftAnti" in unchanged_plan
        and "Window" not in unchanged_plan
    )


def test_small_batch_pushes_key_filters_down_to_stored_tables(inputs, tmp_path):
    workspace = Workspace.at(inputs.spark, tmp_path)
    batch_df = inputs.quotes.filter("ticker = 'KVQR'")
    plan = get_query_plan(
        feeds.live_indicators(batch_df, workspace, inputs.prices).changes(batch_df, 0)
    )
    assert re.search(
        r"EqualTo\(ticker,KVQR\).*\nReadSchema: struct<ticker:string,tail:", plan
    )
    batch_df = inputs.spark.createDataFrame(
        [("model", day(0), "KVQR", 0.9)], inputs.scores.schema
    )
    plan = get_query_plan(
        scores.live_trade_sums(batch_df, workspace, inputs.prices).changes(batch_df, 0)
    )
    assert "LessThanOrEqual(date,2024-01-01), EqualTo(ticker,KVQR)" in plan


@pytest.mark.parametrize(
    "job",
    [
        watchlists.resolve_universe,
        watchlists.missing_tickers,
        watchlists.yearly_avg_for_selection,
        presets.watchlist_vs_index,
        model_inputs.split_summary,
        signals.threshold_report_daily,
    ],
)
def test_jobs_avoid_cartesian_products_and_forced_broadcasts(
    cluster_like, small_data, job
):
    assert not {"CartesianProduct", "BroadcastExchange"} & set(
        get_plan_operators(job(cluster_like, small_data))
    )
