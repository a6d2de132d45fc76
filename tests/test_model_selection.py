"""Test model, threshold and strategy selection, and their out-of-sample evaluation."""

import json

import pytest
from quotemill.operators.trades import Strategy
from quotemill.plans import common_sql as sql
from quotemill.plans import exploration, signals, signals_sql, watchlists
from quotemill.plans.model_selection import (
    Candidate,
    tune_models,
    walk_forward_backtest,
)
from tests.support import (
    assert_same_rows,
    make_bars,
    day,
    read_table,
    run_sql,
    write_tables,
)


def test_insufficient_history_and_unknown_models(spark, empty_data, tmp_path):
    assert walk_forward_backtest(
        spark, write_tables(tmp_path, tickers_prices=make_bars([1.0] * 40))
    ).isEmpty()
    for job in (tune_models, walk_forward_backtest):
        with pytest.raises(ValueError, match="no bars"):
            job(spark, empty_data)
    with pytest.raises(ValueError, match="Unknown model"):
        tune_models(spark, empty_data, candidates=[Candidate("crystal_ball", 1, 1)])


def test_watchlist_best_model_matches_per_watchlist_threshold_report(
    cluster_like, awkward_data
):
    expected = []
    for watchlist_id in (
        row["watchlist_id"] for row in read_table(awkward_data, "watchlists")
    ):
        report_sql = f"""
            WITH model_scores AS (
                FROM main.model_scores
                WHERE ticker IN (SELECT ticker FROM {sql.requested_tickers()} WHERE watchlist_id = {watchlist_id})
            ), best AS (
                FROM ({signals_sql.THRESHOLD_REPORT}) WINDOW model AS (PARTITION BY model_name)
                QUALIFY max(total_trades) OVER model > 0
                    AND row_number() OVER (model ORDER BY round(sharpe_ratio, 9) DESC, threshold) = 1
            )
            SELECT model_name, threshold, total_trades, sharpe_ratio, hit_rate, total_return, max_drawdown,
                row_number() OVER (ORDER BY round(sharpe_ratio, 9) DESC, model_name)
            FROM best
        """
        expected += [
            (watchlist_id, *row.values())
            for row in run_sql(report_sql, awkward_data).to_pylist()
        ]
    assert_same_rows(
        watchlists.watchlist_best_model(cluster_like, awkward_data), expected
    )
    assert {row[0] for row in expected} == {1, 2, 5, 6}


@pytest.fixture
def four_outcomes(tmp_path):
    """Write scores 0.9, 0.6, 0.6 and 0.2 with forward returns +20%, +10%, -10% and 0%, plus one with no outcome."""
    scores = [
        ("m", day(offset), "AAA", score)
        for offset, score in enumerate([0.9, 0.6, 0.6, 0.2, 0.95])
    ]
    return write_tables(
        tmp_path,
        tickers_prices=make_bars([10.0] * 30 + [12.0, 11.0, 9.0, 10.0]),
        model_scores=scores,
    )


def test_strategy_metrics_match_known_values(spark, four_outcomes):
    result_df = signals.compare_strategies(
        spark, four_outcomes, strategies={"a/b": Strategy(50, 0.01, [0.5, 0.92, 1])}
    )
    assert_same_rows(
        result_df.select(
            "threshold",
            "total_trades",
            "total_net_pnl",
            "total_return",
            "break_even_cost",
            "is_best",
        ),
        [
            (0.5, 4, 7.0, 7 / 15, 0.1 / 3, True),
            (0.92, 1, 0.0, 0.0, None, False),
            (1.0, 0, None, 0.0, None, False),
        ],
    )


def test_accuracy_metrics_match_known_values(spark, four_outcomes):
    brier = (0.1**2 + 0.4**2 + 0.6**2 + 0.2**2) / 4
    assert_same_rows(
        signals.score_accuracy(spark, four_outcomes),
        [("m", "train", 4, 0.5, 0.75, brier, 3.5 / 4)],
    )


def test_market_risk_and_data_quality_metrics_match_known_values(spark, tmp_path):
    bars = make_bars([100.0, 110.0, 50.0, 99.0], "INDEX") + make_bars(
        [10.0, 12.0, 0.0, 9.6]
    )
    data_dir = write_tables(
        tmp_path, tickers_prices=[*bars, (day(9), "AAA", 1.0, 1.0, 2.0, None, None)]
    )
    risk_df = exploration.market_risk(spark, data_dir, "INDEX").filter("ticker = 'AAA'")
    assert_same_rows(risk_df, [("AAA", 3, 2.0, 1.0, -20.0, -10.0)])
    quality_df = exploration.price_faults(spark, data_dir).filter("ticker = 'AAA'")
    assert_same_rows(quality_df, [("AAA", 5, day(0), day(9), 6, 1, 1, 1, 1)])
