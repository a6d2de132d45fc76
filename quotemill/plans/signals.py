"""Ranking and evaluation of scores from external models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.operators import accuracy, performance, picks, sketches, trades
from quotemill.operators.features import FUTURE_GROWTH
from quotemill.operators.keys import union_by_name
from quotemill.operators.periods import (
    DEFAULT_SPLIT_FRACTIONS,
    TRAILING_DAYS,
    SplitFractions,
    TimeSplit,
    filter_date_range,
    date_bounds,
    filter_trailing_period,
)
from quotemill.operators.trades import DEFAULT_STRATEGY, Strategy
from quotemill.session import checkpoint, run_concurrently, stage
from quotemill.sources import json_reports
from quotemill.sources.inputs import Folders, Inputs, open_inputs_and_workspace
from quotemill.sources.workspace import Workspace

STRATEGIES = {
    "default": DEFAULT_STRATEGY,
    "cheap": Strategy(stake=1000, cost_rate=0.0002, thresholds=(0.4, 0.5, 0.6)),
    "costly": Strategy(stake=250, cost_rate=0.01, thresholds=(0.5, 0.7, 0.9)),
}


def _load_scores_with_outcomes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return trades.with_outcome(inputs.scores, trades.outcomes(inputs.prices))


def _compute_outcomes_since(inputs: Inputs, start: dt.date | None) -> DataFrame:
    """Compute outcomes from ``start`` onward. Future growth is forward-looking, so earlier bars can be skipped."""
    return trades.outcomes(
        filter_date_range(inputs.prices, start) if start else inputs.prices
    )


def publish_report(workspace: Workspace, report: DataFrame) -> DataFrame:
    """Checkpoint a threshold report, then write its JSON documents and each model's best threshold."""
    report = checkpoint(report)
    run_concurrently(
        workspace.spark,
        lambda: json_reports.write_reports(report, workspace.reports),
        lambda: workspace.report(
            "best_thresholds", performance.best_thresholds(report)
        ),
    )
    return report


def prediction_ranks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank scores within each model and date."""
    return picks.with_score_rank(Inputs(spark, data_dir).scores)


def _select_picks_with_close(
    inputs: Inputs, select_picks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    is_pick_date = picks.on_pick_dates(inputs.scores)
    picks_with_close = picks.with_close(
        select_picks(inputs.scores.filter(is_pick_date)),
        inputs.prices.filter(is_pick_date),
    )
    return picks_with_close.select(
        "model_name", "date", "score_rank", "ticker", "score", "close"
    )


def top_picks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each model's three highest-scoring tickers per day for its most recent dates."""
    return _select_picks_with_close(Inputs(spark, data_dir), picks.top_picks)


def bottom_picks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each model's lowest-scoring tickers per day for its most recent dates."""
    return _select_picks_with_close(Inputs(spark, data_dir), picks.bottom_picks)


def trade_pnl(
    spark: SparkSession, data_dir: Folders, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return the P&L of one simulated trade for each score and each threshold it meets."""
    metric_columns = [
        FUTURE_GROWTH,
        "gross_pnl",
        "transaction_costs",
        "net_pnl",
        "trade_success",
    ]
    simulated_trades = trades.simulate_trades(
        _load_scores_with_outcomes(spark, data_dir), strategy
    )
    return simulated_trades.select(
        "model_name", "threshold", "date", "ticker", *metric_columns
    )


def daily_pnl_curve(
    spark: SparkSession, data_dir: Folders, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute the daily trade count, P&L, cumulative P&L and drawdown per model and threshold."""
    return performance.daily_curve(
        _load_scores_with_outcomes(spark, data_dir), strategy
    )


def threshold_report(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Compute trade-level performance metrics per model and threshold, and write one JSON document per model."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    return publish_report(
        workspace,
        performance.threshold_report(
            _load_scores_with_outcomes(spark, inputs.folders), strategy=strategy
        ),
    )


def compare_strategies(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strategies: Mapping[str, Strategy] = STRATEGIES,
) -> DataFrame:
    """Evaluate every model under each named strategy and compute its break-even cost rate.

    Scores are joined to outcomes once for all strategies. Writes one JSON document per strategy and model.
    """
    if not strategies:
        raise ValueError("There are no strategies to compare")
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    scores_with_outcomes = stage(_load_scores_with_outcomes(spark, inputs.folders))

    def evaluate_strategy(name: str) -> DataFrame:
        report = stage(
            performance.strategy_report(scores_with_outcomes, strategies[name])
        )
        json_reports.write_reports(
            report, f"{workspace.reports}/strategy-{quote(name, safe='')}"
        )
        return report.select(
            "model_name", lit(name).alias("strategy"), *report.columns[1:]
        )

    return union_by_name(
        *run_concurrently(
            spark, *(partial(evaluate_strategy, name) for name in strategies)
        )
    )


def threshold_report_daily(
    spark: SparkSession, data_dir: Folders, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Evaluate signals at daily granularity so capital, Sharpe ratio and drawdown account for same-day trades."""
    return performance.threshold_report(
        _load_scores_with_outcomes(spark, data_dir), "day", strategy
    )


def recent_period_report(
    spark: SparkSession,
    data_dir: Folders,
    days: int = TRAILING_DAYS,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Evaluate the signals from each model's trailing ``days`` days."""
    inputs = Inputs(spark, data_dir)
    recent_scores = filter_trailing_period(inputs.scores, days, per=performance.MODEL)
    models = inputs.scores.select(*performance.MODEL).distinct()
    scores_with_outcomes = trades.with_outcome(
        recent_scores, _compute_outcomes_since(inputs, date_bounds(recent_scores)[0])
    )
    return performance.threshold_report(
        scores_with_outcomes, strategy=strategy, cases=models
    )


def holdout_report(
    spark: SparkSession,
    data_dir: Folders,
    strategy: Strategy = DEFAULT_STRATEGY,
    shares: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
) -> DataFrame:
    """Evaluate signals separately on the train, validation and test splits."""
    split = TimeSplit.of(Inputs(spark, data_dir).prices, shares)
    return performance.split_report(
        _load_scores_with_outcomes(spark, data_dir), split, strategy=strategy
    )


def score_accuracy(
    spark: SparkSession,
    data_dir: Folders,
    shares: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
) -> DataFrame:
    """Compute each model's accuracy, Brier score and ROC AUC on the train, validation and test splits."""
    split_column = TimeSplit.of(Inputs(spark, data_dir).prices, shares).column()
    return accuracy.compute_accuracy_metrics(
        _load_scores_with_outcomes(spark, data_dir).withColumn("split", split_column),
        ["model_name", "split"],
    )


def best_threshold(
    spark: SparkSession, data_dir: Folders, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return the threshold with the highest Sharpe ratio for each model."""
    best_thresholds = performance.best_thresholds(
        performance.threshold_report(
            _load_scores_with_outcomes(spark, data_dir), strategy=strategy
        )
    )
    return best_thresholds.select(
        "model_name", "threshold", "sharpe_ratio", "total_trades", "total_return"
    )


def validated_threshold(
    spark: SparkSession,
    data_dir: Folders,
    strategy: Strategy = DEFAULT_STRATEGY,
    shares: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
) -> DataFrame:
    """Select each model's threshold on the validation split and report its performance on the test split."""
    inputs = Inputs(spark, data_dir)
    split = TimeSplit.of(inputs.prices, shares)
    scores_with_outcomes = trades.with_outcome(
        inputs.scores, _compute_outcomes_since(inputs, split.train_end)
    )
    report = performance.split_report(
        scores_with_outcomes, split, ["validation", "test"], strategy
    )
    return performance.validated_thresholds(report)


def metrics_json_round_trip(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Write each model's threshold report as a nested JSON document and read the documents back as rows."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    report = performance.threshold_report(
        _load_scores_with_outcomes(spark, inputs.folders), strategy=strategy
    )
    json_reports.write_reports(report, workspace.reports)
    return json_reports.read_reports(spark, workspace.reports)


def sector_signal_pnl(
    spark: SparkSession, data_dir: Folders, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Aggregate trading results by model, threshold, sector and year."""
    return performance.sector_totals(
        _load_scores_with_outcomes(spark, data_dir),
        Inputs(spark, data_dir).companies,
        strategy,
    )


def top_picks_pnl(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare the P&L of each day's top three tickers with that of all scored tickers, per model and year."""
    inputs = Inputs(spark, data_dir)
    return picks.picks_against_all(inputs.scores, trades.outcomes(inputs.prices))


def approx_capital_estimate(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate required capital per model and threshold from the approximate 75th percentile of daily trade counts."""
    return sketches.estimate_required_capital(Inputs(spark, data_dir).scores)
