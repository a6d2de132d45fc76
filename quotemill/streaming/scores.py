"""Streaming tables built from the model score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotemill.operators import trades
from quotemill.operators.features import FUTURE_GROWTH
from quotemill.operators.keys import build_pushdown_filter
from quotemill.operators.periods import filter_date_range, date_bounds
from quotemill.operators.picks import MODEL_DAY, daily_top
from quotemill.operators.trades import DEFAULT_STRATEGY, Strategy
from quotemill.schemas import BAR_KEY
from quotemill.sources.workspace import Workspace
from quotemill.streaming.live import LiveTable

OUTCOMES_SCHEMA = f"ticker STRING, date DATE, {FUTURE_GROWTH} DOUBLE"
TRADE_SUMS_SCHEMA = (
    "model_name STRING, threshold DOUBLE, n_trades BIGINT, n_priced BIGINT, n_hits BIGINT, gross_pnl DOUBLE, "
    "net_pnl DOUBLE, last_batch BIGINT"
)
# SQL expressions for a single trade's contribution to each running sum.
_TRADE_METRIC_EXPRS = {
    "n_trades": "1",
    "n_priced": "int(net_pnl IS NOT NULL)",
    "n_hits": "trade_success",
    "gross_pnl": "coalesce(gross_pnl, 0)",
    "net_pnl": "coalesce(net_pnl, 0)",
}
DAILY_PICKS_SCHEMA = (
    "model_name STRING, date DATE, score_rank INT, ticker STRING, score DOUBLE"
)


def live_trade_sums(
    scores: DataFrame,
    workspace: Workspace,
    bars: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> LiveTable:
    """Maintain running sums per model and threshold, as input to `trade_totals`.

    Future growth is precomputed once and sorted by date, so a micro-batch reads only its own dates and tickers.
    Each row stores the ID of the last batch applied, so a retried batch is not double-counted.
    """
    key = ["model_name", "threshold"]
    table = workspace.table("trade_sums", TRADE_SUMS_SCHEMA, key)
    outcomes = workspace.table("outcomes", OUTCOMES_SCHEMA, BAR_KEY)
    outcomes.create_if_missing(
        trades.outcomes(bars)
        .repartitionByRange("date")
        .sortWithinPartitions("date", "ticker")
    )

    def prepare_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_outcomes = filter_date_range(outcomes.read(), *date_bounds(batch)).filter(
            build_pushdown_filter(batch, "ticker")
        )
        batch_trades = trades.simulate_trades(
            trades.with_outcome(batch, batch_outcomes), strategy
        )
        increments = batch_trades.selectExpr(
            *key, *(f"{expr} AS {name}" for name, expr in _TRADE_METRIC_EXPRS.items())
        )
        return (
            increments.unionByName(table.read(), allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                *(F.sum(name).alias(name) for name in _TRADE_METRIC_EXPRS),
                F.max("last_batch").alias("counted"),
            )
            .filter(f"counted IS DISTINCT FROM {batch_id}")
            .withColumn("last_batch", lit(batch_id))
        )

    return LiveTable(scores, table, prepare_updates)


def trade_totals(trade_sums: DataFrame) -> DataFrame:
    """Compute trade count, total PnL, hit rate in percent and average PnL from the `live_trade_sums` table."""
    return trade_sums.selectExpr(
        "model_name",
        "threshold",
        "n_trades AS total_trades",
        "gross_pnl AS total_gross_pnl",
        "net_pnl AS total_net_pnl",
        "100 * (n_hits / n_trades) AS hit_rate",
        "try_divide(net_pnl, n_priced) AS avg_trade_return",
    )


def live_daily_picks(scores: DataFrame, workspace: Workspace) -> LiveTable:
    """Maintain each model's top tickers per day by re-ranking each micro-batch's picks with the existing ones."""
    table = workspace.table(
        "daily_picks", DAILY_PICKS_SCHEMA, [*MODEL_DAY, "score_rank"]
    )

    def prepare_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_picks = daily_top(batch).drop("score_rank")
        existing_picks = (
            table.read()
            .drop("score_rank")
            .join(batch.select(*MODEL_DAY).distinct(), list(MODEL_DAY))
        )
        return daily_top(batch_picks.unionByName(existing_picks).distinct())

    return LiveTable(scores, table, prepare_updates)
