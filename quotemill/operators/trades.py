"""Simulate trades from model scores and compute their profit and loss (PnL).

Each trade invests a fixed amount at a ticker's close and sells 30 bars later. A trade with an unknown exit
price is still counted, as an unsuccessful trade with no PnL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quotemill.functions.columns import sql_double
from quotemill.operators.features import FUTURE_GROWTH, with_future_growth
from quotemill.operators.indicators import HOLDING_BARS
from quotemill.schemas import BAR_KEY


@dataclass(frozen=True)
class Strategy:
    """Trading parameters: stake per trade, transaction cost rate (on both entry and exit) and score thresholds."""

    stake: float = 100.0
    cost_rate: float = 0.001
    thresholds: Sequence[float] = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75)

    def __post_init__(self) -> None:
        if self.stake <= 0 or not 0 < len(self.thresholds) == len(set(self.thresholds)):
            raise ValueError(
                "A strategy needs a positive stake and one or more different thresholds"
            )

    @property
    def capital_per_daily_trade(self) -> float:
        """The capital required to open one trade per day."""
        return float(self.stake * HOLDING_BARS)


DEFAULT_STRATEGY = Strategy()


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Filter to rows whose ``score`` is neither null nor NaN."""
    if "score" not in scores.columns:
        raise ValueError(f"There is no score column among {scores.columns}")
    return scores.filter("score IS NOT NULL AND NOT isnan(score)")


def filter_tradable_scores(
    scores: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Filter to scores that meet the lowest threshold. Unlike a per-threshold filter, this one is pushed down."""
    return filter_valid_scores(scores).filter(col("score") >= min(strategy.thresholds))


def outcomes(bars: DataFrame) -> DataFrame:
    """Return the future growth per ticker and date, excluding nulls."""
    growth = with_future_growth(bars.select(*BAR_KEY, "close")).drop("close")
    return growth.filter(col(FUTURE_GROWTH).isNotNull())


def with_outcome(scores: DataFrame, known_outcomes: DataFrame) -> DataFrame:
    """Add the future growth from `outcomes`. The join key is ticker and date, so no single model causes skew."""
    return scores.join(known_outcomes, list(BAR_KEY), "left")


def explode_thresholds(
    df: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Repeat each row for every ``threshold``."""
    thresholds = ", ".join(map(sql_double, strategy.thresholds))
    return df.selectExpr("*", f"explode(array({thresholds})) AS threshold")


def generate_signals(
    scores: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return one row for each score and each ``threshold`` it meets."""
    return explode_thresholds(
        filter_tradable_scores(scores, strategy), strategy
    ).filter("score >= threshold")


def with_pnl(df: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Add PnL columns, treating each row as a trade. ``trade_success`` means the price rose, regardless of costs."""
    gross_pnl = f"{sql_double(strategy.stake)} * ({FUTURE_GROWTH} - 1)"
    costs = sql_double(-2 * strategy.cost_rate * strategy.stake)
    return df.selectExpr(
        "*",
        f"{gross_pnl} AS gross_pnl",
        f"{costs} AS transaction_costs",
        f"{gross_pnl} + {costs} AS net_pnl",
        f"if({FUTURE_GROWTH} > 1, 1, 0) AS trade_success",
    )


def simulate_trades(
    scores: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return the output of `generate_signals` with PnL. The input must have score and future growth columns."""
    return generate_signals(with_pnl(scores, strategy), strategy)


def trade_totals(trades: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute trade count, total PnL, hit rate in percent and mean PnL per group. Supports streaming DataFrames."""
    return trades.groupBy(*groups).agg(
        expr("count(*) AS total_trades"),
        expr("coalesce(sum(gross_pnl), 0) AS total_gross_pnl"),
        expr("coalesce(sum(net_pnl), 0) AS total_net_pnl"),
        expr("100 * avg(trade_success) AS hit_rate"),
        expr("avg(net_pnl) AS avg_trade_return"),
    )
