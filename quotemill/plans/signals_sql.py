"""SQL equivalents of the rank, pick and trading performance plans. The capital estimate has no SQL equivalent."""

from quotemill.plans import common_sql as sql

_MODELS = "(SELECT DISTINCT model_name FROM model_scores)"


def _report(
    scores: str = "model_scores",
    step: str = "ticker, date",
    groups: str = "model_name",
    cases: str = _MODELS,
) -> str:
    keys = f"{groups}, threshold"
    running_window = f"OVER (PARTITION BY {keys} ORDER BY {step})"
    return f"""
        WITH trades AS {sql.trades(scores)},
        steps AS (SELECT {keys}, {step}, count(*) AS n, coalesce(sum(net_pnl), 0) AS pnl FROM trades GROUP BY ALL),
        curve AS (
            SELECT *, total - max(total) {running_window} AS fall FROM (SELECT *, sum(pnl) {running_window} AS total FROM steps)
        ), series AS (
            SELECT {keys}, 3000 * quantile_cont(n, 0.75) AS capital, avg(n) AS per_step, min(fall) AS fall,
                if(count(DISTINCT pnl) > 1, sqrt(252) * avg(pnl) / stddev_samp(pnl), 0) AS sharpe
            FROM curve GROUP BY ALL
        ), totals AS (
            SELECT {keys}, count(*) AS n, coalesce(sum(net_pnl), 0) AS net, avg(net_pnl) AS mean,
                avg(trade_success) AS hits, max(date) - min(date) AS days,
                sum(net_pnl) FILTER (net_pnl > 0) AS wins, -sum(net_pnl) FILTER (net_pnl < 0) AS losses
            FROM trades GROUP BY ALL
        )
        SELECT {keys}, coalesce(n, 0) AS total_trades,
            CASE WHEN coalesce(days, 0) = 0 THEN 0 WHEN net < -capital THEN 'nan'::DOUBLE
                ELSE 100 * (pow(1 + net / capital, 365.25 / days) - 1) END AS cagr,
            coalesce(sharpe, 0) AS sharpe_ratio, coalesce(100 * fall / capital, 0) AS max_drawdown,
            coalesce(100 * hits, 0) AS hit_rate,
            CASE WHEN wins IS NULL THEN 0 ELSE coalesce(wins / losses, 'inf'::DOUBLE) END AS profit_factor,
            coalesce(100 * net / capital, 0) AS total_return, if(n IS NULL, 0, mean) AS avg_trade_return,
            capital AS estimated_capital, net AS total_net_pnl, per_step AS avg_daily_trades
        FROM (SELECT *, {sql.THRESHOLDS} AS threshold FROM {cases})
        LEFT JOIN totals USING ({keys}) LEFT JOIN series USING ({keys})
    """


def _recent_picks(condition: str) -> str:
    return f"""
        SELECT model_name, date, score_rank, ticker, score, close
        FROM {sql.RANKED_SCORES} r LEFT JOIN {sql.PRICES} USING (date, ticker) WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY date DESC, score_rank DESC) <= 20
    """


_IS_BEST_THRESHOLD = "row_number() OVER (PARTITION BY model_name ORDER BY round(sharpe_ratio, 10) DESC, threshold) = 1"

PREDICTION_RANKS = f"""
    SELECT * FROM {sql.RANKED_SCORES}
    UNION ALL SELECT model_name, date, ticker, NULL, NULL FROM model_scores WHERE coalesce(isnan(score), true)
"""

TOP_PICKS = _recent_picks("score_rank <= 3")

BOTTOM_PICKS = _recent_picks("""score_rank >= (
        SELECT count(*) - 2 FROM model_scores s WHERE s.model_name = r.model_name
        GROUP BY s.date ORDER BY s.date DESC LIMIT 1
    )""")

TRADE_PNL = f"""
    SELECT model_name, threshold, date, ticker, growth_future_30d, gross_pnl, transaction_costs, net_pnl,
        trade_success
    FROM {sql.trades()}
"""

DAILY_PNL_CURVE = f"""
    WITH days AS (
        SELECT model_name, threshold, date, count(*) AS n_trades, coalesce(sum(net_pnl), 0) AS net_pnl
        FROM {sql.trades()} GROUP BY ALL
    ), sums AS (
        SELECT *, sum(net_pnl) OVER (PARTITION BY model_name, threshold ORDER BY date) AS cumulative_pnl FROM days
    )
    SELECT *, max(cumulative_pnl) OVER (PARTITION BY model_name, threshold ORDER BY date) AS peak_pnl,
        cumulative_pnl - peak_pnl AS drawdown
    FROM sums
"""

THRESHOLD_REPORT = _report()

THRESHOLD_REPORT_DAILY = _report(step="date")

RECENT_PERIOD_REPORT = _report(
    "(FROM model_scores QUALIFY max(date) OVER (PARTITION BY model_name) - date <= 549)"
)

HOLDOUT_REPORT = _report(
    sql.with_split("model_scores"),
    groups="model_name, split",
    cases=f"(SELECT *, unnest(['train', 'validation', 'test']) AS split FROM {_MODELS})",
)

BEST_THRESHOLD = f"""
    SELECT model_name, threshold, sharpe_ratio, total_trades, total_return FROM ({THRESHOLD_REPORT})
    QUALIFY {_IS_BEST_THRESHOLD}
"""

VALIDATED_THRESHOLD = f"""
    WITH report AS ({HOLDOUT_REPORT})
    SELECT model_name, threshold, v.sharpe_ratio AS validation_sharpe, t.total_trades AS test_trades,
        t.sharpe_ratio AS test_sharpe, t.hit_rate AS test_hit_rate, t.total_return AS test_total_return,
        t.max_drawdown AS test_max_drawdown
    FROM (FROM report WHERE split = 'validation' QUALIFY {_IS_BEST_THRESHOLD}) v
    JOIN (FROM report WHERE split = 'test') t USING (model_name, threshold)
"""

METRICS_JSON_ROUND_TRIP = f"""
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold)::INT AS position,
        * EXCLUDE (model_name)
    FROM ({THRESHOLD_REPORT})
"""

SECTOR_SIGNAL_PNL = f"""
    SELECT model_name, threshold, sector, year(date)::INT AS year, count(*) AS total_trades,
        coalesce(sum(net_pnl), 0) AS total_net_pnl, 100 * avg(trade_success) AS hit_rate
    FROM {sql.with_sector(sql.trades())} GROUP BY ALL
"""

TOP_PICKS_PNL = f"""
    SELECT model_name, year(date)::INT AS year, count(*) FILTER (picked) AS n_picks,
        coalesce(sum(net_pnl) FILTER (picked), 0) AS total_net_pnl,
        100 * avg(trade_success) FILTER (picked) AS hit_rate, avg(net_pnl) FILTER (picked) AS avg_pick_return,
        avg(net_pnl) AS avg_all_return
    FROM (SELECT *, score_rank <= 3 AS picked FROM {sql.with_pnl(sql.RANKED_SCORES)}) GROUP BY ALL
"""

SCORE_ACCURACY = f"""
    WITH ranked AS (
        SELECT model_name, split, score, trade_success AS y,
            rank() OVER (PARTITION BY model_name, split ORDER BY score)
                + (count(*) OVER (PARTITION BY model_name, split, score) - 1) / 2 AS mid_rank
        FROM {sql.with_pnl(sql.with_split("model_scores"))} WHERE NOT isnan(score) AND growth_future_30d IS NOT NULL
    )
    SELECT model_name, split, count(*) AS n_scores, avg(y) AS positive_share,
        avg(if(score >= 0.5, y, 1 - y)) AS accuracy, avg((score - y) ** 2) AS brier_score,
        (avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS roc_auc
    FROM ranked GROUP BY ALL
"""
