"""DuckDB reference queries that give the expected output of each streaming job in tests."""

from quotemill.plans import common_sql as sql

STREAM_UPSERT_PRICES = f"""
    SELECT p.*, make_timestamp(epoch_us(fetched_at)) AS fetched_at, quote_id
    FROM {sql.merged_prices("quote_feed")} p LEFT JOIN {sql.deduplicate_quotes("quote_feed")} USING (date, ticker)
"""

STREAM_UPSERT_COMPANIES = f"SELECT * FROM {sql.MERGED_COMPANIES}"

STREAM_INDICATORS = f"""
    SELECT ticker, date, close, ma_7, ma_10, ma_20, ma_30, ma_100, macd, rsi
    FROM {sql.with_trend(sql.merged_prices("quote_feed"))}
    WHERE ticker IN (SELECT ticker FROM quote_feed WHERE date IS NOT NULL)
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""

STREAM_TICKER_FRESHNESS = f"""
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
        make_timestamp(epoch_us(max(fetched_at))) AS last_fetched_at,
        last(close ORDER BY date, fetched_at, quote_id) AS last_close
    FROM {sql.nan_to_null("quote_feed")} WHERE date IS NOT NULL AND ticker IS NOT NULL GROUP BY ticker
"""

STREAM_LOAD_COUNTS = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS n_rows,
        count(DISTINCT download_id) AS n_downloads, count(*) FILTER (date IS NULL OR ticker IS NULL) AS n_keyless,
        count(*) FILTER (close IS NULL) AS n_missing_close
    FROM (SELECT DISTINCT ON (quote_id) * FROM {sql.nan_to_null("quote_feed")}) GROUP BY hour_start
"""

STREAM_TRADE_TOTALS = f"""
    SELECT model_name, threshold, count(*) AS total_trades, coalesce(sum(gross_pnl), 0) AS total_gross_pnl,
        coalesce(sum(net_pnl), 0) AS total_net_pnl, 100 * avg(trade_success) AS hit_rate,
        avg(net_pnl) AS avg_trade_return
    FROM {sql.trades()} GROUP BY ALL
"""

STREAM_DAILY_TOP_PICKS = f"""
    SELECT model_name, date, score_rank, ticker, score FROM {sql.RANKED_SCORES} WHERE score_rank <= 3
"""
