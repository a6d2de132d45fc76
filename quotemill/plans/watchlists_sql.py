"""SQL equivalents of the per-watchlist queries."""

from quotemill.plans import common_sql as sql

RESOLVE_UNIVERSE = f"""
    SELECT watchlist_id, ticker, ticker IN (SELECT ticker FROM tickers_info) AS listed,
        (SELECT count(*) FROM tickers_prices p WHERE p.ticker = r.ticker) AS n_bars
    FROM {sql.requested_tickers()} r
"""

MISSING_TICKERS = f"""
    SELECT ticker, count(*) AS n_watchlists FROM {sql.requested_tickers()} ANTI JOIN quote_feed USING (ticker) GROUP BY ticker
"""

YEARLY_AVG_FOR_SELECTION = f"""
    SELECT watchlist_id, year(date)::INT AS year, ticker, avg(close) AS avg_price
    FROM {sql.requested_tickers("(SELECT DISTINCT ticker FROM tickers_prices)")}
    JOIN {sql.with_sector(sql.PRICES)} USING (ticker)
    WHERE sector IN ('Technology', 'Market Indexes') GROUP BY ALL
"""

WATCHLIST_VS_INDEX = f"""
    WITH growths AS (
        SELECT ticker, last(close ORDER BY date) / first(close ORDER BY date) AS growth FROM {sql.PRICES}
        WHERE close > 0 AND date >= (SELECT max(date) - 549 FROM tickers_prices)
        GROUP BY ticker HAVING count(*) >= 2
    ), market AS (SELECT growth FROM growths WHERE ticker = '^ZQX')
    SELECT watchlist_id, count(growth) AS n_members, avg(growth) AS avg_growth, (FROM market) AS index_growth,
        count(*) FILTER (growth > (FROM market)) AS n_beating_index
    FROM watchlists LEFT JOIN {sql.requested_tickers()} USING (watchlist_id) LEFT JOIN growths USING (ticker)
    GROUP BY watchlist_id
"""
