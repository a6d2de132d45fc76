"""SQL equivalent of the daily refresh."""

from quotemill.plans import common_sql as sql

_REFRESHED_PRICES = sql.merged_prices(
    sql.watchlist_finalized_quotes(sql.CLEAN_LISTINGS)
)

DAILY_REFRESH = f"SELECT * FROM {sql.with_sector(sql.with_trend(_REFRESHED_PRICES), sql.MERGED_COMPANIES)}"

# Every run reads the same feed, so only the first run that requests a ticker inserts or updates its bars.
TICKER_SET_RUNS = f"""
WITH asked AS (
    SELECT 1 AS run_no, unnest(['KVQR', 'ZELQ', 'QUMB', 'XARV', 'VYNQ']) AS ticker
    UNION SELECT 2, unnest(['^ZQX', 'SPY', 'VOO', 'KVQR'])
    UNION SELECT 3, ticker FROM {sql.CLEAN_LISTINGS}
), effects AS (
    SELECT n.ticker, count(*) AS merged, count(*) FILTER (s.date IS NULL) AS inserted,
        count(s.date) FILTER (len({sql.changed_fields("open high low close volume")}) > 0) AS changed
    FROM {sql.deduplicate_quotes(sql.FINALIZED_QUOTES)} n LEFT JOIN {sql.PRICES} s ON s.ticker = n.ticker AND s.date = n.date
    GROUP BY n.ticker
), loaded AS (
    SELECT ticker, count(*) AS bars, max(date) AS last_date, last(close ORDER BY date) AS last_close
    FROM {sql.nan_to_null(sql.merged_prices(sql.FINALIZED_QUOTES))} GROUP BY ticker
)
SELECT run_no, ticker, coalesce(merged, 0) AS batch_rows, if(is_first, coalesce(inserted, 0), 0) AS inserted_rows,
    if(is_first, coalesce(changed, 0), 0) AS changed_rows, coalesce(bars, 0) AS n_bars, last_date, last_close
FROM (SELECT *, run_no = min(run_no) OVER (PARTITION BY ticker) AS is_first FROM asked)
LEFT JOIN effects USING (ticker) LEFT JOIN loaded USING (ticker)
"""
