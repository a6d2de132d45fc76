"""SQL equivalent of the daily load log."""

from quotemill.plans import common_sql as sql

RESUME_DAILY_LOADS = f"""
    WITH feed AS (
        SELECT quote_id, date, ticker, {sql.utc_day("fetched_at")} AS load_day,
            date IS NOT NULL AND ticker IS NOT NULL AS has_key,
            load_day = min(load_day) OVER (PARTITION BY date, ticker) AND is_stored IS NULL AS is_new
        FROM quote_feed LEFT JOIN (SELECT date, ticker, true AS is_stored FROM tickers_prices) USING (date, ticker)
    ), loads AS (
        SELECT load_day, count(DISTINCT (date, ticker)) FILTER (has_key) AS batch_rows,
            count(DISTINCT quote_id) FILTER (NOT has_key) AS rejected_rows,
            count(DISTINCT (date, ticker)) FILTER (has_key AND is_new) AS inserted_rows
        FROM feed GROUP BY load_day
    )
    SELECT *, batch_rows - inserted_rows AS replaced_rows,
        ((SELECT count(*) FROM tickers_prices) + sum(inserted_rows) OVER (ORDER BY load_day))::BIGINT AS total_rows
    FROM loads
"""
