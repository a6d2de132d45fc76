"""SQL equivalents of the load jobs."""

from quotemill.plans import common_sql as sql

INITIAL_LOAD_PRICES = (
    f"SELECT {sql.BAR_COLUMNS} FROM {sql.deduplicate_quotes('quote_feed')}"
)

UPSERT_PRICES = f"SELECT * FROM {sql.merged_prices('quote_feed')}"

UPSERT_COMPANIES = f"SELECT {sql.COMPANY_COLUMNS} FROM {sql.MERGED_COMPANIES}"

INCREMENTAL_BACKFILL = f"""
    SELECT {sql.BAR_COLUMNS}, last_stored_date FROM {sql.deduplicate_quotes(sql.FINALIZED_QUOTES)}
    LEFT JOIN (SELECT ticker, max(date) AS last_stored_date FROM tickers_prices GROUP BY ticker) USING (ticker)
    WHERE coalesce(date > last_stored_date, true)
"""

BATCH_KEY_CHECK = f"""
    SELECT download_id, date, ticker, if(date IS NULL OR ticker IS NULL, 'null_key', 'repeated_key') AS problem,
        count(*) AS n_rows, count(DISTINCT (open, high, low, close, volume)) AS n_versions
    FROM {sql.nan_to_null("quote_feed")}
    GROUP BY download_id, date, ticker HAVING problem = 'null_key' OR n_rows > 1
"""

PRICE_REVISIONS = f"""
    SELECT date, ticker, quote_id, {sql.changed_fields("open high low close volume")} AS changed_fields,
        s.close AS old_close, n.close AS new_close, n.close / nullif(s.close, 0) AS close_ratio
    FROM {sql.PRICES} s JOIN {sql.deduplicate_quotes("quote_feed")} n USING (date, ticker)
    WHERE len(changed_fields) > 0
"""

LISTING_CHANGES = f"""
    WITH current_list AS (FROM {sql.DAILY_COMPANY_LISTS} QUALIFY snapshot_date = max(snapshot_date) OVER ())
    SELECT coalesce(s.ticker, n.ticker) AS ticker,
        CASE WHEN s.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed' ELSE 'changed' END AS status,
        if(status = 'changed', {sql.changed_fields("company sector location founded_year date_added")}, [])
            AS changed_fields,
        s.sector AS old_sector, n.sector AS new_sector
    FROM tickers_info s FULL JOIN current_list n ON s.ticker = n.ticker
    WHERE status <> 'changed' OR len(changed_fields) > 0
"""
