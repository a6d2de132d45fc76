"""SQL equivalent of the warehouse queries run before and after a refresh."""

from quotemill.plans import enrichment_sql, workflow_sql

WAREHOUSE_ANALYSIS = f"""
WITH bars AS (
    SELECT 'before' AS stage, * FROM ({enrichment_sql.ENRICH_PRICES})
    UNION ALL SELECT 'after', * FROM ({workflow_sql.DAILY_REFRESH})
), asked AS (
    SELECT 'sectors' AS request, sector AS group_name, * FROM bars
    UNION ALL SELECT 'indexes', ticker, * FROM bars WHERE sector = 'Market Indexes'
    UNION ALL SELECT 'technology', ticker, * FROM bars WHERE sector = 'Technology'
)
SELECT stage, request, year(date)::INT AS year, group_name, count(*) AS n_bars, max(date) AS last_date,
    avg(close) AS avg_price
FROM asked GROUP BY ALL
"""
