"""SQL equivalents of the enriched table and the other views of the stored bars."""

from quotemill.plans import common_sql as sql

ENRICH_PRICES = f"SELECT * FROM {sql.with_sector(sql.with_trend('tickers_prices'))}"

_MERGED_PRICES = sql.merged_prices("quote_feed")
INCREMENTAL_ENRICH = f"""
    WITH changes AS (
        SELECT date, ticker, true AS differs FROM (FROM {sql.nan_to_null(_MERGED_PRICES)} EXCEPT FROM {sql.PRICES})
    )
    SELECT * EXCLUDE (differs), differs IS NOT NULL AS touched
    FROM {sql.with_sector(sql.with_trend(_MERGED_PRICES))} LEFT JOIN changes USING (date, ticker)
    QUALIFY count(differs) OVER {sql.trailing_window(100)} > 0
"""

QUOTE_FEATURES = f"SELECT * FROM {sql.with_quote_features('tickers_prices')}"

ROLLING_HIGH_LOW = f"""
    SELECT date, ticker, max(high) OVER span AS highest, min(low) OVER span AS lowest,
        sum(greatest(close - open, 0)) OVER span AS gain,
        sum(open - close) FILTER (open > close) OVER span AS loss
    FROM {sql.PRICES} WINDOW span AS {sql.trailing_window(24)}
"""

TICKER_HISTORY = f"""
    SELECT * EXCLUDE (ticker) FROM {sql.with_trend("tickers_prices")}
    WHERE ticker = 'KVQR' AND date >= '2025-03-21' ORDER BY date
"""

TABLE_PREVIEW = f"{ENRICH_PRICES} ORDER BY ticker, date LIMIT 5"

EMPTY_SECTOR_CHECK = f"""
    SELECT date, ticker, sector, count(*) OVER () AS flagged_bars FROM {sql.with_sector("tickers_prices")}
    WHERE regexp_full_match(coalesce(sector, ''), ' *')
"""

CLASSIFY_TICKERS = f"""
    SELECT *, {sql.TICKER_TYPE} AS ticker_type
    FROM {sql.with_sector("(SELECT ticker, count(*) AS n_bars FROM tickers_prices GROUP BY ticker)")}
"""
