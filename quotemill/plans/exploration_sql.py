"""SQL equivalents of the exploratory analysis jobs, except for the approximate ones."""

from quotemill.plans import common_sql as sql

_RECENT_BARS = f"(SELECT * FROM {sql.PRICES} WHERE date >= '2024-10-01')"
_PRICE_MEANS = "avg(low) AS avg_low, avg(high) AS avg_high, avg(close) AS avg_close"


def _histogram(query: str) -> str:
    return f"""
        WITH numbers AS (SELECT x::DOUBLE AS x FROM ({query}) AS t(x) WHERE isfinite(x::DOUBLE)),
        bounds AS (
            SELECT min(x) AS lo, max(x) AS hi, if(lo < hi, 0, if(lo = 0, 0.001, 0.001 * abs(lo))) AS pad
            FROM numbers HAVING count(*) > 0
        ), bins AS (
            SELECT unnest(range(1, 11))::INT AS bin, lo, hi, lo - pad AS start, (hi - lo + 2 * pad) / 10 AS width
            FROM bounds
        ), edges AS (
            SELECT *, if(bin = 1, start - 0.001 * (hi - lo), start + (bin - 1) * width) AS lower_edge,
                start + bin * width AS upper_edge
            FROM bins
        )
        SELECT bin, lower_edge, upper_edge, (
            SELECT count(*) FROM numbers WHERE if(lo = hi, bin = 5, x > lower_edge AND (x <= upper_edge OR bin = 10))
        ) AS n_values FROM edges
    """


def _top_values(table: str, column: str, count_alias: str, limit: int) -> str:
    return f"""
        SELECT {column}, count(*) AS {count_alias}, row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS place
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY place <= {limit}
    """


def _profile(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS position,
            CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(split_part(type, ' ', 1)) END AS data_type,
            (SELECT count(*) FROM {table}) AS total_rows,
            count(cell) FILTER (type <> 'DOUBLE' OR cell NOT LIKE '%nan') AS non_null
        FROM pragma_table_info('{table}') LEFT JOIN (
            UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME name VALUE cell
        ) USING (name)
        GROUP BY name, cid, type
    """


YEARLY_AVG_BY_TICKER = f"SELECT year(date)::INT AS year, ticker, avg(close) AS avg_price FROM {sql.PRICES} GROUP BY ALL"

YEARLY_AVG_BY_SECTOR = f"""
    SELECT year(date)::INT AS year, sector, avg(close) AS avg_price FROM {sql.with_sector(sql.PRICES)} GROUP BY ALL
"""

PRICE_TABLE_SUMMARY = """
    SELECT count(*) AS total_rows, count(DISTINCT ticker) AS n_tickers, min(date) AS first_date,
        max(date) AS last_date, max(date)::VARCHAR AS last_date_text,
        count(*) FILTER (date = (SELECT max(date) FROM tickers_prices)) AS tickers_on_last_date
    FROM tickers_prices
"""

PRICE_FAULTS = f"""
    SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
        max(next_date - date)::INT AS longest_step_days, n_bars - count(close) AS n_missing_close,
        count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS n_nonpositive_price,
        count(*) FILTER (high < low) AS n_high_below_low, n_bars - count(*) FILTER (volume > 0) AS n_without_volume
    FROM (SELECT *, lead(date) OVER {sql.TICKER_WINDOW} AS next_date FROM {sql.PRICES}) GROUP BY ticker
"""

RECENT_BARS_WITH_WEEK = f"SELECT *, week(date)::INT AS week_number FROM {_RECENT_BARS}"

RECENT_PRICE_MEANS = (
    f"SELECT ticker, {_PRICE_MEANS} FROM {_RECENT_BARS} GROUP BY ticker"
)

WEEKLY_PRICE_MEANS = f"""
    SELECT ticker, isoyear(date)::INT AS iso_year, week(date)::INT AS week_number, count(*) AS n_bars, {_PRICE_MEANS}
    FROM {_RECENT_BARS} GROUP BY ALL
"""

MEAN_CLOSE_HISTOGRAM = _histogram(
    f"SELECT avg(close) FROM {_RECENT_BARS} GROUP BY ticker"
)

SECTOR_COVERAGE = f"""
    SELECT sector, count(*) AS n_tickers FROM tickers_info SEMI JOIN {_RECENT_BARS} USING (ticker)
    WHERE sector IS NOT NULL GROUP BY sector ORDER BY n_tickers DESC, sector
"""

_MEAN_VOLATILITY = f"""(
    SELECT ticker, count(*) AS n_bars, avg(volatility) AS avg_volatility FROM {sql.FEATURES}
    WHERE date >= '2024-10-01' AND volatility IS NOT NULL GROUP BY ticker
)"""
RECENT_VOLATILITY_RANKING = f"""
    SELECT ticker, sector, n_bars, avg_volatility,
        row_number() OVER (ORDER BY round(avg_volatility, 9), ticker)::INT AS overall_rank,
        row_number() OVER (PARTITION BY sector ORDER BY round(avg_volatility, 9), ticker)::INT AS sector_rank
    FROM {sql.with_sector(_MEAN_VOLATILITY)}
"""

SECTOR_COUNTS = """
    SELECT sector, count(*) AS n_companies FROM tickers_info WHERE sector IS NOT NULL
    GROUP BY sector ORDER BY n_companies DESC, sector
"""

TOP_LOCATIONS = _top_values("tickers_info", "location", "n_companies", 10)

FOUNDED_YEAR_HISTOGRAM = _histogram("SELECT founded_year FROM tickers_info")

YEAR_ADDED_HISTOGRAM = _histogram(
    "SELECT try_cast(date_added[:4] AS INT) FROM tickers_info WHERE regexp_matches(date_added, '^[0-9]{4}')"
)

FOUNDED_SINCE = "SELECT * FROM tickers_info WHERE founded_year >= 2020"

TABLE_PROFILE = " UNION ALL ".join(
    map(_profile, ("tickers_prices", "tickers_info", "quote_feed"))
)

TOP_TICKERS_BY_ROWS = _top_values("quote_feed", "ticker", "n_rows", 30)

MARKET_RISK = """
WITH valid AS (SELECT date, ticker, close FROM tickers_prices WHERE close > 0 AND isfinite(close)),
steps AS (
    SELECT t.ticker, t.close / lag(t.close) OVER history - 1 AS own, i.close / lag(i.close) OVER history - 1 AS market,
        t.close / max(t.close) OVER history - 1 AS own_fall, i.close / max(i.close) OVER history - 1 AS market_fall
    FROM valid t JOIN valid i ON t.date = i.date AND i.ticker = '^ZQX'
    WINDOW history AS (PARTITION BY t.ticker ORDER BY t.date)
)
SELECT ticker, count(own_fall) AS n_dates, if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
    if(count(DISTINCT market) > 1 AND count(DISTINCT own) > 1, corr(own, market), NULL) AS correlation,
    100 * min(own_fall) AS max_drawdown, 100 * min(market_fall) AS index_drawdown
FROM (SELECT DISTINCT ticker FROM tickers_prices) LEFT JOIN steps USING (ticker) GROUP BY ticker
"""
