"""SQL equivalents of the price extract jobs."""

from quotemill.plans import common_sql as sql


def _cached_bars(files: str) -> str:
    def parse_double(name: str) -> str:
        return f"nullif(try_cast(fields[list_position(header, '{name}')] AS DOUBLE), 'nan'::DOUBLE)"

    price_columns = ", ".join(
        f"{parse_double(name)} AS {name}"
        for name in ("open", "high", "low", "close", "adj_close")
    )
    return f"""(
        WITH split AS (SELECT *, string_split_regex(content, '\\r?\\n') AS lines FROM {files}),
        records AS (
            SELECT file_id, watchlist_id, string_split(lines[1], ',') AS header,
                string_split(unnest(lines[2:]), ',') AS fields
            FROM split
        )
        SELECT file_id, watchlist_id, fields[list_position(header, 'date')] AS date_text,
            try_cast(date_text AS DATE) AS date, fields[list_position(header, 'ticker')] AS ticker, {price_columns},
            try_cast(trunc({parse_double("volume")}) AS BIGINT) AS volume
        FROM records WHERE len(fields) = len(header) AND ticker <> '' AND date::VARCHAR = date_text
    )"""


EXTRACT_PRICES = f"SELECT * FROM {sql.with_quote_features(sql.deduplicate_quotes(sql.watchlist_finalized_quotes()))}"

INGEST_QUOTE_FILES = f"""
    SELECT quote_id, {sql.BAR_COLUMNS} FROM {sql.nan_to_null("quote_feed")}
    WHERE ticker <> '' AND ticker IN (SELECT ticker FROM {sql.requested_tickers()})
        AND date >= '2015-01-01' AND date < '2025-09-25'
"""

_PREFERRED_FILES = """(
    SELECT * FROM cache_files
    WHERE file_name IN ('tickers_2015-01-01-2025-08-30.csv', 'tickers_prices.csv') AND content <> ''
    QUALIFY file_name = min(file_name) OVER (PARTITION BY watchlist_id)
)"""
OFFLINE_EXTRACT_PRICES = f"""
    SELECT watchlist_id, {sql.BAR_COLUMNS}
    FROM {_cached_bars(_PREFERRED_FILES)} SEMI JOIN {sql.requested_tickers()} USING (watchlist_id, ticker)
    WHERE year(date) >= 2015
"""

UNION_PRICE_FILES = f"""
    SELECT file_id, {sql.BAR_COLUMNS}, adj_close
    FROM {_cached_bars("(SELECT * FROM cache_files WHERE file_name GLOB 'tickers_*.csv')")}
"""

_STACKED_QUOTES = """(
    SELECT frame_id, date, upper(name) AS ticker, unnest(bar)
    FROM wide_quotes UNPIVOT INCLUDE NULLS (bar FOR name IN (COLUMNS(* EXCLUDE (frame_id, date))))
)"""
STACK_QUOTES = f"SELECT * FROM {sql.nan_to_null(_STACKED_QUOTES)}"

SAMPLE_EXPORT = f"SELECT {sql.BAR_COLUMNS} FROM {sql.deduplicate_quotes('quote_feed')} ORDER BY ticker, date LIMIT 1000"

_ROUNDED_PRICE_COLUMNS = ", ".join(
    f"printf('%.5e', {name})::DOUBLE AS {name}"
    for name in ("open", "high", "low", "close")
)
PRICES_CSV_ROUND_TRIP = f"SELECT * REPLACE ({_ROUNDED_PRICE_COLUMNS}) FROM {sql.PRICES}"
