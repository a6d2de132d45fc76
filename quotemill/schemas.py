"""Column lists and explicit schemas. Jobs never infer schemas or resolve input columns by position."""

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("date", "ticker", *BAR_VALUE_COLUMNS)
BAR_KEY = ("ticker", "date")
QUOTE_RECENCY = ("fetched_at", "quote_id")

COMPANY_DETAIL_COLUMNS = ("company", "sector", "location", "founded_year", "date_added")
COMPANY_COLUMNS = ("ticker", *COMPANY_DETAIL_COLUMNS)
COMPANY_KEY = ("ticker",)
LISTING_RECENCY = ("scraped_at", "listing_id")
PAGE_RECENCY = ("fetched_at", "page_id")
CACHE_RECENCY = ("watchlist_id", "line_no")

BAR_SCHEMA = "date DATE, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
ENRICHED_BAR_SCHEMA = (
    f"{BAR_SCHEMA}, ma_7 DOUBLE, ma_10 DOUBLE, ma_20 DOUBLE, ma_30 DOUBLE, ma_100 DOUBLE, "
    "macd DOUBLE, rsi DOUBLE, sector STRING"
)
COMPANY_SCHEMA = "ticker STRING, company STRING, sector STRING, location STRING, founded_year INT, date_added STRING"

INPUT_SCHEMAS = {
    "tickers_prices": BAR_SCHEMA,
    "tickers_info": COMPANY_SCHEMA,
    "quote_feed": f"quote_id BIGINT, download_id BIGINT, fetched_at TIMESTAMP, {BAR_SCHEMA}",
    "company_feed": (
        "listing_id BIGINT, scraped_at TIMESTAMP, symbol STRING, security STRING, gics_sector STRING, "
        "gics_sub_industry STRING, headquarters_location STRING, date_added STRING, cik STRING, "
        "founded STRING"
    ),
    "listing_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING",
    "watchlists": "watchlist_id BIGINT, list_name STRING, tickers ARRAY<STRING>",
    "cache_files": "file_id BIGINT, watchlist_id BIGINT, file_name STRING, content STRING",
    "market_lists": "ticker STRING, market STRING",
    "model_scores": "model_name STRING, date DATE, ticker STRING, score DOUBLE",
}
# No job reads these columns, so input files may omit them.
OPTIONAL_COLUMNS = ("gics_sub_industry", "cik", "list_name")
