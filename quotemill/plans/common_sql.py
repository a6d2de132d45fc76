"""Shared SQL subqueries. Each is parenthesized so it can be used in place of a table name."""


def utc_day(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"


def nan_to_null(table: str) -> str:
    price_exprs = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in ("open", "high", "low", "close")
    )
    return f"(SELECT * REPLACE ({price_exprs}) FROM {table})"


def trailing_window(window_size: int) -> str:
    return f"(PARTITION BY ticker ORDER BY date ROWS {window_size - 1} PRECEDING)"


def deduplicate_quotes(quotes: str) -> str:
    return f"""(
        SELECT * FROM {nan_to_null(quotes)} WHERE date IS NOT NULL AND ticker IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, quote_id DESC) = 1
    )"""


def merged_prices(quotes: str) -> str:
    return f"""(
        WITH batch AS {deduplicate_quotes(quotes)}
        SELECT {BAR_COLUMNS} FROM batch
        UNION ALL SELECT {BAR_COLUMNS} FROM tickers_prices ANTI JOIN batch USING (date, ticker)
    )"""


def requested_tickers(companies: str = "tickers_info") -> str:
    return f"""(
        SELECT * FROM (SELECT watchlist_id, unnest(tickers) AS ticker FROM watchlists) WHERE ticker IS NOT NULL
        UNION SELECT watchlist_id, unnest((SELECT list(ticker) FROM {companies})) FROM watchlists
        WHERE len(tickers) = 0
    )"""


def watchlist_finalized_quotes(companies: str = "tickers_info") -> str:
    return f"(SELECT * FROM {FINALIZED_QUOTES} WHERE ticker IN (SELECT ticker FROM {requested_tickers(companies)}))"


def with_sector(table: str, companies: str = "tickers_info") -> str:
    return f"""(
        SELECT t.*, coalesce(c.sector, CASE
            WHEN starts_with(t.ticker, '^') THEN 'Market Indexes'
            WHEN t.ticker IN ('VOO', 'SPY') THEN 'ETF'
            WHEN ends_with(t.ticker, '-USD') THEN 'Crypto' END) AS sector
        FROM {table} t LEFT JOIN {companies} c ON t.ticker = c.ticker
    )"""


def with_trend(prices: str) -> str:
    moving_averages = ", ".join(
        f"avg(close) OVER {trailing_window(n)} AS ma_{n}" for n in (7, 10, 20, 30, 100)
    )
    return f"""(
        SELECT *, {moving_averages}, avg(close) OVER {trailing_window(12)} - avg(close) OVER span AS macd,
            CASE WHEN bool_or(close < open) OVER span
                THEN 100 * sum(greatest(close - open, 0)) OVER span / sum(abs(close - open)) OVER span
            END AS rsi
        FROM {nan_to_null(prices)} WINDOW span AS {trailing_window(24)}
    )"""


def full_window_agg(agg_func: str, column: str, window_size: int) -> str:
    window_spec = trailing_window(window_size)
    return f"if(count({column}) OVER {window_spec} = {window_size}, {agg_func}({column}) OVER {window_spec}, NULL)"


def with_quote_features(prices: str) -> str:
    decay_factor = "pow(19 / 21, next.n - state.n)"
    return f"""(
        SELECT {BAR_COLUMNS}, {full_window_agg("avg", "close", 10)} AS ma_10, {full_window_agg("avg", "close", 20)} AS ma_20,
            list_reduce(
                list({{'n': n, 'value': close}}) FILTER (close IS NOT NULL) OVER history,
                lambda state, next: {{
                    'n': next.n, 'value': ({decay_factor} * state.value + 2 / 21 * next.value) / ({decay_factor} + 2 / 21)
                }}
            ).value AS ema_20,
            close - lag(close, 5) OVER history AS momentum,
            {full_window_agg("stddev_samp", "close", 20)} AS volatility,
            lead(close) OVER history / nullif(close, 0) - 1 AS next_day_return
        FROM (SELECT *, row_number() OVER {TICKER_WINDOW} AS n FROM {nan_to_null(prices)})
        WINDOW history AS {TICKER_WINDOW}
    )"""


def with_split(table: str) -> str:
    first_date = "(SELECT min(date) FROM tickers_prices)"
    total_days = "(SELECT max(date) - min(date) FROM tickers_prices)"
    return f"""(
        SELECT *, CASE
            WHEN 100 * (date - {first_date}) <= 70 * {total_days} THEN 'train'
            WHEN 100 * (date - {first_date}) <= 85 * {total_days} THEN 'validation' ELSE 'test' END AS split
        FROM {table}
    )"""


def changed_fields(fields: str) -> str:
    change_exprs = ", ".join(
        f"if(s.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
        for name in fields.split()
    )
    return f"list_filter([{change_exprs}], lambda name: name IS NOT NULL)"


BAR_COLUMNS = "date, ticker, open, high, low, close, volume"
COMPANY_COLUMNS = "ticker, company, sector, location, founded_year, date_added"
TICKER_WINDOW = "(PARTITION BY ticker ORDER BY date)"
PRICES = nan_to_null("tickers_prices")
FINALIZED_QUOTES = f"(SELECT * FROM quote_feed WHERE date BETWEEN '2015-01-01' AND {utc_day('fetched_at')} - 2)"

CLEAN_LISTING_COLUMNS = """
    replace(symbol, '.', '-') AS ticker, security AS company, gics_sector AS sector,
    string_split(headquarters_location, ', ')[-1] AS location, try_cast(founded[:4] AS INT) AS founded_year, date_added
"""
VALID_LISTING_CONDITION = "symbol <> '' AND regexp_matches(founded, '^[0-9]{4}')"
CLEAN_LISTINGS = f"""(
    SELECT DISTINCT listing_id, make_timestamp(epoch_us(scraped_at)) AS scraped_at, {CLEAN_LISTING_COLUMNS}
    FROM company_feed WHERE {VALID_LISTING_CONDITION}
)"""
MERGED_COMPANIES = f"""(
    SELECT {COMPANY_COLUMNS}, scraped_at, listing_id FROM (FROM {CLEAN_LISTINGS} UNION ALL BY NAME FROM tickers_info)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY scraped_at DESC NULLS LAST, listing_id DESC) = 1
)"""
DAILY_COMPANY_LISTS = f"""(
    SELECT scraped_at::DATE AS snapshot_date, {COMPANY_COLUMNS} FROM {CLEAN_LISTINGS}
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, ticker ORDER BY scraped_at DESC, listing_id DESC) = 1
)"""

TICKER_TYPE = """CASE
    WHEN ticker IN (SELECT ticker FROM market_lists WHERE market = 'US') THEN 'US'
    WHEN ticker IN (SELECT ticker FROM market_lists WHERE market = 'EU') THEN 'EU'
    WHEN ticker IN (SELECT ticker FROM market_lists WHERE market = 'INDIA') THEN 'INDIA'
    WHEN ticker LIKE '___-___%' THEN 'CRYPTO' ELSE 'ERROR' END"""
_GROWTH_COLUMNS = ", ".join(
    f"close / nullif(lag(close, {n}) OVER history, 0) AS growth_{n}d"
    for n in (1, 3, 7, 30, 90, 365)
)
# SMA10 exceeds SMA20 when the last 10 closes sum to more than the previous 10. Summing differences keeps ties exact.
FEATURES = f"""(
    WITH filled AS (SELECT *, last_value(close IGNORE NULLS) OVER {TICKER_WINDOW} AS known FROM {PRICES}),
    returns AS (
        SELECT *, known / nullif(lag(known) OVER {TICKER_WINDOW}, 0) - 1 AS daily_returns,
            close - lag(close, 10) OVER {TICKER_WINDOW} AS rise
        FROM filled
    )
    SELECT {BAR_COLUMNS}, {TICKER_TYPE} AS ticker_type,
        year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday, {_GROWTH_COLUMNS},
        lead(close, 30) OVER history / nullif(close, 0) AS growth_future_30d,
        {full_window_agg("avg", "close", 10)} AS sma10, {full_window_agg("avg", "close", 20)} AS sma20,
        if({full_window_agg("sum", "rise", 10)} > 0, 1, 0) AS growing_moving_average,
        (high - low) / nullif(close, 0) AS high_minus_low_relative, daily_returns,
        sqrt(252) * {full_window_agg("stddev_samp", "daily_returns", 30)} AS volatility,
        if(growth_future_30d > 1, 1, 0) AS is_positive_growth_30d_future,
        ln(if(volume > 0, volume, NULL)) AS ln_volume
    FROM returns WINDOW history AS {TICKER_WINDOW}
)"""

THRESHOLDS = "unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75]::DOUBLE[])"
RANKED_SCORES = """(
    SELECT *, row_number() OVER (PARTITION BY model_name, date ORDER BY score DESC, ticker)::INT AS score_rank
    FROM model_scores WHERE NOT isnan(score)
)"""


def with_pnl(scores: str) -> str:
    return f"""(
        SELECT *, 100 * (growth_future_30d - 1) AS gross_pnl, -0.2::DOUBLE AS transaction_costs,
            gross_pnl + transaction_costs AS net_pnl, if(growth_future_30d > 1, 1, 0) AS trade_success
        FROM {scores} LEFT JOIN (
            SELECT date, ticker, lead(close, 30) OVER {TICKER_WINDOW} / nullif(close, 0) AS growth_future_30d
            FROM {PRICES}
        ) USING (date, ticker)
    )"""


def trades(scores: str = "model_scores") -> str:
    candidates = f"(SELECT *, {THRESHOLDS} AS threshold FROM {scores})"
    return with_pnl(
        f"(FROM {candidates} WHERE score >= threshold AND NOT isnan(score))"
    )
