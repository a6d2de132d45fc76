"""Infer sector and type from the symbol for tickers missing from the reference lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, substring, when

from quotemill.functions.columns import as_column

# Fallback sectors for tickers missing from the company list, and the symbol patterns that identify them.
INDEX_SECTOR, INDEX_PREFIX = "Market Indexes", "^"
FUND_SECTOR, FUND_TICKERS = "ETF", ("VOO", "SPY")
COIN_SECTOR, COIN_SUFFIX = "Crypto", "-USD"

# Ticker types: the markets in order of precedence, then fallback types for tickers not on any market list.
MARKETS = ("US", "EU", "INDIA")
COIN_TYPE, UNKNOWN_TYPE = "CRYPTO", "ERROR"


def infer_sector(ticker: Column | str) -> Column:
    """Infer the sector of an index, index fund or cryptocurrency. Return null for any other ticker."""
    ticker = as_column(ticker)
    return (
        when(ticker.startswith(INDEX_PREFIX), INDEX_SECTOR)
        .when(ticker.isin(*FUND_TICKERS), FUND_SECTOR)
        .when(ticker.endswith(COIN_SUFFIX), COIN_SECTOR)
    )


def infer_ticker_type(ticker: Column | str) -> Column:
    """Infer the type of a ticker not on any market list. Only three-letter symbols like ``ABC-USD`` count as crypto."""
    ticker = as_column(ticker)
    is_crypto = (length(ticker) > 6) & (substring(ticker, 4, 1) == "-")
    return when(is_crypto, COIN_TYPE).otherwise(UNKNOWN_TYPE)
