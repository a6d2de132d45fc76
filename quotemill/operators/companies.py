"""Clean scraped company listings and look up each ticker's sector and market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    nullifzero,
    posexplode,
    transform,
    when,
)

from quotemill.functions.dates import utc_day
from quotemill.functions.text import (
    extract_region,
    extract_leading_year,
    normalize_header,
    normalize_ticker,
)
from quotemill.functions.tickers import MARKETS, infer_sector, infer_ticker_type
from quotemill.operators.keys import changed_fields, deduplicate_latest
from quotemill.schemas import (
    COMPANY_COLUMNS,
    COMPANY_DETAIL_COLUMNS,
    COMPANY_KEY,
    LISTING_RECENCY,
)

# Required listing columns, each mapped to its accepted normalized header names.
LISTING_HEADERS = {
    "symbol": ("symbol", "ticker"),
    "security": ("security", "company"),
    "gics_sector": ("gics_sector", "sector"),
    "headquarters_location": ("headquarters_location",),
    "date_added": ("date_added",),
    "founded": ("founded",),
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))


def header_positions(headers: Column | str) -> Column:
    """Return the index of the first matching header for each of `LISTING_HEADERS`, or null if none matches."""
    names = transform(headers, normalize_header)

    def find_first_match(aliases: Sequence[str]) -> Column:
        return nullifzero(
            array_position(transform(names, lambda name: name.isin(*aliases)), True)
        )

    return array(
        *(
            (find_first_match(aliases) - 1).cast("int")
            for aliases in LISTING_HEADERS.values()
        )
    )


def listings_from_tables(tables: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``tables`` into one listing per data row. Requires ``rows`` and their `header_positions`."""
    exploded = tables.select(
        *keep, "positions", posexplode("rows").alias("index", "cells")
    )
    cell_exprs = [
        f"get(cells, positions[{i}]) AS {name}"
        for i, name in enumerate(LISTING_HEADERS)
    ]
    return exploded.selectExpr(*keep, "index + 1 AS row_no", *cell_exprs)


def _rejection_reason() -> Column:
    is_symbol_missing = expr("symbol IS NULL OR symbol = ''")
    return when(is_symbol_missing, "no symbol").when(
        extract_leading_year("founded").isNull(), "no founding year"
    )


def rejected_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that `clean_listings` rejects, with the rejection ``reason``."""
    return (
        normalize_columns(listings)
        .withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
    )


def clean_listings(
    listings: DataFrame, keep: Sequence[str] = ("listing_id", "scraped_at")
) -> DataFrame:
    """Select the ``keep`` columns and cleaned company columns from listings with a symbol and a founding year."""
    valid_listings = normalize_columns(listings).filter(_rejection_reason().isNull())
    return valid_listings.select(
        *keep,
        normalize_ticker("symbol").alias("ticker"),
        col("security").alias("company"),
        col("gics_sector").alias("sector"),
        extract_region("headquarters_location").alias("location"),
        extract_leading_year("founded").alias("founded_year"),
        "date_added",
    )


def latest_companies(listings: DataFrame) -> DataFrame:
    """Return the most recently scraped valid listing for each ticker."""
    return deduplicate_latest(clean_listings(listings), COMPANY_KEY, LISTING_RECENCY)


def daily_company_lists(listings: DataFrame) -> DataFrame:
    """Build daily snapshots with the latest valid listing per ticker and UTC ``snapshot_date``."""
    dated = clean_listings(listings).withColumn("snapshot_date", utc_day("scraped_at"))
    latest = deduplicate_latest(dated, [*COMPANY_KEY, "snapshot_date"], LISTING_RECENCY)
    return latest.select("snapshot_date", *COMPANY_COLUMNS)


def current_company_list(listings: DataFrame) -> DataFrame:
    """Return the company snapshot for the latest day on which a valid listing was scraped."""
    latest_date = clean_listings(listings).agg(F.max(utc_day("scraped_at"))).scalar()
    return latest_companies(
        listings.filter(utc_day("scraped_at") == latest_date)
    ).select(*COMPANY_COLUMNS)


def company_changes(existing: DataFrame, current: DataFrame) -> DataFrame:
    """Return the tickers that were added, removed or changed between two company lists."""
    joined = existing.alias("old").join(
        current.alias("new"), expr("old.ticker = new.ticker"), "full"
    )
    status = expr(
        "CASE WHEN old.ticker IS NULL THEN 'added' WHEN new.ticker IS NULL THEN 'removed' ELSE 'changed' END"
    )
    fields = when(
        status == "changed", changed_fields("old", "new", COMPANY_DETAIL_COLUMNS)
    ).otherwise(array())
    return joined.select(
        coalesce("old.ticker", "new.ticker").alias("ticker"),
        status.alias("status"),
        fields.alias("changed_fields"),
        col("old.sector").alias("old_sector"),
        col("new.sector").alias("new_sector"),
    ).filter("status <> 'changed' OR size(changed_fields) > 0")


def with_listed_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``sector`` from the company list, or null for unlisted tickers.

    The list grows with the data, so there is no broadcast hint: Spark broadcasts it only while it is small.
    """
    return df.join(companies.select("ticker", "sector"), "ticker", "left").select(
        *df.columns, "sector"
    )


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``sector`` from the company list, even if blank. If null, infer it from the ticker symbol."""
    sector = coalesce("sector", infer_sector("ticker"))
    return with_listed_sector(df, companies).withColumn("sector", sector)


def with_ticker_type(df: DataFrame, market_lists: DataFrame) -> DataFrame:
    """Add ``ticker_type`` from the highest-precedence market listing the ticker, or infer it from the symbol."""
    precedence = array_position(lit(list(MARKETS)), col("market"))
    markets = (
        market_lists.filter(col("market").isin(*MARKETS))
        .groupBy("ticker")
        .agg(min_by("market", precedence).alias("_market"))
    )
    ticker_type = coalesce("_market", infer_ticker_type("ticker")).alias("ticker_type")
    return df.join(markets, "ticker", "left").select(*df.columns, ticker_type)
