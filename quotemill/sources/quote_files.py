"""Read and write the quote landing zone, which is partitioned by ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.joins import join_lookup
from quotemill.schemas import INPUT_SCHEMAS
from quotemill.session import at_most
from quotemill.sources.files import encode_partition_value, parquet_writer

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land_quotes(quotes: DataFrame, landing_dir: str) -> None:
    """Write quotes with a non-empty ticker, unchanged, to a new landing zone.

    Rebalancing produces one file for a small ticker and splits a skewed ticker across many tasks.
    """
    quotes_with_symbol = quotes.filter("ticker <> ''").select(
        "*", encode_partition_value("ticker").alias("symbol")
    )
    parquet_writer(quotes_with_symbol.hint("rebalance", "symbol")).partitionBy(
        "symbol"
    ).save(landing_dir)


def read_landed_quotes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all quotes in the landing zone, including the ``symbol`` partition column."""
    # By default partition discovery runs one task per directory, whose overhead far exceeds the listing itself.
    with at_most(spark, LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism):
        return spark.read.schema(
            f"{INPUT_SCHEMAS['quote_feed']}, symbol STRING"
        ).parquet(landing_dir)


def filter_by_tickers(quotes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter landed quotes to a staged set of ``tickers``. Joining on ``symbol`` enables partition pruning.

    If ``tickers`` is too large to broadcast, the join is salted to handle skew.
    """
    lookup_df = tickers.filter("ticker <> ''").select(
        encode_partition_value("ticker").alias("symbol"), "ticker"
    )
    return join_lookup(quotes, lookup_df, ["symbol", "ticker"], "quote_id").select(
        *quotes.drop("symbol").columns
    )
