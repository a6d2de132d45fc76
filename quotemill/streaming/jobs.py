"""Jobs that replay a stored feed through a streaming query and return the resulting table.

Rerunning with the same ``out_dir`` processes only the rows added to the feed since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.inputs import Folders, open_inputs_and_workspace
from quotemill.streaming import feeds, scores
from quotemill.streaming.live import FeedReplayer


def stream_upsert_prices(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Upsert the quote stream into the price table, without letting late downloads overwrite newer ones."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    replayer = FeedReplayer(
        inputs, "quote_feed", workspace.path("replays", "upsert_prices")
    )
    return replayer.through(lambda df: feeds.live_prices(df, workspace, inputs.prices))


def stream_upsert_companies(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of scraped listings into the company table."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    replayer = FeedReplayer(
        inputs, "company_feed", workspace.path("replays", "upsert_companies")
    )
    return replayer.through(
        lambda df: feeds.live_companies(df, workspace, inputs.companies)
    )


def stream_indicators(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Update the latest moving averages, MACD and RSI of streamed tickers as bars arrive or are corrected."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    replayer = FeedReplayer(
        inputs, "quote_feed", workspace.path("replays", "indicators")
    )
    indicators = replayer.through(
        lambda df: feeds.live_indicators(df, workspace, inputs.prices)
    )
    return indicators.filter("quoted").drop("tail", "quoted")


def stream_ticker_freshness(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track each ticker's date range, latest close and last fetch time from the quote stream."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    replayer = FeedReplayer(
        inputs,
        "quote_feed",
        workspace.path("replays", "ticker_freshness"),
        state_partitions,
    )
    return replayer.through(lambda df: feeds.live_freshness(df, workspace))


def stream_load_counts(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count downloads, rows and invalid rows in the quote stream per hour of fetch time."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    replayer = FeedReplayer(
        inputs, "quote_feed", workspace.path("replays", "load_counts"), state_partitions
    )
    return replayer.through(lambda df: feeds.live_load_counts(df, workspace))


def stream_trade_totals(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Maintain running trade totals per model and threshold from the score stream."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    replayer = FeedReplayer(
        inputs, "model_scores", workspace.path("replays", "trade_totals")
    )
    return scores.trade_totals(
        replayer.through(
            lambda df: scores.live_trade_sums(df, workspace, inputs.prices)
        )
    )


def stream_daily_top_picks(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Maintain each model's top three tickers per day from the score stream."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    replayer = FeedReplayer(
        inputs, "model_scores", workspace.path("replays", "daily_top_picks")
    )
    return replayer.through(lambda df: scores.live_daily_picks(df, workspace))
