"""Queries against the warehouse's persisted enriched table, so results reflect exactly what was loaded."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemill.functions.tickers import INDEX_SECTOR
from quotemill.operators import price_stats
from quotemill.operators.keys import build_pushdown_filter, union_by_name
from quotemill.operators.periods import filter_date_range
from quotemill.operators.quotes import HISTORY_START
from quotemill.operators.summaries import first_rows
from quotemill.plans import enrichment, workflow
from quotemill.schemas import BAR_KEY
from quotemill.session import checkpoint, run_concurrently, stage
from quotemill.sources.inputs import Folders, open_inputs_and_workspace
from quotemill.sources.workspace import Workspace

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class YearlyQuery:
    """A yearly aggregation by sector or ticker, with sector and ticker filters. An empty filter matches all rows."""

    group_by: Literal["sector", "ticker"] = "sector"
    sectors: Sequence[str] = ()
    tickers: Sequence[str] = ()

    def answer(
        self, warehouse: Workspace, subtotals: DataFrame | None = None
    ) -> DataFrame:
        """Run the query. Pass the result of `snapshot_subtotals` to share one table scan across queries."""
        if subtotals is None:
            subtotals = price_stats.yearly_subtotals(read_enriched_bars(warehouse))
        filtered_subtotals = price_stats.filter_sectors_and_tickers(
            subtotals, self.sectors, self.tickers
        )
        return price_stats.aggregate_yearly_subtotals(filtered_subtotals, self.group_by)


REQUESTS = {
    "sectors": YearlyQuery("sector"),
    "indexes": YearlyQuery("ticker", sectors=[INDEX_SECTOR]),
    "technology": YearlyQuery("ticker", sectors=["Technology"]),
}


def read_enriched_bars(warehouse: Workspace) -> DataFrame:
    """Read the enriched table, raising ``FileNotFoundError`` if it does not exist."""
    if not warehouse.enriched.exists():
        raise FileNotFoundError(f"The warehouse has no table {warehouse.enriched.path}")
    return warehouse.enriched.read()


def snapshot_subtotals(warehouse: Workspace) -> DataFrame:
    """Checkpoint the enriched table's yearly subtotals so that later writes do not affect them."""
    return checkpoint(price_stats.yearly_subtotals(read_enriched_bars(warehouse)))


def read_ticker_history(
    warehouse: Workspace, ticker: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Read one ticker's stored bars and indicators from ``start`` onward, ordered by date."""
    bars = filter_date_range(read_enriched_bars(warehouse), start).filter(
        col("ticker") == ticker
    )
    return bars.drop("ticker", "sector").orderBy("date")


def _build_preview(warehouse: Workspace, subtotals: DataFrame) -> DataFrame:
    # Each subtotal covers at least one bar, so the scan can be limited to the tickers in the first subtotal rows.
    ticker_filter = build_pushdown_filter(
        first_rows(subtotals, ["ticker"], PREVIEW_ROWS), "ticker"
    )
    return first_rows(
        read_enriched_bars(warehouse).filter(ticker_filter), BAR_KEY, PREVIEW_ROWS
    )


def _run_standard_queries(
    warehouse: Workspace, subtotals: DataFrame, stage_name: str
) -> DataFrame:
    results = (
        query.answer(warehouse, subtotals).select(
            lit(stage_name).alias("stage"), lit(name).alias("request"), "*"
        )
        for name, query in REQUESTS.items()
    )
    return union_by_name(*results)


def warehouse_analysis(
    spark: SparkSession,
    data_dir: Folders,
    ticker: str,
    out_dir: str | None = None,
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Run the standard warehouse queries before and after a refresh.

    Also writes two reports: the refreshed history of ``ticker`` from ``start`` onward, and a table preview.
    """
    inputs, warehouse = open_inputs_and_workspace(spark, data_dir, out_dir)
    prices = inputs.prices
    companies = inputs.companies
    if not warehouse.enriched.exists():
        run_concurrently(
            spark,
            lambda: warehouse.prices.create_if_missing(prices),
            lambda: warehouse.companies.create_if_missing(companies),
            lambda: enrichment.rebuild_enriched(
                warehouse, prices.repartition("ticker"), companies
            ),
        )
    before_refresh = stage(
        _run_standard_queries(warehouse, snapshot_subtotals(warehouse), "before")
    )
    workflow.daily_refresh(spark, data_dir, warehouse.root)
    subtotals = snapshot_subtotals(warehouse)
    warehouse.report("ticker_history", read_ticker_history(warehouse, ticker, start))
    warehouse.report("table_preview", _build_preview(warehouse, subtotals))
    return before_refresh.unionByName(
        _run_standard_queries(warehouse, subtotals, "after")
    )
