"""Read a job's input tables from data directories or from a warehouse written by earlier jobs."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemill.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS
from quotemill.sources.files import HadoopFiles
from quotemill.sources.workspace import Workspace

type Folders = str | Sequence[str]

_WORKSPACE_TABLES = {
    "tickers_prices": lambda ws: ws.prices,
    "tickers_info": lambda ws: ws.companies,
}


class MissingColumnsError(ValueError):
    """Raised when an input file is missing required columns, which Spark would otherwise read as null."""


class Inputs:
    """Reads input tables from one or more directories, using the first that contains the table.

    A table is either a Parquet file or directory named ``<name>.parquet``, or a workspace table written by a load
    that used the directory as its ``out_dir``.
    """

    def __init__(self, spark: SparkSession, folders: Folders) -> None:
        self.spark = spark
        self.folders = (
            [str(folders)]
            if isinstance(folders, str | os.PathLike)
            else list(map(str, folders))
        )
        self._checked: dict[str, DataFrame] = {}

    def declared(self, name: str) -> DataFrame:
        """Read a table with its declared schema, raising an error if any file is missing a required column."""
        source = self._find(name)
        if isinstance(source, DataFrame):
            return source
        if source not in self._checked:
            self._checked[source] = _validate_file_columns(
                self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(source)
            )
        return self._checked[source]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its files."""
        source = self._find(name)
        return (
            source if isinstance(source, DataFrame) else self.spark.read.parquet(source)
        )

    def requests(self, tickers: Sequence[str] | None) -> DataFrame:
        """Return ``tickers`` as a single watchlist, or all stored watchlists if ``tickers`` is None."""
        if tickers is None:
            return self.watchlists
        tickers_col = lit(list(tickers)).cast("array<string>")
        return self.spark.range(1, numPartitions=1).select(
            col("id").alias("watchlist_id"), tickers_col.alias("tickers")
        )

    def _find(self, name: str) -> DataFrame | str:
        """Resolve a table name to a DataFrame for a workspace table, or otherwise to a Parquet path."""
        for folder in self.folders:
            if (
                name in _WORKSPACE_TABLES
                and (
                    table := _WORKSPACE_TABLES[name](Workspace(self.spark, folder))
                ).exists()
            ):
                return table.read()
            if HadoopFiles(self.spark).exists(path := f"{folder}/{name}.parquet"):
                return path
        raise FileNotFoundError(
            f"There is no table {name} in {', '.join(self.folders)}"
        )

    @property
    def prices(self) -> DataFrame:
        """The stored price bars, unique per ticker and date."""
        return self.declared("tickers_prices")

    @property
    def companies(self) -> DataFrame:
        """The stored company list, unique per ticker."""
        return self.declared("tickers_info")

    @property
    def quotes(self) -> DataFrame:
        """Raw downloaded bars, which may include duplicates, revisions, late arrivals and null keys."""
        return self.declared("quote_feed")

    @property
    def listings(self) -> DataFrame:
        """Raw scraped company listings."""
        return self.declared("company_feed")

    @property
    def pages(self) -> DataFrame:
        """Stored web pages that list index constituents."""
        return self.declared("listing_pages")

    @property
    def watchlists(self) -> DataFrame:
        """User-requested sets of tickers."""
        return self.declared("watchlists")

    @property
    def cache_files(self) -> DataFrame:
        """CSV files cached by earlier runs, one row per file."""
        return self.declared("cache_files")

    @property
    def market_lists(self) -> DataFrame:
        """Manually maintained ticker lists per market."""
        return self.declared("market_lists")

    @property
    def scores(self) -> DataFrame:
        """Predictions from external models, unique per model, ticker and date."""
        return self.declared("model_scores")


def open_inputs_and_workspace(
    spark: SparkSession, data_dir: Folders, out_dir: str | None
) -> tuple[Inputs, Workspace]:
    """Return a job's inputs and output workspace. Tables in ``out_dir`` take precedence over those in ``data_dir``."""
    inputs = Inputs(spark, data_dir)
    return (
        Inputs(spark, [out_dir, *inputs.folders]) if out_dir else inputs
    ), Workspace.at(spark, out_dir)


def _validate_file_columns(df: DataFrame) -> DataFrame:
    """Check every Parquet footer for required columns, as one bad download would overwrite valid values with nulls."""
    required_cols = set(df.columns).difference(OPTIONAL_COLUMNS)
    uris = df.inputFiles()
    with ThreadPoolExecutor() as pool:
        for uri, file_cols in zip(
            uris, pool.map(HadoopFiles(df.sparkSession).parquet_columns, uris)
        ):
            if not required_cols <= file_cols:
                raise MissingColumnsError(
                    f"{uri} lacks the columns {sorted(required_cols - file_cols)}"
                )
    return df
