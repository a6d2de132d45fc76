"""Directory layout for job outputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import (
    BAR_KEY,
    BAR_SCHEMA,
    COMPANY_SCHEMA,
    COMPANY_KEY,
    ENRICHED_BAR_SCHEMA,
)
from quotemill.session import new_temp_path
from quotemill.sources.files import counted, parquet_writer
from quotemill.sources.table import Table
from quotemill.sources.versions import VersionStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """An output directory containing ``tables``, ``exports``, ``reports``, ``quarantine`` and ``models``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> Workspace:
        """Return the workspace at ``out_dir``, defaulting to a new one in the session's shared temp directory."""
        return cls(spark, out_dir or new_temp_path(spark, "workspace"))

    def path(self, *parts: str) -> str:
        return "/".join([str(self.root), *parts])

    @property
    def exports(self) -> str:
        return self.path("exports")

    @property
    def reports(self) -> str:
        return self.path("reports")

    @property
    def models(self) -> str:
        return self.path("models")

    def table(
        self, name: str, schema: str, key: Sequence[str], recency: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, self.path("tables", name), schema, key, recency)

    @property
    def prices(self) -> Table:
        return self.table("tickers_prices", BAR_SCHEMA, BAR_KEY)

    @property
    def companies(self) -> Table:
        return self.table("tickers_info", COMPANY_SCHEMA, COMPANY_KEY)

    @property
    def enriched(self) -> Table:
        return self.table("tickers_data", ENRICHED_BAR_SCHEMA, BAR_KEY)

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Quarantine rejected rows for inspection and log the row count."""
        self._keep("quarantine", name, df)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a report that may be too large to log, and log its row count."""
        self._keep("reports", name, df)

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows most recently quarantined under ``name``."""
        return self._kept("quarantine", name)

    def reported(self, name: str) -> DataFrame:
        """Read the latest report written under ``name``."""
        return self._kept("reports", name)

    def _keep(self, subdir: str, name: str, df: DataFrame) -> None:
        observed_df, observation = counted(df)
        with VersionStore(self.spark, self.path(subdir, name)).new() as version_dir:
            parquet_writer(observed_df).save(version_dir)
        log.info("%s/%s: %d rows", subdir, name, observation.get["rows"])

    def _kept(self, subdir: str, name: str) -> DataFrame:
        return self.spark.read.parquet(
            VersionStore(self.spark, self.path(subdir, name)).current()
        )
