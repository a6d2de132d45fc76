"""A merge-on-read table with a primary key, stored in plain Parquet directories.

Parquet files are immutable, so every write creates a new version: a full *snapshot*, or the *changes* from one
load. Reads merge the latest snapshot with later changes using an anti-join and a union. The cost of a load is
therefore proportional to its batch size, and a load that fails or has invalid keys leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, rank
from pyspark.sql.types import StructType

from quotemill.operators.keys import (
    has_key,
    deduplicate_latest,
    build_pushdown_filter,
    union_by_name,
    filter_by_key_ranges,
)
from quotemill.session import stage
from quotemill.sources.files import counted, parquet_writer
from quotemill.sources.versions import VersionStore

SNAPSHOT, CHANGES = "-snapshot", "-changes"
# Versions are retained, which justifies a higher compression ratio than Spark's default codec gives.
COMPRESSION = "zstd"


class KeyViolationError(ValueError):
    """Raised when rows to be written have a null or duplicate key."""


def _observe_key_violations(
    rows: DataFrame, key: Sequence[str], for_repeats: bool
) -> tuple[DataFrame, Observation]:
    """Attach a key violation count. The duplicate check adds no shuffle if rows were just grouped or sorted by key."""
    rows_per_key = count("*").over(Window.partitionBy(*key)) if for_repeats else lit(1)
    violation_count = count_if(~has_key(key) | (col("_copies") > 1))
    observed_df, observation = counted(
        rows.withColumn("_copies", rows_per_key), bad_keys=violation_count
    )
    return observed_df.drop("_copies"), observation


def _raise_on_key_violations(observation: Observation, key: Sequence[str]) -> None:
    if violation_count := observation.get["bad_keys"]:
        raise KeyViolationError(
            f"{violation_count} rows have a null or repeated {tuple(key)}"
        )


def _union_versions(versions: Iterable[DataFrame]) -> DataFrame:
    """Union all versions, tagging each row with its version's index in the ``_write`` column."""
    return union_by_name(
        *(df.withColumn("_write", lit(index)) for index, df in enumerate(versions))
    )


def stage_batch(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stage a batch and validate its keys in the same pass, before any table is modified."""
    observed_df, observation = _observe_key_violations(rows, key, for_repeats=True)
    staged_df = stage(observed_df)
    _raise_on_key_violations(observation, key)
    return staged_df


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table stored at ``path``.

    Rows with the same ``key`` are resolved by last write wins, unless ``recency`` specifies ordering columns that
    take precedence. After ``compact_after`` loads, `compact_if_due` compacts their changes into a new snapshot.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    recency: Sequence[str] = ()
    compact_after: int = 30

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current table, which is empty before the first write. Later writes do not affect the result."""
        version_dirs = self._live_folders()
        if len(version_dirs) <= 1:
            return self._scan(*version_dirs)
        snapshot, *versions = map(self._scan, version_dirs)
        changes = self._scan(*version_dirs[1:])
        if self.recency:
            versions.insert(
                0,
                snapshot.join(changes, list(self.key), "left_semi").select(
                    *snapshot.columns
                ),
            )
        return self._newest_rows(versions).unionByName(
            snapshot.join(changes, list(self.key), "left_anti")
        )

    def read_clustered(self) -> DataFrame:
        """Return the same rows as `read`, partitioned by the first key column.

        Changes are merged after this single shuffle, which downstream windows and joins on the column can reuse.
        """
        version_dirs = self._live_folders()
        if len(version_dirs) <= 1 or self.recency:
            return self.read().repartition(self.key[0])
        versions = _union_versions(map(self._scan, version_dirs)).repartition(
            self.key[0]
        )
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_write"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_write", "_age")
        )

    def differing(
        self, batch: DataFrame, key_bounds: DataFrame | None = None
    ) -> DataFrame:
        """Return the new or changed rows in ``batch``. The first key column must be a string.

        Passing ``key_bounds``, the batch's min and max keys per value of that column, saves two scans of the batch.
        """
        keys_df = batch if key_bounds is None else key_bounds
        existing_df = filter_by_key_ranges(
            self.read().filter(build_pushdown_filter(keys_df, self.key[0])),
            keys_df,
            self.key,
        )
        join_condition = " AND ".join(
            f"old.{name} <=> new.{name}" for name in existing_df.columns
        )
        return batch.alias("new").join(
            existing_df.alias("old"), expr(join_condition), "left_anti"
        )

    def create_if_missing(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, whose keys must already be unique. Do nothing if the table exists."""
        if not self.exists():
            self._publish(rows, SNAPSHOT, check_key=False)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self._publish(rows, SNAPSHOT)

    def upsert(self, batch: DataFrame, check_key: bool = True) -> int:
        """Upsert ``batch`` by key, replacing matched rows in full, and return the number of rows written.

        Upserts are idempotent. Where keys are unique by design, skipping the key check saves a shuffle.
        """
        return self._publish(batch, CHANGES if self.exists() else SNAPSHOT, check_key)

    def compact_if_due(self) -> None:
        if len(self._live_folders()) > self.compact_after:
            self.compact()

    def compact(self) -> int:
        """Compact the table into a single snapshot, so that reads need no merge, and return its row count."""
        if len(self._live_folders()) <= 1:
            return self.read().count()
        return self._publish(
            self.read().sortWithinPartitions(*self.key), SNAPSHOT, check_key=False
        )

    def superseded_folders(self) -> list[str]:
        """Return the version directories older than the latest snapshot, which a retention job may delete."""
        return list(VersionStore(self.spark, self.path).published())[
            len(self._live_folders()) :
        ]

    def _live_folders(self) -> list[str]:
        """Return the directories of the latest snapshot and all later changes, oldest first."""
        active_dirs: list[str] = []
        for version_dir in VersionStore(self.spark, self.path).published():
            active_dirs.insert(0, version_dir)
            if version_dir.endswith(SNAPSHOT):
                break
        return active_dirs

    def _scan(self, *version_dirs: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*version_dirs)

    def _newest_rows(self, versions: Sequence[DataFrame]) -> DataFrame:
        if len(versions) == 1:
            return versions[0]
        return deduplicate_latest(
            _union_versions(versions), self.key, [*self.recency, "_write"]
        ).drop("_write")

    def _publish(
        self, rows: DataFrame, version_suffix: str, check_key: bool = True
    ) -> int:
        observed_df, observation = _observe_key_violations(
            rows.to(StructType.fromDDL(self.schema)), self.key, check_key
        )
        with VersionStore(self.spark, self.path).new(version_suffix) as version_dir:
            parquet_writer(observed_df).save(version_dir, compression=COMPRESSION)
            _raise_on_key_violations(observation, self.key)
        return observation.get["rows"]
