"""Upsert a stream into a table, reading from a file source or replaying a stored feed."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from quotemill.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS
from quotemill.session import configured, run_concurrently
from quotemill.sources.files import HadoopFiles, parquet_writer
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import Table
from quotemill.sources.versions import VersionStore

NUM_REPLAY_BATCHES = 3
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SOURCES_FILE = "_sources.json"
# Per-type sentinels that never occur in a feed. As column defaults, they distinguish a missing column from nulls.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<absent from this file>'",
    "double": "-7.654321E307D",
    "bigint": "-7654321987654321987L",
    "int": "-2147483147",
    "date": "DATE '7654-03-21'",
    "timestamp": "TIMESTAMP '7654-03-21 00:00:00Z'",
}
_DEFAULT_METADATA_KEY = "EXISTS_DEFAULT"


@dataclass(frozen=True)
class LiveTable:
    """A source ``stream`` and its target ``table``. ``changes`` maps a micro-batch to one row per changed key.

    Spark may reprocess the last micro-batch after a restart, which is safe because upserts are idempotent.
    """

    stream: DataFrame
    table: Table
    changes: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Resume from the checkpoint in the table's directory, process all available data, and stop.

        Compaction runs afterwards if due, never inside a micro-batch. State is stored in RocksDB across
        ``state_partitions`` partitions, one per core by default. That number cannot change after the first run.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            self.table.upsert(self.changes(batch, batch_id), check_key=False)

        spark = self.stream.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": state_partitions
            or spark.sparkContext.defaultParallelism
        }
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
            .trigger(availableNow=True)
        )
        with configured(spark, ROCKSDB_STATE_SETTINGS | shuffle_conf):
            query = writer.start(checkpointLocation=f"{self.table.path}/progress")
        query.awaitTermination()
        self.table.compact_if_due()


def read_file_stream(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Stream Parquet files recursively from ``source_dir``, regardless of file age, using the schema of ``feed``.

    A micro-batch fails without modifying any table if one of its files is missing a column that the query reads.
    To recover, replace the file with a valid one of the same name and restart the query.
    """
    HadoopFiles(spark).make_folder(source_dir)
    schema = StructType(
        [
            _with_sentinel_default(field)
            for field in StructType.fromDDL(INPUT_SCHEMAS[feed])
        ]
    )
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(source_dir, recursiveFileLookup=True).select(
        *map(_require_column, schema)
    )


def _with_sentinel_default(field: StructField) -> StructField:
    sentinel = (
        None
        if field.name in OPTIONAL_COLUMNS
        else _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
    )
    return StructField(
        field.name,
        field.dataType,
        metadata={_DEFAULT_METADATA_KEY: sentinel} if sentinel else None,
    )


def _require_column(field: StructField) -> Column:
    """Return the column, with a check that raises an error naming the file if a required column is missing."""
    column = col(field.name)
    if _DEFAULT_METADATA_KEY not in field.metadata:
        return column
    error = raise_error(
        format_string(f"%s lacks the column {field.name}", "_metadata.file_path")
    )
    return (
        when(column == expr(field.metadata[_DEFAULT_METADATA_KEY]), error)
        .otherwise(column)
        .alias(field.name)
    )


@dataclass(frozen=True)
class FeedReplayer:
    """Replays the stored table ``feed`` through one streaming query, which needs exclusive use of ``folder``.

    Each run processes the rows added since the previous run. They arrive unchanged but out of order, split into
    ``deliveries`` batches. The query is restarted for each batch, as a scheduled job would be.
    """

    inputs: Inputs
    feed: str
    folder: str
    state_partitions: int | None = None
    deliveries: int = NUM_REPLAY_BATCHES

    def through(self, build_live_table: Callable[[DataFrame], LiveTable]) -> DataFrame:
        """Replay new rows and any batches pending from an interrupted run, and return the resulting table."""
        spark = self.inputs.spark
        feed_df = self.inputs.declared(self.feed)
        _, live_table = run_concurrently(
            spark,
            lambda: self._deal_out(feed_df),
            lambda: build_live_table(read_file_stream(spark, self._inbox, self.feed)),
        )
        pending_dirs = self._waiting()
        for batch_dir in pending_dirs:
            version, name = batch_dir.split("/")[-2:]
            HadoopFiles(spark).move(
                batch_dir, f"{self._inbox}/{version}-{name.replace('=', '-')}"
            )
            live_table.catch_up(self.state_partitions)
        if not pending_dirs:
            live_table.catch_up(self.state_partitions)
        return live_table.table.read()

    @property
    def _inbox(self) -> str:
        return f"{self.folder}/inbox"

    @property
    def _dealt(self) -> VersionStore:
        return VersionStore(self.inputs.spark, f"{self.folder}/dealt")

    def _waiting(self) -> list[str]:
        fs = HadoopFiles(self.inputs.spark)
        entries = (
            (version_dir, name)
            for version_dir in self._dealt.published()
            for name in fs.names_in(version_dir)
        )
        return sorted(
            f"{version_dir}/{name}"
            for version_dir, name in entries
            if name.startswith("delivery=")
        )

    def _deal_out(self, df: DataFrame) -> None:
        """Split the rows that no earlier run has staged into replay batches.

        If files were only added to the feed, just those are read. If files were rewritten, rows are diffed instead.
        """
        fs = HadoopFiles(self.inputs.spark)
        reader = self.inputs.spark.read.schema(df.schema)
        previous_dir = next(self._dealt.published(), None)
        previous_manifest = (
            json.loads(fs.read(f"{previous_dir}/{_SOURCES_FILE}"))
            if previous_dir
            else {}
        )
        current_manifest = {uri: fs.stamp(uri) for uri in df.inputFiles()}
        if current_manifest == previous_manifest:
            return
        if not previous_manifest.items() <= current_manifest.items():
            df = df.exceptAll(
                reader.parquet(self._inbox, *self._waiting(), recursiveFileLookup=True)
            )
        elif previous_manifest:
            new_files = sorted(
                map(unquote, current_manifest.keys() - previous_manifest.keys())
            )
            df = reader.parquet(
                *new_files,
                basePath="".join(new_files[0].rpartition(f"/{self.feed}.parquet/")[:2]),
            )
        fs.make_folder(self._inbox)
        with self._dealt.new() as version_dir:
            batched_df = df.withColumn(
                "delivery", monotonically_increasing_id() % self.deliveries
            )
            parquet_writer(batched_df).partitionBy("delivery").save(version_dir)
            fs.write(
                f"{version_dir}/{_SOURCES_FILE}", json.dumps(current_manifest).encode()
            )
