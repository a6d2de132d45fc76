"""File utilities that work on any file system Spark supports."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr, sha2, url_encode, when

_TOP_LEVEL_FIELD = re.compile(
    r"^  (?:optional|required|repeated) \S+ (.+?)(?: [({=]|;)", re.MULTILINE
)


@dataclass(frozen=True)
class HadoopFiles:
    """Hadoop FileSystem wrapper that resolves paths using the session's Hadoop configuration."""

    spark: SparkSession

    def _resolve(self, path: str) -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def stamp(self, uri: str) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        fs, hadoop_path = self._resolve(unquote(uri))
        status = fs.getFileStatus(hadoop_path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def parquet_columns(self, uri: str) -> set[str]:
        """Return a Parquet file's lowercase column names, from its footer and its partition directories."""
        sc = self.spark.sparkContext
        input_file = getattr(
            sc._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._resolve(unquote(uri))[1], sc._jsc.hadoopConfiguration())
        with closing(
            getattr(sc._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                input_file
            )
        ) as reader:
            schema = reader.getFileMetaData().getSchema().toString()
        return {
            name.lower()
            for name in _TOP_LEVEL_FIELD.findall(schema) + re.findall(r"/(\w+)=", uri)
        }

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._resolve(target)[1]):
            raise OSError(f"Could not move {source} to {target}")

    def write(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def encode_partition_value(column: str) -> Column:
    """URL-encode a partition value, falling back to a SHA-256 hash if it is too long or could be read as null."""
    encoded = url_encode(column)
    return when(encoded.rlike("^(?!__).{1,100}$"), encoded).otherwise(sha2(column, 256))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Their values rarely repeat, and skipping the dictionaries halves the write cost.
    """
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": False for name in double_columns}
    )


def counted(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (as ``rows``) and ``metrics`` when ``df`` is written."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, expr("count(*) AS rows"), *metric_columns),
        observation,
    )
