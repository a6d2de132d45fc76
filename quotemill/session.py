"""Spark session setup and job utilities: shared storage, staging and concurrent actions."""

from __future__ import annotations

import atexit
import io
import os
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import HadoopFiles, parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance tuning only: results do not depend on these settings or on the session time zone.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tuned for small datasets in local mode.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_setup_lock = threading.RLock()
_settings_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("quotemill").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def at_most(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Temporarily cap a numeric session setting at ``limit``."""
    previous = int(spark.conf.get(setting))
    if previous <= limit:
        yield
        return
    spark.conf.set(setting, limit)
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. The block holds a global lock, so keep it short."""
    with _settings_lock:
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if checkpoint_dir is None:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="quotemill-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Unlike a checkpoint, the staged copy supports column pruning and gives the planner accurate size statistics,
    so a join broadcasts it only if it is small.
    """
    spark = df.sparkSession
    staging_dir = new_temp_path(spark, "stage")
    parquet_writer(df).partitionBy(*partition_by).save(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to parallelize expensive processing when the input has fewer splits than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Check the file count first, because counting partitions triggers every upstream shuffle.
    has_enough_splits = (
        len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() >= parallelism
    )
    return df if has_enough_splits else df.repartition(parallelism, key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first error."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = resources.files(__package__)
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, source in _iter_python_sources(package_dir, __package__):
                zip_file.writestr(name, source)
        path = f"{new_temp_path(spark, __package__)}.zip"
        HadoopFiles(spark).write(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _iter_python_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_python_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py") and not entry.name.endswith("_sql.py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
