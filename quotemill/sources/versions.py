"""Versioned output directories, which allow replacing an output without deleting the previous one."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotemill.sources.files import HadoopFiles

COMMIT_MARKER = "_PUBLISHED"
VERSION_DIGITS = 8


@dataclass(frozen=True)
class VersionStore:
    """Manages numbered version directories under ``path``, one per write. Assumes a single writer at a time.

    A version becomes visible only once its write succeeds and leaves a commit marker, so failed writes are ignored
    and readers of the previous version are unaffected. Cleanup is left to the storage retention policy.
    """

    spark: SparkSession
    path: str

    @contextmanager
    def new(self, suffix: str = "") -> Iterator[str]:
        """Yield the directory for the next version, and commit it if the block exits without an error."""
        next_version = (
            max((int(name[:VERSION_DIGITS]) for name in self._names()), default=0) + 1
        )
        version_dir = f"{self.path}/{next_version:0{VERSION_DIGITS}}{suffix}"
        yield version_dir
        HadoopFiles(self.spark).write(f"{version_dir}/{COMMIT_MARKER}", b"")

    def published(self) -> Iterator[str]:
        """Iterate over the committed version directories, newest first."""
        version_dirs = (f"{self.path}/{name}" for name in reversed(self._names()))
        return (
            path
            for path in version_dirs
            if HadoopFiles(self.spark).exists(f"{path}/{COMMIT_MARKER}")
        )

    def current(self) -> str:
        """Return the latest committed version directory."""
        for version_dir in self.published():
            return version_dir
        raise FileNotFoundError(f"Nothing is published at {self.path}")

    def current_partitions(self) -> list[str]:
        """Return the latest directory of each partition, for outputs whose writes cover only some partitions."""
        latest_by_partition: dict[str, str] = {}
        for version_dir in self.published():
            for name in HadoopFiles(self.spark).names_in(version_dir):
                if "=" in name:
                    latest_by_partition.setdefault(name, f"{version_dir}/{name}")
        return list(latest_by_partition.values())

    def _names(self) -> list[str]:
        return [
            name
            for name in HadoopFiles(self.spark).names_in(self.path)
            if name[:VERSION_DIGITS].isdigit()
        ]
