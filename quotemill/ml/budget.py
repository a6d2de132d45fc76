"""Memory budget for the trees that a task holds at one time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import SparkSession

# Maximum size of a broadcast group of trees. The Spark setting overrides the default and does not affect results.
TREE_BYTES_SETTING = "spark.quotemill.treeBytes"
TREE_BYTES = 128 << 20


def broadcast_groups[Item](
    spark: SparkSession, items: Iterable[Item], size_fn: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Yield groups of consecutive ``items`` within the byte limit. An oversized item gets its own group."""
    max_bytes = int(spark.conf.get(TREE_BYTES_SETTING, str(TREE_BYTES)))
    group, group_bytes = [], 0
    for item in items:
        if group and group_bytes + size_fn(item) > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(item)
        group_bytes += size_fn(item)
    if group:
        yield group
