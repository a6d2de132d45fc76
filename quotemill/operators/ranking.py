"""Ranking and ordered aggregation within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from quotemill.session import checkpoint

# Groups with more rows than this are sorted across multiple tasks. The Spark setting overrides the default.
ROWS_PER_TASK_SETTING = "spark.quotemill.rowsPerTask"
ROWS_PER_TASK = 500_000


def _row_number(
    groups: Sequence[Column | str], order: Sequence[Column | str]
) -> Column:
    return F.row_number().over(Window.partitionBy(*groups).orderBy(*order))


def first_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in the column ``name``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows per group.
    """
    return rows.withColumn(name, _row_number(groups, order)).filter(
        f"{name} <= {count}"
    )


def _groups_fit_in_task(rows: DataFrame, groups: Sequence[str]) -> bool:
    """Count rows per group to check whether every group is small enough to sort in a single task."""
    max_rows = int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
    )
    return rows.groupBy(*groups).count().filter(col("count") > max_rows).isEmpty()


def _assign_range_buckets(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized buckets and add the partition ID as ``_slice``."""
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def reduce_in_order(
    rows: DataFrame,
    groups: Sequence[str],
    order: str,
    reducer: Callable[[DataFrame, Sequence[str], str], DataFrame],
) -> DataFrame:
    """Apply ``reducer``, which combines each group's rows, sorted by ``order``, into one row that can be reduced again.

    Each range partition is reduced first, so no group has to fit in a single task. All groups share the same
    range boundaries, so groups with identical rows produce identical results.
    """
    return reducer(
        reducer(
            _assign_range_buckets(checkpoint(rows), [order]), [*groups, "_slice"], order
        ),
        groups,
        "_slice",
    )


def with_row_number(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must not produce ties.

    Group sizes are counted first, so ``rows`` should be cheap to read twice. If every group fits in a task,
    a plain window is used. Otherwise, the rows are range-partitioned and each partition's row numbers are
    offset by the group's row count in the preceding partitions.
    """
    if _groups_fit_in_task(rows, groups):
        return rows.withColumn(name, _row_number(groups, order))

    sort_keys = [*groups, *order]
    # Range boundaries are resampled on every evaluation, so checkpoint to give both reads below the same data.
    numbered = checkpoint(
        _assign_range_buckets(rows, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_serial": monotonically_increasing_id(),
                "_group": struct(lit(0), *groups),
            }
        )
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    offsets = (
        numbered.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            "_group",
            "_slice",
            (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_shift"),
        )
    )
    row_number = (col("_serial") + col("_shift")).cast("int")
    return numbered.join(offsets, ["_group", "_slice"]).select(
        *rows.columns, row_number.alias(name)
    )
