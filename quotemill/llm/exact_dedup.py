"""Sort-based exact deduplication.

Rows are range-partitioned on their normalised bytes using sampled boundaries. Spark's external sort makes equal
texts adjacent, and adjacent rows are compared in full, so a hash collision cannot merge different texts. The
partition key is a text prefix, a hash of the text and the ID. This keeps the sample small and spreads a skewed
duplicate group across many tasks, whose partial results are merged afterwards.

Null text is treated as empty. Null IDs sort last. Exactly one of several identical rows is retained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from quotemill.functions.columns import as_column
from quotemill.llm.texts import prepare_workers
from quotemill.operators.joins import salted_join
from quotemill.session import stage

SPLITTER_BYTES = 16


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts are duplicates."""
    return text


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, collapse its whitespace and trim it."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates documents by normalised text, keeping the smallest or largest ID in each group."""

    normalise: Callable[[Column], Column] = unchanged
    keep: Literal["smallest", "largest"] = "smallest"
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep must be 'smallest' or 'largest', not {self.keep!r}")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ID, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text."""
        texts_df = docs.select(as_column(self.id_column), as_column(self.text_column))
        runs_df = self._runs(texts_df, sha2("content", 256))
        return runs_df.select(
            "*", posexplode("members").alias("place", "member")
        ).select(
            F.col("member").alias(self.id_column),
            "keep_id",
            "group_size",
            expr("leads AND place = 0").alias("kept"),
            F.col("carried").alias("text_sha256"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return one full row per distinct text. Full rows are sorted, so the texts are shuffled only once."""
        return self._runs(docs, F.col("row")).filter("leads").select("carried.*")

    def _runs(self, docs: DataFrame, payload: Column) -> DataFrame:
        """Return one row per run of adjacent duplicates, with the ``payload`` of the run's first row."""
        doc_id = F.col("row")[self.id_column]
        content = self.normalise(
            coalesce(F.col("row")[self.text_column], lit(""))
        ).cast("binary")
        id_order = (
            doc_id.asc_nulls_last()
            if self.keep == "smallest"
            else doc_id.desc_nulls_last()
        )
        sorted_df = (
            docs.select(struct("*").alias("row"))
            .withColumns(
                {
                    "head": substring(content, 1, SPLITTER_BYTES),
                    "rest": xxhash64(content),
                }
            )
            .repartitionByRange("head", "rest", id_order)
            .sortWithinPartitions(
                "head", "rest", content, id_order, F.col("row").cast("string")
            )
            .withColumn("content", content)
            .select(doc_id.alias("id"), payload.alias("carried"), "content", "rest")
        )
        prepare_workers(docs.sparkSession)
        schema = sorted_df.select(
            "id", "carried", array("id").alias("members"), "content"
        ).schema.toNullable()
        return _merge_boundary_runs(sorted_df.mapInArrow(_collapse_sorted_runs, schema))


def _collapse_sorted_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse sorted rows into runs. Only runs that may cross a batch boundary retain their ``content``."""
    for batch in batches:
        content = batch["content"]
        is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.r_[True, is_new_run])
        hashes = batch["rest"].to_numpy()[starts]
        yield pa.record_batch(
            {
                "id": batch["id"].take(starts),
                "carried": batch["carried"].take(starts),
                "members": pa.ListArray.from_arrays(
                    np.r_[starts, len(batch)], batch["id"]
                ),
                "content": content.take(
                    pa.array(starts, mask=~np.isin(hashes, hashes[[0, -1]]))
                ),
            }
        )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Add the group's ``keep_id`` and ``group_size`` to each run, and flag the group's first run in ``leads``."""
    run = struct("*")
    is_boundary = F.col("content").isNotNull()
    # Use separate columns so that each branch below reads only its own runs.
    staged_df = stage(
        runs_df.withColumns(
            {"run": monotonically_increasing_id(), "size": size("members").cast("long")}
        ).select(
            when(~is_boundary, run).alias("whole"),
            when(is_boundary, run).alias("piece"),
        )
    )
    complete_df, partial_df = (
        staged_df.filter(F.col(col).isNotNull()).select(f"{col}.*")
        for col in ("whole", "piece")
    )
    totals_df = partial_df.groupBy("content").agg(
        min_by("id", "run").alias("keep_id"),
        F.sum("size").alias("group_size"),
        F.min("run").alias("first_run"),
    )
    run_totals_df = salted_join(
        partial_df.select("run", "content"), totals_df, ["content"], "run"
    )
    merged_df = partial_df.join(run_totals_df.drop("content"), "run")
    return merged_df.selectExpr(
        "carried", "members", "keep_id", "group_size", "run = first_run AS leads"
    ).union(complete_df.selectExpr("carried", "members", "id", "size", "true"))
