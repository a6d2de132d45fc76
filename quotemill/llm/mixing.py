"""Mix sources according to target weights, using only built-in Spark functions.

Each document gets a pseudorandom hash key, and each source's keys are bucketed into ranges. A source's budget
consists of full epochs plus a remainder. Prefix sums, first over the ranges and then over the sorted documents in
the range where the remainder runs out, locate the exact cutoff token. Only that range's documents are shuffled,
and their sort and prefix sums are distributed across tasks, even if they are all duplicates of one row.

A token is a run of characters other than ASCII whitespace, so a null or blank text has none and is never sampled.
A null source is treated as a separate source. Duplicate rows each count, and are adjacent in the random order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.columns import as_column
from quotemill.operators.joins import join_lookup
from quotemill.operators.ranking import with_row_number
from quotemill.session import stage

# The high-order bits of a key identify its range: 4,096 ranges per source.
RANGE_BITS = 12

_RANDOM_ORDER = ("key", "variant", "serial")


def token_count(text: Column) -> Column:
    """Count the whitespace-delimited tokens in a text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def truncate_to_tokens(text: Column, max_tokens: Column) -> Column:
    """Truncate a text after ``max_tokens`` tokens, preserving its original whitespace."""
    return array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, max_tokens.cast("int")), ""
    )


def _exclusive_cumsum(
    amount: str, groups: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - col(amount)


def _sorted_slices(rows: DataFrame) -> DataFrame:
    """Range-partition the random order into numbered slices of similar size. ``serial`` lets duplicates span slices."""
    tiebreakers = {
        "variant": xxhash64(col("carried").cast("string")),
        "serial": monotonically_increasing_id(),
    }
    partitioned_df = stage(rows.withColumns(tiebreakers)).repartitionByRange(
        "origin", *_RANDOM_ORDER
    )
    # Range boundaries are resampled on every evaluation, so materialize the result to keep all consumers consistent.
    return stage(partitioned_df.withColumn("slice", spark_partition_id()))


def _with_token_offsets(rows: DataFrame) -> DataFrame:
    """Add ``before``, each row's token offset in its source: the slice's offset plus the offset within the slice."""
    sliced_df = _sorted_slices(rows)
    totals_df = sliced_df.groupBy("origin", "slice").agg(F.sum("size").alias("tokens"))
    offsets_df = totals_df.select(
        "origin",
        "slice",
        _exclusive_cumsum("tokens", ["origin"], ["slice"]).alias("offset"),
    )
    token_offset = col("offset") + _exclusive_cumsum(
        "size", ["origin", "slice"], _RANDOM_ORDER
    )
    return sliced_df.join(offsets_df, ["origin", "slice"]).select(
        *rows.columns, token_offset.alias("before")
    )


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mixture of sources.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is instead assigned round-robin
    to the sources in code-point order, nulls last. ``budget`` is the size of the mixture in tokens and defaults to
    the corpus size. No source is sampled more than ``max_epochs`` times; any shortfall is redistributed across
    the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )
        if self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and the budget must not be negative"
            )

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``size`` and allocated tokens (``taken``), and its source's ``source_size`` and ``target``.

        A source's allocated tokens, across all epochs, sum to its target rounded to a whole token.
        """
        allocated_df = self._with_taken(
            stage(self._keyed(docs, as_column(self.id_column)))
        )
        return allocated_df.select(
            col("carried").alias(self.id_column),
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row once per ``epoch`` (1-based) in which it is sampled, with the ``tokens`` it contributes.

        In each source, the text that crosses the budget is truncated at the cutoff. Other columns are unchanged,
        except that the two new columns replace any with the same name.
        """
        sampled_df = self._with_taken(self._keyed(docs, struct("*"))).filter(
            "taken > 0"
        )
        exploded_df = sampled_df.selectExpr(
            "*", "explode(sequence(1, int((taken + size - 1) div size))) AS epoch"
        )
        exploded_df = exploded_df.withColumn(
            "tokens", expr("least(size, taken - (epoch - 1) * size)")
        )
        text = col("carried")[self.text_column]
        truncated = when(
            col("tokens") < col("size"), truncate_to_tokens(text, col("tokens"))
        ).otherwise(text)
        columns = {
            name: col("carried")[name]
            for name in docs.columns
            if name.lower() not in ("epoch", "tokens")
        }
        columns[self.text_column] = truncated
        return exploded_df.select(
            *(value.alias(name) for name, value in columns.items()), "epoch", "tokens"
        )

    def _keyed(self, docs: DataFrame, carried: Column) -> DataFrame:
        """Compute token counts and hash keys. ``origin`` wraps the source in a struct to form a null-safe join key."""
        text = as_column(self.text_column)
        return docs.select(
            carried.alias("carried"),
            struct(as_column(self.source_column).cast("string").alias("source")).alias(
                "origin"
            ),
            token_count(text).alias("size"),
            xxhash64(lit(self.seed), as_column(self.id_column), text).alias("key"),
        ).withColumn("key_range", shiftright("key", 64 - RANGE_BITS))

    def _with_taken(self, rows: DataFrame) -> DataFrame:
        joined_df = join_lookup(rows, self._cuts(rows), ["origin"], "key")
        other_df = joined_df.filter("key_range != cut_range").selectExpr(
            "*", "if(key_range < cut_range, size, 0) AS extra"
        )
        offsets_df = _with_token_offsets(joined_df.filter("key_range = cut_range"))
        cutoff_df = offsets_df.selectExpr(
            "*", "greatest(0, least(size, rest - before)) AS extra"
        ).drop("before")
        return other_df.unionByName(cutoff_df).withColumn(
            "taken", expr("epochs * size + extra")
        )

    def _cuts(self, rows: DataFrame) -> DataFrame:
        """Return each source's full ``epochs``, its partial epoch's cutoff range and that range's budget (``rest``)."""
        ranges_df = stage(
            rows.groupBy("origin", "key_range").agg(F.sum("size").alias("tokens"))
        )
        sources_df = self._with_targets(
            ranges_df.groupBy("origin").agg(F.sum("tokens").alias("source_size"))
        ).selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        return stage(
            ranges_df.withColumn(
                "before", _exclusive_cumsum("tokens", ["origin"], ["key_range"])
            )
            .join(sources_df, "origin")
            .filter("before <= rest")
            .groupBy("origin", "source_size", "target", "epochs")
            .agg(
                F.max("key_range").alias("cut_range"),
                expr("min(rest - before) AS rest"),
            )
        )

    def _with_weights(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            source_names = lit(list(self.weights)).cast("array<string>")
            source_keys = transform(
                source_names, lambda name: struct(name.alias("source"))
            )
            index = array_position(source_keys, col("origin")).cast("int") - 1
            weights = self.weights.values()
        else:
            sources_df = with_row_number(
                sources_df, [], [col("origin.source").asc_nulls_last()], "place"
            )
            index, weights = (col("place") - 1) % len(self.weights), self.weights
        weight = coalesce(
            get(lit([float(weight) for weight in weights]), index), lit(0.0)
        )
        return sources_df.select("origin", "source_size", weight.alias("weight"))

    def _with_targets(self, sources_df: DataFrame) -> DataFrame:
        """Add ``target`` by water-filling: raise the tokens per unit weight until uncapped sources cover the deficit."""
        sources_df = stage(self._with_weights(sources_df))
        capacity = col("source_size") * self.max_epochs
        weight = col("weight")
        budget = F.sum("source_size") if self.budget is None else lit(self.budget)
        tokens_per_weight, prev_num_capped = 0.0, -1
        while True:
            is_capped = capacity < weight * tokens_per_weight
            num_capped, remaining_budget, uncapped_weight = sources_df.agg(
                count_if(is_capped),
                budget - F.sum(when(is_capped, capacity).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if num_capped <= prev_num_capped or not uncapped_weight:
                return sources_df.withColumn(
                    "target", least(capacity.cast("double"), weight * tokens_per_weight)
                )
            tokens_per_weight = remaining_budget / uncapped_weight
            prev_num_capped = num_capped
