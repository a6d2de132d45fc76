"""Detect benchmark contamination in a corpus, even when an item's numbers, names and units were changed.

Documents and items are split into token windows, both verbatim and as templates with typed placeholders, and
the windows are joined on their hash. Matches on the same alignment diagonal form a passage. A passage that matches
only as a template must also bind its slots consistently: equal values in the item stay equal, and distinct names stay
distinct. A Bloom filter of the item windows prunes nearly all of the corpus before the join. Boilerplate shared by
many items is looked up only where another part of an item has matched, which avoids join fan-out to all those items.

Null or empty text, in a document or an item, matches nothing. IDs may be null, and duplicate rows are
reported once and dropped together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from quotemill.llm import templates
from quotemill.llm.joins import row_key, with_row_key
from quotemill.llm.texts import map_texts, sanitize_text
from quotemill.operators.joins import broadcast_if_small, join_lookup, salted_join
from quotemill.session import stage

# The Bloom filter uses about 2**10 bits per window, capped at 2**28 bits (32 MB).
FILTER_SPARSITY, MAX_FILTER_ORDER = 10, 28
# Maximum number of tokens inserted or deleted between two matches in the same passage.
MAX_DRIFT = 3

_WINDOW_ARRAY_TYPE = f"array<{templates.WINDOW_TYPE}>"
_PROBE_SHIFTS = (36, 8)


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of window hashes. Lookups may return false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> _BloomFilter:
        num_bits = 1 << min(
            hashes.count().bit_length() + FILTER_SPARSITY, MAX_FILTER_ORDER
        )
        bit_exprs = ", ".join(
            f"shiftright(hash, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
        )
        nonzero_words = (
            hashes.selectExpr(f"explode(array({bit_exprs})) AS bit")
            .groupBy(expr("bit div 64 AS place"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words)

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        first_shift, second_shift = _PROBE_SHIFTS
        indices = self._is_set(hashes >> first_shift).nonzero()[0]
        return indices[self._is_set(hashes[indices] >> second_shift)]

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        octets = self.words.view(np.uint8)
        return (
            octets.take(bits >> 3 & len(octets) - 1) >> (bits.astype(np.uint8) & 7) & 1
        ).view(bool)


@dataclass(frozen=True)
class Decontamination:
    """Detects leaks from a ``benchmark`` table with ``item_id`` and ``text`` columns.

    A leak must cover ``min_tokens`` tokens of an item or the fraction ``min_coverage`` of it, whichever is smaller, in
    windows of ``window_tokens``. Items shorter than a window must match in full. Items shorter than
    ``min_item_tokens`` are ignored, as they would match by chance.
    """

    benchmark: DataFrame
    window_tokens: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.75
    min_item_tokens: int = 5
    max_conflicts: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window_tokens <= templates.MAX_WIDTH:
            raise ValueError(
                f"1 <= min_item_tokens <= window_tokens <= {templates.MAX_WIDTH} must hold"
            )

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per leaked passage. Clean documents produce no rows.

        Each row has the document and item IDs, the zero-based character offsets ``start`` and ``end`` (exclusive),
        the number and fraction of item tokens matched (``matched_tokens``, ``coverage``), and the number of
        substituted values (``changed_slots``).
        """
        return self._leaks(docs).select(
            col("key.id").alias(self.id_column),
            col("item.id").alias("item_id"),
            "start",
            "end",
            "matched_tokens",
            expr("matched_tokens / item_tokens AS coverage"),
            expr(
                "size(filter(bindings, pair -> pair.item_slots != pair.slots)) AS changed_slots"
            ),
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Drop documents that contain a leak, preserving all columns."""
        contaminated_keys = stage(self._leaks(docs).select("key").distinct())
        keyed_docs = with_row_key(docs, self.id_column, self.text_column)
        return keyed_docs.join(
            broadcast_if_small(contaminated_keys), "key", "left_anti"
        ).select("row.*")

    def _leaks(self, docs: DataFrame) -> DataFrame:
        threshold = self._needed_tokens()
        is_variant = (col("matched_tokens") >= threshold) & (
            _count_slot_conflicts() <= self.max_conflicts
        )
        return _group_matches_into_passages(self._matches(docs)).filter(
            (col("copied_tokens") >= threshold) | is_variant
        )

    def _needed_tokens(self) -> Column:
        return least(lit(self.min_tokens), ceil(col("item_tokens") * self.min_coverage))

    def _matches(self, docs: DataFrame) -> DataFrame:
        """Return all matching windows for document-item pairs that share at least one non-boilerplate window."""
        index = self._mark_stock_windows(self._item_windows())
        selective, boilerplate = (
            index.filter(col("is_stock") == flag).drop("is_stock")
            for flag in (False, True)
        )
        windows = self._candidate_windows(docs, index)
        anchors = join_lookup(windows, selective, ["hash"], "key")
        boilerplate_candidates = join_lookup(
            anchors.select("key", "item").distinct(), boilerplate, ["item"], "key"
        )
        return anchors.unionByName(
            boilerplate_candidates.join(windows, ["key", "hash"])
        )

    def _mark_stock_windows(self, index: DataFrame) -> DataFrame:
        """Flag each item's most widely shared windows as boilerplate, keeping their coverage below the leak threshold."""
        shared_hashes = (
            index.groupBy("hash").agg(count("*").alias("uses")).filter("uses > 1")
        )
        by_frequency = Window.partitionBy("item").orderBy(
            desc_nulls_last("uses"), "item_first", "hash"
        )
        # At most two windows start at each token, so coverage beyond this rank would always reach the threshold.
        is_eligible = col("uses").isNotNull() & (
            row_number().over(by_frequency) <= 2 * self.min_tokens
        )
        spans = collect_list(
            when(col("eligible"), sequence("item_first", "item_last"))
        ).over(by_frequency)
        is_boilerplate = col("eligible") & (
            size(array_distinct(flatten(spans))) < self._needed_tokens()
        )
        with_counts = salted_join(
            index, shared_hashes, ["hash"], "item", "left"
        ).withColumn("eligible", is_eligible)
        return stage(
            with_counts.select(*index.columns, is_boilerplate.alias("is_stock"))
        )

    def _item_windows(self) -> DataFrame:
        width = self.window_tokens
        min_length = self.min_item_tokens

        def extract_windows(text: str) -> tuple[int, list[templates.Window]]:
            num_tokens = templates.count_tokens(text)
            return num_tokens, templates.windows(
                text, [min(width, num_tokens)] if num_tokens >= min_length else []
            )

        extracted = map_texts(
            sanitize_text("text"),
            lambda texts: [extract_windows(text) for text in texts.to_pylist()],
            f"struct<tokens: int, windows: {_WINDOW_ARRAY_TYPE}>",
        )
        items = self.benchmark.select("item_id", "text").distinct()
        return stage(
            items.select(
                row_key("item_id", "text").alias("item"), extracted.alias("found")
            )
            .selectExpr("item", "found.tokens AS item_tokens", "inline(found.windows)")
            .drop("start", "end")
            .withColumnsRenamed(
                {name: f"item_{name}" for name in ("first", "last", "slots")}
            )
        )

    def _candidate_windows(self, docs: DataFrame, index: DataFrame) -> DataFrame:
        widths = index.agg(
            collect_set(least("item_tokens", lit(self.window_tokens)))
        ).first()[0]
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _BloomFilter.of(index.select("hash"))
        )

        def find_candidates(texts: pa.Array) -> list[list[templates.Window]]:
            windows: list[list[templates.Window]] = [[]] * len(texts)
            for i in templates.prefilter_texts(
                texts, widths, bloom_filter.value.select
            ):
                windows[i] = templates.windows(
                    texts[i].as_py(), widths, bloom_filter.value.select
                )
            return windows

        candidates = map_texts(
            sanitize_text(self.text_column), find_candidates, _WINDOW_ARRAY_TYPE
        )
        keyed_docs = docs.select(
            row_key(self.id_column, self.text_column).alias("key"),
            candidates.alias("found"),
        )
        return stage(keyed_docs.select("key", inline("found")).distinct())


def _group_matches_into_passages(matches: DataFrame) -> DataFrame:
    """Group each document-item pair's matches by alignment diagonal, so that variants of an item are not merged."""
    by_diagonal = Window.partitionBy("key", "item").orderBy("diagonal")
    coverage_sql = (
        "size(array_distinct(flatten(collect_set(sequence(item_first, item_last)) {})))"
    )
    return (
        matches.withColumn("diagonal", col("first") - col("item_first"))
        .withColumn(
            "jumps", col("diagonal") - lag("diagonal").over(by_diagonal) > MAX_DRIFT
        )
        .withColumn("passage", count_if("jumps").over(by_diagonal))
        .groupBy("key", "item", "item_tokens", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            expr(coverage_sql.format("")).alias("matched_tokens"),
            expr(coverage_sql.format("FILTER (WHERE slots IS NULL)")).alias(
                "copied_tokens"
            ),
            array_distinct(
                flatten(collect_set(arrays_zip("item_slots", "slots")))
            ).alias("bindings"),
        )
    )


def _count_slot_conflicts() -> Column:
    """Count inconsistent slot bindings: one item value mapped to several values, or several names mapped to one."""
    name_bindings = expr(
        f"filter(bindings, pair -> (pair.slots & {templates.KIND_MASK}) = {templates.NAME})"
    )
    values = col("bindings.item_slots")
    names = name_bindings["slots"]
    return (
        size(values)
        - size(array_distinct(values))
        + size(names)
        - size(array_distinct(names))
    )
