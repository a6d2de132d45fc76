"""Near-duplicate detection with SimHash.

Each text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle of ``shingle_words`` words,
including duplicates, is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
Documents are grouped into connected components, with an edge between fingerprints whose Hamming distance is at most
``max_distance``. Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.

A text shorter than a shingle is treated as a single shingle. A null or blank text has fingerprint zero, which is
matched like any other. A null ID represents its component only if the component has no non-null ID.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, lpad
from xxhash import xxh64_intdigest

from quotemill.functions.columns import as_column
from quotemill.llm.components import connected_components
from quotemill.llm.hamming_links import find_hamming_edges
from quotemill.llm.joins import row_key, with_row_key
from quotemill.llm.pigeonhole import BITS, choose_partitions
from quotemill.llm.texts import map_texts, iter_text_chunks
from quotemill.operators.joins import broadcast_if_small, join_lookup, salted_join
from quotemill.operators.ranking import first_per_group
from quotemill.session import stage

SEED = 42


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words: list[bytes] = []
    is_short = True
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if words and is_short:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


@dataclass(frozen=True)
class SimHashDedup:
    """SimHash deduplication, configured by shingle length and the maximum Hamming distance between matches."""

    shingle_words: int = 3
    max_distance: int = 2
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS // 2:
            raise ValueError(
                f"shingle_words must be positive, and max_distance from 0 to {BITS // 2 - 1}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ID, hex ``fingerprint`` and ``component_id``, the smallest ID in its component."""
        return self._with_leaders(docs).select(
            col("key.id").alias(self.id_column),
            lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
            coalesce("leader", "key")["id"].alias("component_id"),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ID in each component, with all its columns. Also drop exact duplicates."""
        key_counts_df = (
            self._with_leaders(docs)
            .filter("leader IS NOT NULL")
            .groupBy("key", "leader")
            .count()
        )
        dup_keys_df = stage(
            key_counts_df.filter("key != leader OR count > 1").selectExpr(
                "key", "key = leader AS leads"
            )
        )
        keyed_df = with_row_key(docs, self.id_column, self.text_column)
        deduped_df = keyed_df.join(
            broadcast_if_small(dup_keys_df), "key", "left_anti"
        ).select("row.*")
        canonical_dup_keys_df = dup_keys_df.filter("leads")
        if canonical_dup_keys_df.isEmpty():
            return deduped_df
        tied_df = keyed_df.join(
            broadcast_if_small(canonical_dup_keys_df), "key", "left_semi"
        )
        return deduped_df.union(
            first_per_group(
                tied_df, ["key"], [col("row").cast("string")], 1, "place"
            ).select("row.*")
        )

    def _fingerprints(self, texts: pa.Array) -> list[int]:
        return [fingerprint(text, self.shingle_words) for text in texts.to_pylist()]

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and its component's canonical key (``leader``, null if singleton)."""
        text = coalesce(as_column(self.text_column), lit("")).cast("binary")
        fingerprints_df = stage(
            docs.select(
                row_key(self.id_column, self.text_column).alias("key"),
                map_texts(text, self._fingerprints, "bigint").alias("fingerprint"),
            )
        )
        min_key = expr("min(struct(key.id IS NULL AS unnamed, key)) AS preferred")
        distinct_df = stage(
            fingerprints_df.groupBy("fingerprint").agg(
                min_key, count("*").alias("copies")
            )
        )
        nodes_df = distinct_df.select("fingerprint")
        edges_df = find_hamming_edges(
            nodes_df, choose_partitions(nodes_df, self.max_distance), self.max_distance
        )
        roots_df = connected_components(edges_df)
        components_df = roots_df.union(
            roots_df.select(col("root").alias("node"), "root").distinct()
        )
        duplicates_df = stage(
            distinct_df.join(components_df, col("fingerprint") == col("node"), "left")
            .filter("copies > 1 OR root IS NOT NULL")
            .selectExpr(
                "fingerprint", "preferred", "coalesce(root, fingerprint) AS root"
            )
        )
        canonical_df = duplicates_df.groupBy("root").agg(
            F.min("preferred")["key"].alias("leader")
        )
        lookup_df = stage(
            salted_join(duplicates_df, canonical_df, ["root"], "fingerprint").select(
                "fingerprint", "leader"
            )
        )
        return join_lookup(fingerprints_df, lookup_df, ["fingerprint"], "key", "left")
