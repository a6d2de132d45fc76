"""Hamming-distance search over 64-bit fingerprints: probe buckets, split oversized ones, verify candidates.

An entry assigns a fingerprint to the bucket (``mask``, ``key``). It is either a stored entry, whose masked
fingerprint equals the key, or a ``probe``, whose masked fingerprint is within a few bits of the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from quotemill.llm.pigeonhole import BITS, Partition
from quotemill.operators.joins import join_lookup
from quotemill.operators.keys import union_by_name
from quotemill.session import ship_package, stage

MAX_BUCKET_ENTRIES = 2048


def find_hamming_edges(
    fingerprints: DataFrame,
    partitions: Sequence[Partition],
    max_distance: int,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that connect fingerprints within ``max_distance``.

    Each task verifies its candidates and emits only a spanning forest of the matches, which has the same connected
    components as the full set of matching pairs. ``fingerprint`` values must be distinct.
    """
    ship_package(fingerprints.sparkSession)
    return (
        _split_oversized_buckets(
            _build_bucket_entries(fingerprints, partitions),
            max_distance,
            max_bucket_entries,
        )
        .repartition("mask", "key")
        .sortWithinPartitions("key", "mask", "probe")
        .mapInArrow(
            partial(_verify_candidates, max_distance), "node bigint, parent bigint"
        )
    )


def _sql_mask(bits: Iterable[int]) -> str:
    return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"


def _build_bucket_entries(
    fingerprints: DataFrame, partitions: Sequence[Partition]
) -> DataFrame:
    """Build stored and probe entries. In each pair, only the fingerprint with the first differing bit set probes."""
    probes_sql = ", ".join(
        f"struct({_sql_mask(partition.bits)}, {_sql_mask(flip)}, {_sql_mask(flip[:1])})"
        for partition in partitions
        for flip in partition.flips()
    )
    return (
        fingerprints.selectExpr(
            "fingerprint", f"inline(array({probes_sql})) AS (mask, flip, first_flip)"
        )
        .filter("(fingerprint & first_flip) = first_flip")
        .selectExpr(
            "mask",
            "(fingerprint ^ flip) & mask AS key",
            "flip != 0 AS probe",
            "fingerprint",
        )
    )


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, max_entries: int
) -> DataFrame:
    """Split buckets with more than ``max_entries`` entries without losing any matching pair.

    The pigeonhole principle also applies to the unmasked bits: if they are divided into ``max_distance + 1`` groups,
    a matching pair agrees on at least one. Each iteration widens the masks, which guarantees termination.
    """
    free_bits_sql = f"filter(sequence(0, {BITS - 1}), bit -> getbit(mask, bit) = 0)"
    submasks_sql = f"""transform(sequence(0, {max_distance}), number -> aggregate(
        filter({free_bits_sql}, (bit, place) -> place % {max_distance + 1} = number),
        0L, (share, bit) -> share | shiftleft(1L, bit))) AS shares"""
    completed_dfs = []
    while True:
        sizes_df = (
            entries.filter(f"bit_count(~mask) > {max_distance}")
            .groupBy("mask", "key")
            .count()
        )
        oversized_df = stage(
            sizes_df.filter(col("count") > max_entries).selectExpr(
                "mask", "key", submasks_sql
            )
        )
        if oversized_df.isEmpty():
            return union_by_name(*completed_dfs, entries)
        joined_df = join_lookup(
            entries, oversized_df, ["mask", "key"], "fingerprint", "left"
        )
        completed_dfs.append(joined_df.filter("shares IS NULL").drop("shares"))
        entries = stage(
            joined_df.withColumn("share", explode("shares"))
            .selectExpr(
                "mask | share AS mask",
                "key | (fingerprint & share) AS key",
                "probe",
                "fingerprint",
            )
            .distinct()
        )


def _bucket_starts(entries: pa.RecordBatch) -> np.ndarray:
    masks = entries["mask"].to_numpy()
    keys = entries["key"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])]
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        entries = pa.concat_batches([*pending, batch])
        last_bucket_start = _bucket_starts(entries)[-1]
        yield _spanning_forest(entries[:last_bucket_start], max_distance)
        pending = [entries[last_bucket_start:]]
    yield from (_spanning_forest(entries, max_distance) for entries in pending)


def _spanning_forest(entries: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of the pairs within ``max_distance``.

    Each stored entry is compared with the later entries in its bucket, one offset at a time, vectorised across buckets.
    """
    bounds = np.r_[_bucket_starts(entries), len(entries)]
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    fingerprints = entries["fingerprint"].to_numpy()
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    unsigned = fingerprints.view(np.uint64)
    stored = np.flatnonzero(~entries["probe"].to_numpy(zero_copy_only=False))
    offset = 1
    while len(stored := stored[stored + offset < bucket_ends[stored]]):
        matched = stored[
            np.bitwise_count(unsigned[stored] ^ unsigned[stored + offset])
            <= max_distance
        ]
        _union_components(roots, nodes[matched], nodes[matched + offset])
        offset += 1
    children = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch(
        {"node": values[children], "parent": values[roots[children]]}
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, compressing paths to the smallest node of each component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
