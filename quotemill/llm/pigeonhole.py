"""Choose bit partitions and their thresholds for a Hamming distance search.

Split the bits into m partitions and assign thresholds that sum to ``max_distance - m + 1``. Two
fingerprints within ``max_distance`` are then within the threshold of at least one partition (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). A threshold of -1 skips a partition. Correlated bits are grouped
together so that the least selective partition can be skipped or probed least.

The choice affects the cost of a search, never its result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import ship_package

BITS = 64
# Shuffling and sorting one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

_BLOCK_BITS = 8
_BLOCK_VALUES = np.arange(1 << _BLOCK_BITS)
_BLOCK_DISTANCES = np.bitwise_count(_BLOCK_VALUES[:, None] ^ _BLOCK_VALUES).ravel()

type Bits = tuple[int, ...]


@dataclass(frozen=True)
class Partition:
    """A set of bit positions and the maximum Hamming distance between two candidates on those bits."""

    bits: Bits
    threshold: int

    def flips(self) -> Iterator[Bits]:
        """Yield every combination of at most ``threshold`` bit positions to flip."""
        for num_flips in range(self.threshold + 1):
            yield from combinations(self.bits, num_flips)


def choose_partitions(fingerprints: DataFrame, max_distance: int) -> list[Partition]:
    """Return the cheapest partitions and thresholds, estimated from statistics of all distinct ``fingerprint`` values."""
    agreement = _aggregate_bit_statistic(
        fingerprints, _bit_agreement_matrix, (BITS, BITS)
    )
    count = max(agreement[0, 0], 1)
    layouts = [
        group_correlated_bits(agreement, num_partitions)
        for num_partitions in range(1, max_distance + 3)
    ]
    blocks = sorted(
        {
            block
            for layout in layouts
            for bits in layout
            for block in batched(bits, _BLOCK_BITS)
        }
    )
    histograms = (
        _aggregate_bit_statistic(
            fingerprints,
            partial(_block_histograms, blocks),
            (len(blocks), len(_BLOCK_VALUES)),
        )
        / count
    )
    distance_pmfs = {
        block: np.bincount(_BLOCK_DISTANCES, np.outer(frequencies, frequencies).ravel())
        for block, frequencies in zip(blocks, histograms)
    }

    def estimate_cost(bits: Bits, threshold: int) -> float:
        """Estimate the cost per fingerprint, assuming that the partition's blocks are independent."""
        distance_pmf = reduce(
            np.convolve, (distance_pmfs[block] for block in batched(bits, _BLOCK_BITS))
        )
        num_probes = sum(
            math.comb(len(bits), num_flips) for num_flips in range(threshold + 1)
        )
        return (
            PROBE_COST * (num_probes + 1) + count * distance_pmf[: threshold + 1].sum()
        )

    plans = [
        allocate_thresholds(layout, max_distance, estimate_cost) for layout in layouts
    ]
    return min(plans, key=lambda plan: plan[0])[1]


def group_correlated_bits(agreement: np.ndarray, num_partitions: int) -> list[Bits]:
    """Build equal-width partitions greedily, always adding the bit most correlated with the current partition."""
    correlation = np.abs(agreement)
    unassigned = list(range(BITS))
    layout = []
    for remaining in range(num_partitions, 0, -1):
        chosen: list[int] = []
        for _ in range(len(unassigned) // remaining):
            chosen.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, chosen or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        layout.append(tuple(chosen))
    return layout


def allocate_thresholds(
    layout: Sequence[Bits], max_distance: int, cost_fn: Callable[[Bits, int], float]
) -> tuple[float, list[Partition]]:
    """Return the minimum total cost that misses no pair and the partitions to probe, using dynamic programming.

    A threshold of t covers t + 1 of the ``max_distance + 1`` bit differences that must be accounted for.
    """
    best: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
    for bits in layout:
        for covered, (total_cost, partitions) in list(best.items()):
            for threshold in range(max_distance + 1 - covered):
                new_covered = covered + threshold + 1
                new_cost = total_cost + cost_fn(bits, threshold)
                if new_covered not in best or new_cost < best[new_covered][0]:
                    best[new_covered] = (
                        new_cost,
                        [*partitions, Partition(bits, threshold)],
                    )
    return best[max_distance + 1]


def _bit_agreement_matrix(bits: np.ndarray) -> np.ndarray:
    signs = 2.0 * bits - 1.0
    return signs.T @ signs


def _block_histograms(blocks: Sequence[Bits], bits: np.ndarray) -> np.ndarray:
    values = (np.packbits(bits[:, block], axis=1).ravel() for block in blocks)
    return np.stack(
        [np.bincount(value, minlength=len(_BLOCK_VALUES)) for value in values]
    )


def _aggregate_bit_statistic(
    fingerprints: DataFrame,
    statistic_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``statistic_fn`` to the bit matrix of each fingerprint batch and sum the fixed-size results."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            packed = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
            total += statistic_fn(
                np.unpackbits(packed, bitorder="little").reshape(-1, BITS)
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    ship_package(fingerprints.sparkSession)
    partial_sums_df = fingerprints.mapInArrow(sum_batches, "cell bigint, amount double")
    sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    return np.bincount(
        sums["cell"].to_numpy(), sums["amount"].to_numpy(), math.prod(shape)
    ).reshape(shape)
