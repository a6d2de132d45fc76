import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from quotemill.llm import jobs
from quotemill.llm.components import connected_components
from quotemill.llm.hamming_links import find_hamming_edges
from quotemill.llm.pigeonhole import (
    Partition,
    allocate_thresholds,
    choose_partitions,
    group_correlated_bits,
)
from quotemill.llm.simhash import SimHashDedup
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, smallest, whole
from tests.support import assert_same_rows, read_table


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component by checking the Hamming distance of every pair."""
    components = {value: {value} for value in fingerprints}
    for left, right in itertools.combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = find_connected_components([value for _, value in fingerprints], 2)
    return [
        (
            doc_id,
            f"{value:016x}",
            smallest(
                other_id
                for other_id, other_value in fingerprints
                if other_value in components[value]
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.fixture(scope="module")
def values():
    """Return a dense cluster of fingerprints, plus isolated pairs at Hamming distances 1 to 5."""
    rng = random.Random(3)

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centre, *isolated = (rng.getrandbits(64) for _ in range(101))
    cluster = [
        flip_random_bits(centre, range(0, 64, 3), rng.randint(2, 6)) for _ in range(200)
    ]
    neighbours = [
        flip_random_bits(value, range(64), 1 + i % 5)
        for i, value in enumerate(isolated)
    ]
    return [value - 2**63 for value in {*cluster, *isolated, *neighbours}]


def make_fingerprint_df(spark, values):
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({'L, '.join(map(str, values))}L)) AS fingerprint"
    )


def test_job_matches_brute_force_reference(spark, medium_data):
    expected = reference_clusters(
        [(row["doc_id"], row["text"]) for row in read_table(medium_data, "documents")]
    )
    assert_same_rows(jobs.near_duplicates(spark, medium_data), expected)


def test_near_duplicates_are_clustered_transitively(scattered):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 3, 600)} {generate_text(doc_id, doc_id % 7)}",
        )
        for doc_id in range(60)
    ]
    expected = reference_clusters(rows)
    assert_same_rows(SimHashDedup().groups(documents(scattered, rows)), expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) >= 3


def test_dedup_handles_edge_case_rows(odd_docs):
    expected = reference_clusters(EDGE_CASE_ROWS)
    assert_same_rows(SimHashDedup().groups(odd_docs), expected)
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(EDGE_CASE_ROWS, expected)
        if doc_id == component_id
    }
    assert_same_rows(SimHashDedup().drop_near_copies(odd_docs), whole(representatives))


def test_dedup_handles_empty_table(no_docs):
    assert_same_rows(SimHashDedup().drop_near_copies(no_docs), no_docs)


@pytest.mark.parametrize(
    ("distance", "partitions", "bucket_entries"),
    [
        (2, None, 20),
        (2, [Partition(tuple(range(40, 64)), 1), Partition(tuple(range(40)), 0)], 60),
        (
            4,
            [Partition(tuple(range(9)), 2), Partition(tuple(range(50, 64)), 1)],
            10_000,
        ),
    ],
    ids=["crowded", "unequal thresholds", "bits left out"],
)
def test_hamming_edges_preserve_connected_components(
    spark, values, distance, partitions, bucket_entries
):
    df = make_fingerprint_df(spark, values)
    edges_df = find_hamming_edges(
        df, partitions or choose_partitions(df, distance), distance, bucket_entries
    )
    expected = [
        (value, min(component))
        for value, component in find_connected_components(values, distance).items()
        if value > min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_partitions_exclude_constant_bits(spark):
    df = spark.range(20_000).selectExpr("xxhash64(id) & ~65535L AS fingerprint")
    partitions = choose_partitions(df, 2)
    assert sum(partition.threshold + 1 for partition in partitions) == 3
    assert min(bit for partition in partitions for bit in partition.bits) == 16


def test_correlated_bits_share_a_partition():
    signs = np.random.default_rng(0).choice([-1, 1], (500, 4))[:, np.arange(64) % 4]
    assert sorted(map(sorted, group_correlated_bits(signs.T @ signs, 4))) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_threshold_allocation_has_minimum_cost(seed):
    costs = np.random.default_rng(seed).exponential(size=(3, 5)).cumsum(axis=1)
    total, partitions = allocate_thresholds(
        [(0,), (1,), (2,)], 4, lambda bits, threshold: costs[bits[0], threshold]
    )
    feasible = (
        choice
        for choice in itertools.product(range(-1, 5), repeat=3)
        if sum(choice) == 4 - 3 + 1
    )
    assert total == pytest.approx(
        min(
            sum(costs[i, t] for i, t in enumerate(choice) if t >= 0)
            for choice in feasible
        )
    )
    assert total == pytest.approx(
        sum(costs[partition.bits[0], partition.threshold] for partition in partitions)
    )


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in itertools.pairwise(chain)],
        ["node", "parent"],
    )
    assert_same_rows(
        connected_components(edges_df), [(node, 0) for node in range(1, 60)]
    )
