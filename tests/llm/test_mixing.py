from collections import Counter, defaultdict
from itertools import cycle

import pytest

from quotemill.llm import jobs, mixing
from quotemill.llm.mixing import Mixture
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, read_table


def size_of(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        tokens_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and weights[s] * tokens_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * tokens_per_weight)
                for source in sizes
            }
        capped |= newly_capped


def assert_allocated(allocation_df, rows):
    sizes = Counter()
    allocated_tokens = Counter()
    truncated_counts = Counter()
    for _, text, source in rows:
        sizes[source] += size_of(text)
    targets = reference_targets(sizes)
    expected = [
        (doc_id, size_of(text), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        allocation_df.select("doc_id", "size", "source_size", "target"), expected
    )
    for row in allocation_df.collect():
        full_epochs = round(row.target) // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        allocated_tokens[row.source] += row.taken
        truncated_counts[row.source] += row.taken % max(row.size, 1) > 0
    assert (
        allocated_tokens == pytest.approx(targets, abs=0.5)
        and max(truncated_counts.values()) == 1
    )


def test_each_source_meets_exact_token_target(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(medium_data, "documents")
    ]
    assert_allocated(jobs.source_mix(spark, medium_data), rows)


def test_edge_case_allocation_is_independent_of_partitioning(odd_docs, monkeypatch):
    allocation_df = jobs.MIXTURE.allocate(odd_docs)
    assert_allocated(
        allocation_df,
        [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_ROWS],
    )
    monkeypatch.setattr(mixing, "RANGE_BITS", 2)
    assert_same_rows(jobs.MIXTURE.allocate(odd_docs.repartition(5)), allocation_df)


def test_mix_contains_allocated_texts(odd_docs):
    mixed_df = Mixture(
        {"web": 6, "books": 1, None: 3, "absent": 1}, budget=5_000, max_epochs=2
    ).mix(odd_docs)
    assert mixed_df.columns == [*odd_docs.columns, "epoch", "tokens"]
    tokens_by_source = Counter()
    epochs_by_source = defaultdict(set)
    for row in mixed_df.collect():
        assert size_of(row.text) == row.tokens and row[4:-2] == CLASHING_NAMES
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        )
        tokens_by_source[row.source] += row.tokens
        epochs_by_source[row.source].add(row.epoch)
    assert tokens_by_source == {
        None: 160,
        "web": round(4_840 * 6 / 7),
        "books": round(4_840 / 7),
    }
    assert epochs_by_source == {None: {1, 2}, "web": {1, 2}, "books": {1}}


def test_duplicate_rows_at_budget_cutoff_are_distributed_across_tasks(
    scattered, monkeypatch
):
    original_sorted_slices = mixing._sorted_slices
    captured_dfs = []

    def capture_sorted_slices(df):
        captured_dfs.append(original_sorted_slices(df))
        return captured_dfs[-1]

    monkeypatch.setattr(mixing, "_sorted_slices", capture_sorted_slices)
    duplicates_df = documents(
        scattered, [(1, generate_text(1, 10), None, "web")] * 1_000
    )
    allocation_df = Mixture([1], budget=16_253).allocate(duplicates_df)
    assert Counter(row.taken for row in allocation_df.collect()) == {
        20: 625,
        13: 1,
        10: 374,
    }
    assert max(Counter(row.slice for row in captured_dfs[0].collect()).values()) < 400


def test_oversized_budget_allocates_all_available_tokens(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 10), None, "a"),
            (2, generate_text(2, 4), None, "b"),
            (3, None, None, "c"),
        ],
    )
    allocation_df = Mixture([1], budget=1_000).allocate(docs_df)
    assert_same_rows(
        allocation_df.select("doc_id", "target", "taken"),
        [(1, 30.0, 30), (2, 12.0, 12), (3, 0.0, 0)],
    )


def test_handles_empty_table_and_rejects_invalid_weights(no_docs):
    assert (
        jobs.MIXTURE.allocate(no_docs).isEmpty() and jobs.MIXTURE.mix(no_docs).isEmpty()
    )
    for weights in ([], [0], {"a": -1}, [float("nan")]):
        with pytest.raises(ValueError, match="Weights"):
            Mixture(weights)
