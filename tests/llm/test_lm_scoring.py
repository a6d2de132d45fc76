import cProfile
import math
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, expr, lit

from quotemill.llm import attention, jobs, lm_scoring, subwords
from quotemill.llm.attention import PAD, STRIDE, WINDOW, Network, build_windows
from quotemill.llm.lm_scoring import LanguageModel, LmScoring, SubwordModel
from quotemill.llm.subwords import SubwordTokenizer, Words, read_vocabulary
from quotemill.llm.word_counts import FrequentWords
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, read_table

COUNT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture(scope="module")
def network():
    untrained = Network.untrained(np.arange(1.0, 8.0))
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.3, len(untrained.weights)),
    )


def reference_log_probability(network, context, symbol):
    """Compute the log probability of a single ``symbol`` conditioned only on the preceding ``context``."""
    layers = network.layers()
    embeddings = layers.embeddings[context]
    weights = np.exp(
        embeddings @ (embeddings[-1] @ layers.query)
        + layers.distance_bias[: len(context)][::-1]
    )
    hidden = (
        embeddings[-1] @ layers.from_symbol
        + weights @ embeddings / weights.sum() @ layers.from_context
        + layers.hidden_bias
    )
    state = embeddings[-1] + hidden.clip(0) @ layers.to_state
    nodes, branches = np.divmod(
        network.tree.paths[: network.tree.depths[symbol], symbol], 2
    )
    return -np.logaddexp(
        0, (2 * branches - 1) * (layers.forks[nodes] @ state + layers.fork_bias[nodes])
    ).sum()


def reference_counts(rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, tokens in tokenized_docs:
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), base_score


def test_windows_score_each_symbol_once_using_only_preceding_context(network):
    lengths = np.array([1, STRIDE, 3 * STRIDE + 1, 5])
    symbols = np.random.default_rng(1).integers(7, size=lengths.sum())
    windows, window_offsets = build_windows(symbols, lengths)
    scores_per_text = np.split(network.log_probabilities(windows), window_offsets[1:])
    for text, scores in zip(np.split(symbols, lengths.cumsum()[:-1]), scores_per_text):
        padded = [PAD] * (WINDOW - STRIDE + 1) + list(text)
        contexts = (
            padded[i - i % STRIDE : i + WINDOW - STRIDE + 1] for i in range(len(text))
        )
        expected = [
            reference_log_probability(network, context, symbol)
            for context, symbol in zip(contexts, text)
        ]
        assert scores.ravel() == pytest.approx(expected + [0] * (-len(text) % STRIDE))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    windows, _ = build_windows(rng.integers(7, size=40), np.array([29, 11]))
    gradient = network.gradient(windows)
    for direction in rng.normal(0, 1e-7, (5, len(gradient))):
        network_plus, network_minus = (
            replace(network, weights=network.weights + sign * direction)
            for sign in (1, -1)
        )
        delta = (
            network_plus.log_probabilities(windows).sum()
            - network_minus.log_probabilities(windows).sum()
        )
        assert delta / 2 == pytest.approx(gradient @ direction, rel=1e-4)


def test_scatter_calls_per_training_step_are_independent_of_path_lengths():
    def count_scatter_calls(symbol_counts):
        windows, _ = build_windows(np.arange(16), np.array([16]))
        with cProfile.Profile() as profile:
            Network.untrained(symbol_counts).trained(windows, 1, 0.01, seed=0)
        return sum(
            entry.callcount
            for entry in profile.getstats()
            if "'at' of 'numpy.ufunc'" in str(entry.code)
        )

    assert (
        0
        < count_scatter_calls(2.0 ** np.arange(16))
        == count_scatter_calls(np.ones(16))
    )


def test_in_place_training_matches_reference_adam(network):
    size = 3 * attention.TRAINING_WINDOWS * STRIDE - 5
    initial_weights = network.weights.astype(np.float32)
    windows, _ = build_windows(
        np.random.default_rng(3).integers(7, size=size), np.array([size])
    )
    weights = initial_weights
    exp_avg = 0
    exp_avg_sq = 0
    for step, batch in enumerate(
        np.split(np.random.default_rng(4).permutation(len(windows)), 3), 1
    ):
        gradient = replace(network, weights=weights).gradient(windows[batch])
        exp_avg = exp_avg + 0.1 * (gradient - exp_avg)
        exp_avg_sq = exp_avg_sq + 0.01 * (gradient * gradient - exp_avg_sq)
        step_size = 0.03 * (step / 20) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights = weights + step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-3)
    assert np.array_equal(
        replace(network, weights=initial_weights)
        .trained(windows, 1, 0.03, seed=4)
        .weights,
        weights,
    )


def test_scores_are_independent_of_block_size(network, monkeypatch):
    windows, _ = build_windows(
        np.random.default_rng(5).integers(7, size=300), np.array([1, 170, 129])
    )
    expected = network.log_probabilities(windows)
    monkeypatch.setattr(attention, "BLOCK_WINDOWS", 3)
    monkeypatch.setattr(attention, "GROUPED_WINDOWS", 13)
    assert network.log_probabilities(windows) == pytest.approx(expected, rel=1e-12)


def test_trained_weights_are_identical_across_block_sizes(network, monkeypatch):
    windows, _ = build_windows(
        np.random.default_rng(7).integers(7, size=5_000), np.array([1, 2_998, 2_001])
    )
    initial_network = replace(network, weights=network.weights.astype(np.float32))
    expected = initial_network.trained(windows, 1, 0.03, seed=8).weights
    for name, size in {
        "BLOCK_STATES": 1,
        "BLOCK_WEIGHTS": 100,
        "ROUTED_BATCHES": 2,
    }.items():
        monkeypatch.setattr(attention, name, size)
    assert np.array_equal(
        initial_network.trained(windows, 1, 0.03, seed=8).weights, expected
    )


def test_gradient_peak_memory_is_below_one_vector_per_path_node():
    deep_tree_network = Network.untrained(2.0 ** np.arange(61))
    size = attention.TRAINING_WINDOWS * STRIDE
    windows, _ = build_windows(np.zeros(size, int), np.array([size]))
    tracemalloc.start()
    try:
        deep_tree_network.gradient(windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes
        < size
        * int(deep_tree_network.tree.depths[0])
        * deep_tree_network.layers().forks[0].nbytes
    )


def test_replica_averaging_matches_decimal_arithmetic_for_large_window_counts(spark):
    weights = [
        2**-10,
        -(2**-10),
        0.0,
        1e-10,
        9999.5,
        *np.random.default_rng(6).normal(0, 1, 200).tolist(),
    ]
    rows = [(i, weight, 10**11) for i, weight in enumerate(weights)]
    rows += [(i, weight, 3 * 10**10 + 7) for i, weight in enumerate(weights, 4)]
    replicas_df = spark.createDataFrame(
        rows, "place bigint, weight float, windows bigint"
    )
    weighted_mean = expr(
        "float(sum(cast(weight AS decimal(14, 9)) * windows) / sum(windows))"
    )
    assert dict(lm_scoring._average_weights(replicas_df).collect()) == dict(
        replicas_df.groupBy("place").agg(weighted_mean).collect()
    )


def test_next_subword_probabilities_sum_to_one(network):
    model = replace(
        SubwordModel.untrained(np.array([9.0, 0, 4, 7, 1, 0, 3, 2, 8, 5]), 6),
        network=network,
    )
    log_probs = model.log10_probabilities(
        np.array([[3, 1, next_id] for next_id in range(10)]).ravel(), np.full(10, 3)
    )
    assert (10**log_probs).sum() == pytest.approx(
        10 ** model.log10_probabilities(np.array([3, 1]), np.array([2]))[0]
    )


def test_subwords_reconstruct_normalized_text():
    tokenizer = SubwordTokenizer(read_vocabulary())
    texts = [
        "",
        " \n",
        "A  Größe\t<|endoftext|> 商😀 a",
        "x" * 1000,
        "",
        EDGE_CASE_ROWS[5][1],
    ]
    ids, lengths = tokenizer.encode(Words.of(pa.array(texts)))
    for text, (*token_ids, last_id) in zip(
        texts, np.split(ids, lengths.cumsum()[:-1]), strict=True
    ):
        assert last_id == tokenizer.end
        assert b"".join(tokenizer.subwords[i] for i in token_ids) == b"".join(
            b" " + w for w in text.encode().lower().split()
        )


@pytest.mark.parametrize(
    "common", [[], ["größe", "unused", "a"], ["x" * 99, "", "商", "a", "größe"]]
)
def test_lexicon_matches_tokenizer_and_encodes_only_uncached_words(common, monkeypatch):
    tokenizer = SubwordTokenizer(read_vocabulary())
    words = Words.of(pa.array(["A Größe a 商", "", "x" * 99]))
    expected = tokenizer.encode(words)
    lexicon = subwords.Lexicon.of(tokenizer, pa.array(common, pa.string()))
    encoded_words = []
    original_encode = SubwordTokenizer.encode_words
    monkeypatch.setattr(
        SubwordTokenizer,
        "encode_words",
        lambda self, batch: encoded_words.extend(batch) or original_encode(self, batch),
    )
    lexicon_indices = np.array(
        [
            common.index(word) if word in common else -1
            for word in words.distinct.to_pylist()
        ]
    )
    assert all(map(np.array_equal, lexicon.encode(words, lexicon_indices), expected))
    assert {word.as_py() for word in encoded_words} == set(
        words.distinct.to_pylist()
    ) - set(common)


@pytest.mark.parametrize(
    "common",
    [[], ["a"], ["x" * 16 + "b", "a\0", "", "商" * 6, "x" * 16, "商" * 7, "x" * 99]],
)
def test_frequent_word_lookup_distinguishes_words_with_shared_prefix(common):
    frequent_words = FrequentWords(
        pa.array(common, pa.string()), np.ones(len(common), int)
    )
    for text in [
        "",
        " ".join(
            [
                "a",
                "a\0",
                "a\0\0",
                *(letter * n for letter in "x商" for n in (5, 6, 7, 16, 17, 99)),
            ]
        ),
    ]:
        words = Words.of(pa.array([text]))
        expected = [
            common.index(word) if word in common else -1
            for word in words.distinct.to_pylist()
        ]
        assert frequent_words.places_of(words).tolist() == expected


def test_frequent_words_are_not_rescanned_per_batch(monkeypatch):
    frequent_words = FrequentWords(
        pa.array([f"w{i}" for i in range(1_000)]), np.arange(1_000)
    )
    frequent_words.places_of(Words.of(pa.array(["w1"])))
    input_sizes = []

    def spy_on(func):
        return lambda *args: input_sizes.extend(
            len(arg) for arg in args if isinstance(arg, pa.Array)
        ) or func(*args)

    for name in ("index_in", "binary_slice"):
        monkeypatch.setattr(pc, name, spy_on(getattr(pc, name)))
    assert frequent_words.places_of(Words.of(pa.array(["w7 other w999"]))).tolist() == [
        7,
        -1,
        999,
        -1,
    ]
    assert max(input_sizes) == 4


def test_lm_scores_job_matches_reference_counts_and_beats_unigram_baseline(
    spark, small_data
):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_data, "documents")]
    scores = jobs.lm_scores(spark, small_data).toArrow()
    assert_same_rows(
        scores.select(COUNT_COLUMNS),
        list(
            reference_counts(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1)
        ),
    )

    held_out_scores = {
        row["doc_id"]: row["score"] for row in scores.to_pylist() if row["held_out"]
    }
    texts = pa.array([text for doc_id, text in rows if doc_id in held_out_scores])
    _, counts = np.unique(
        SubwordTokenizer(read_vocabulary()).encode(Words.of(texts))[0],
        return_counts=True,
    )
    best_unigram_score = counts @ np.log10(counts / counts.sum())
    assert 0.8 * best_unigram_score < sum(held_out_scores.values()) < 0


def test_scores_reflect_word_order_without_training_on_held_out_texts(spark):
    phrase = generate_text("phrase", 12)
    reversed_phrase = " ".join(reversed(phrase.split()))
    rows = [
        (-1, phrase),
        (-2, reversed_phrase),
        *((doc_id, f"{generate_text(doc_id, 5)} {phrase}") for doc_id in range(300)),
    ]
    scorer = LmScoring(task_tokens=100_000, training_share=1)
    baseline_scores, scores_with_extra_doc = (
        dict(
            scorer.score(docs_df, col("doc_id") < 0).select("doc_id", "score").collect()
        )
        for docs_df in (
            documents(spark, rows),
            documents(spark, [(-3, f"{reversed_phrase} " * 500), *rows]).repartition(5),
        )
    )
    assert baseline_scores[-1] > baseline_scores[-2] + 3
    assert [
        scores_with_extra_doc[doc_id] for doc_id in baseline_scores
    ] == pytest.approx(list(baseline_scores.values()), rel=1e-4)


def test_handles_edge_case_rows_with_word_count_join_and_multiple_training_tasks(
    odd_docs,
):
    scorer = LmScoring(task_tokens=2_000, training_share=1, frequent_bytes=1_000)
    scores = scorer.score(odd_docs, col("doc_id").isin(5, 61)).toArrow()
    assert_same_rows(
        scores.select(COUNT_COLUMNS),
        list(reference_counts(EDGE_CASE_ROWS, lambda doc_id: doc_id in (5, 61))),
    )
    score_by_id = {row["doc_id"]: row["score"] for row in scores.to_pylist()}
    assert score_by_id[1] == pytest.approx(score_by_id[2]) == score_by_id[
        3
    ] and score_by_id[20] == pytest.approx(score_by_id[59], rel=1e-5)
    assert (
        -math.inf < score_by_id[5] < -len(LONG_TEXT.split())
        and max(score_by_id.values()) < 0
    )


def test_uses_all_training_rows_and_distributes_duplicates_across_tasks(
    spark, monkeypatch
):
    training_dfs = []
    original_train = lm_scoring._train
    monkeypatch.setattr(
        lm_scoring,
        "_train",
        lambda df, *args: training_dfs.append(df) or original_train(df, *args),
    )
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(100)] + [
        (7, generate_text(7, 20))
    ] * 100
    LmScoring(task_tokens=2_000).score(
        documents(spark, [*rows, (-1, generate_text(-1, 20))]), col("doc_id") < 0
    )
    training_rows = training_dfs[-1].collect()
    assert Counter(row.text for row in training_rows) == Counter(
        text for _, text in rows
    )
    assert (
        len({row.task for row in training_rows if row.text == generate_text(7, 20)}) > 1
    )


def test_handles_empty_training_set(spark, no_docs):
    assert LmScoring().score(no_docs).isEmpty()
    (row,) = LmScoring().score(documents(spark, [(1, "the")]), lit(True)).collect()
    assert row[:6] == (1, True, 2, 0, 0, 0.0)
    assert row.score == pytest.approx(-2 * math.log10(len(read_vocabulary()) + 1))


def test_saved_model_scores_new_corpus_as_held_out(spark, odd_docs, no_docs, tmp_path):
    training_rows = [(-i, generate_text(i, 80, "south")) for i in range(1, 99)]
    scorer = LmScoring(task_tokens=30_000)
    scorer.fit(documents(spark, training_rows)).save(spark, f"{tmp_path}/model.npz")
    model = LanguageModel.load(spark, f"{tmp_path}/model.npz")
    actual = model.score(odd_docs).collect()
    is_held_out = expr("doc_id IS NULL OR doc_id > 0")
    expected = (
        scorer.score(documents(spark, [*training_rows, *EDGE_CASE_ROWS]), is_held_out)
        .filter("held_out")
        .collect()
    )
    assert sorted(row.score for row in actual) == pytest.approx(
        sorted(row.score for row in expected), rel=1e-4
    )
    perplexity = {row.doc_id: row.perplexity for row in actual}
    assert (
        10 * perplexity[7] < min(perplexity[5], perplexity[8])
        and model.score(no_docs).isEmpty()
    )
