"""Score texts with a causal self-attention model trained on the corpus itself.

The model's vocabulary, Huffman tree and initial distribution come from exact subword counts over all training
texts. Its weights are also trained on all of them: the texts are hash-partitioned across network replicas, whose
number scales with the corpus, and the replicas' weights are averaged. A short warm-up provides the shared
initialization that weight averaging requires.

A null text is scored as an empty one, which has only the end-of-text token. Every row is scored and counted
independently, including duplicates and rows with a null ID. Without training texts, all subwords are equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence, when

from quotemill.functions.columns import as_column
from quotemill.llm.attention import HuffmanTree, Network, build_windows
from quotemill.llm.model_files import load_arrays, save_arrays
from quotemill.llm.subwords import Lexicon, SubwordTokenizer, Words, read_vocabulary
from quotemill.llm.texts import map_texts, uniform_hash, sanitize_text
from quotemill.llm.word_counts import PARTIAL_SCORE_FIELDS, SMOOTHING, WordCounts

FIRST_RATE, LATER_RATE = 0.03, 0.015
# Maximum number of warm-up epochs for a corpus smaller than one task's token budget.
MAX_EPOCHS = 8
# On a large corpus, each partition trains this many replicas sequentially and pre-aggregates them before the shuffle.
COPIES_PER_PARTITION = 8
# Scoring batch size in bytes. Larger batches use more memory and are no faster.
SCORED_BYTES = 4 << 20


@dataclass(frozen=True)
class SubwordModel:
    """A probability distribution over sequences of subword IDs.

    Each of the most frequent IDs has a dedicated network symbol. The others share a single symbol and split its
    probability in proportion to their smoothed counts. ``log_shares`` holds the logarithms of those proportions.
    """

    symbols: np.ndarray
    log_shares: np.ndarray
    network: Network

    @classmethod
    def untrained(cls, counts: np.ndarray, own_symbols: int) -> SubwordModel:
        top_ids = np.argsort(-counts, kind="stable")[
            : np.clip(np.count_nonzero(counts), 1, own_symbols)
        ]
        symbols = np.full(len(counts), len(top_ids), np.int16)
        symbols[top_ids] = range(len(top_ids))
        totals = np.bincount(symbols, counts + SMOOTHING)
        return cls(
            symbols,
            np.log((counts + SMOOTHING) / totals[symbols]),
            Network.untrained(totals),
        )

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given the concatenated subword IDs of all texts."""
        windows, window_offsets = build_windows(self.symbols.take(ids), lengths)
        window_log_probs = self.network.log_probabilities(windows).sum(
            axis=1, dtype=np.float64
        )
        log_share_sums = np.add.reduceat(
            self.log_shares.take(ids), np.cumsum(lengths) - lengths
        )
        return (
            np.add.reduceat(window_log_probs, window_offsets) + log_share_sums
        ) / math.log(10)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and its tokenizer, for scoring corpora other than the training corpus."""

    tokenizer: SubwordTokenizer
    model: SubwordModel

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's ID, ``n_subwords`` (with end-of-text), log10 probability ``score`` and ``perplexity``."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_texts(texts: pa.Array) -> pa.Array:
            ids, lengths = model_bc.value.tokenizer.encode(Words.of(texts))
            scores = model_bc.value.model.log10_probabilities(ids, lengths)
            return pa.record_batch(
                {"n_subwords": lengths, "score": scores}
            ).to_struct_array()

        scores = map_texts(
            sanitize_text(text_column),
            score_texts,
            "struct<n_subwords: bigint, score: double>",
        )
        scored_df = docs.select(
            as_column(id_column).alias("id"), scores.alias("scores")
        )
        perplexity = expr("pow(10, -scores.score / scores.n_subwords) AS perplexity")
        return scored_df.select(col("id").alias(id_column), "scores.*", perplexity)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file, including its vocabulary so that subword IDs stay stable."""
        subwords = self.tokenizer.subwords
        model = self.model
        save_arrays(
            spark,
            path,
            subwords=np.frombuffer(b"".join(subwords), np.uint8),
            subword_ends=np.cumsum(list(map(len, subwords))),
            symbols=model.symbols,
            log_shares=model.log_shares,
            weights=model.network.weights,
            **asdict(model.network.tree),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        subwords = [
            subword.tobytes()
            for subword in np.split(arrays["subwords"], arrays["subword_ends"][:-1])
        ]
        network = Network(
            HuffmanTree(arrays["paths"], arrays["depths"], arrays["log_odds"]),
            arrays["weights"],
        )
        return cls(
            SubwordTokenizer(subwords),
            SubwordModel(arrays["symbols"], arrays["log_shares"], network),
        )


@dataclass(frozen=True)
class LmScoring:
    """Configuration for language model training and scoring.

    ``vocabulary_file`` is a ``.tiktoken`` rank file. Each task trains on about ``task_tokens`` subwords. After the
    warm-up, training runs one epoch over the training texts, at about four times the cost of scoring them. Lower
    ``training_share`` if a rough model is enough. ``frequent_bytes`` limits the size of the broadcast word counts.
    """

    vocabulary_file: str | None = None
    own_symbols: int = 2047
    task_tokens: int = 1_000_000
    training_share: float = 1.0
    frequent_bytes: int = 8 << 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not (
            0 < self.own_symbols < 1 << 15
            and self.task_tokens > 0
            and 0 <= self.training_share <= 1
        ):
            raise ValueError(
                "own_symbols must be from 1 to 32767, task_tokens positive and training_share from 0 to 1"
            )

    def score(self, docs: DataFrame, held_out: Column | None = None) -> DataFrame:
        """Train on the rows where ``held_out`` is not true, then score every row.

        ``score`` is the model's log10 probability of the text, and ``base_score`` is a baseline from a smoothed
        word unigram model. ``n_tokens`` counts the text's words plus the end-of-text token, ``n_known`` counts those
        seen in training, and ``train_tokens`` is the total token count of the training texts.
        """
        input_df = self._rows(docs, held_out)
        language_model, word_counts, vocab_bc = self._learn(input_df)
        model_bc = docs.sparkSession.sparkContext.broadcast(language_model.model)

        def score_texts(texts: pa.Array) -> pa.Array:
            (lexicon, frequent_words), model = vocab_bc.value, model_bc.value
            words = Words.of(texts)
            word_indices = frequent_words.places_of(words)
            scores = {
                "score": model.log10_probabilities(*lexicon.encode(words, word_indices))
            }
            return pa.record_batch(
                scores | frequent_words.partial_scores(words, word_indices)
            ).to_struct_array()

        scores = map_texts(
            col("text"),
            score_texts,
            f"struct<score: double, {PARTIAL_SCORE_FIELDS}>",
            SCORED_BYTES,
        )
        partial_df = input_df.select(
            "id", "is_training", scores.alias("scores")
        ).select("id", "is_training", "scores.*")
        return word_counts.complete(partial_df).select(
            col("id").alias(self.id_column),
            (~col("is_training")).alias("held_out"),
            "n_tokens",
            "n_known",
            lit(word_counts.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train on all rows, for example of a trusted reference corpus used to score other corpora."""
        language_model, _, _ = self._learn(self._rows(docs))
        return language_model

    def _rows(self, docs: DataFrame, held_out: Column | None = None) -> DataFrame:
        return docs.select(
            as_column(self.id_column).alias("id"),
            sanitize_text(self.text_column).alias("text"),
            (lit(True) if held_out is None else ~held_out.eqNullSafe(True)).alias(
                "is_training"
            ),
        )

    def _learn(self, df: DataFrame) -> tuple[LanguageModel, WordCounts, Broadcast]:
        """Return the trained model, word counts and a broadcast ``(Lexicon, FrequentWords)`` for the frequent words."""
        train_df = df.filter("is_training")
        word_counts = WordCounts.of(df.drop("id"), self.frequent_bytes)
        tokenizer = SubwordTokenizer(read_vocabulary(self.vocabulary_file))
        lexicon = Lexicon.of(tokenizer, word_counts.frequent.words)
        vocab_bc = df.sparkSession.sparkContext.broadcast(
            (lexicon, word_counts.frequent)
        )
        subword_counts = _count_subwords(word_counts.table, tokenizer)
        model = SubwordModel.untrained(subword_counts, self.own_symbols)
        num_tokens = max(int(subword_counts.sum()), 1)
        epochs = min(max(self.task_tokens // num_tokens, 1), MAX_EPOCHS)
        warmup_df = _sample_and_repartition(
            train_df, share=self.task_tokens / num_tokens, tasks=1, seed=1
        )
        model = _train(warmup_df, model, vocab_bc, epochs, FIRST_RATE)
        tasks = max(math.ceil(num_tokens * self.training_share / self.task_tokens), 1)
        model = _train(
            _sample_and_repartition(train_df, self.training_share, tasks, seed=2),
            model,
            vocab_bc,
            1,
            LATER_RATE,
        )
        return LanguageModel(tokenizer, model), word_counts, vocab_bc


def _count_subwords(words_df: DataFrame, tokenizer: SubwordTokenizer) -> np.ndarray:
    """Compute the frequency of each subword ID in the training texts from their word counts."""
    tokenizer_bc = words_df.sparkSession.sparkContext.broadcast(tokenizer)
    vocab_size = tokenizer.end + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, lengths = tokenizer_bc.value.encode_words(batch["word"])
            np.add.at(totals, ids, np.repeat(batch["learned"].to_numpy(), lengths))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    counts_df = (
        words_df.filter("learned > 0")
        .select("word", "learned")
        .mapInArrow(count_partition, "id bigint, total bigint")
    )
    totals = counts_df.groupBy("id").agg(F.sum("total").alias("total")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["total"].to_numpy(), vocab_size)


def _sample_and_repartition(
    df: DataFrame, share: float, tasks: int, seed: int
) -> DataFrame:
    """Hash-sample rows (all if ``share`` is 1) and assign them to tasks. Duplicates are salted to avoid skew."""
    row_hash = uniform_hash(lit(seed), "id", "text")
    distinct_df = (
        df.filter(row_hash < share if share < 1 else lit(True))
        .groupBy(row_hash.alias("draw"), "text")
        .count()
    )
    exploded_df = distinct_df.withColumn("repeat", explode(sequence(lit(1), "count")))
    salted_hash = when(col("repeat") == 1, col("draw")).otherwise(
        uniform_hash("draw", "repeat")
    )
    sampled_df = exploded_df.select(salted_hash.alias("draw"), "text").filter(
        col("draw") < share
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        tasks, num_cores * math.ceil(tasks / (num_cores * COPIES_PER_PARTITION))
    )
    task_id = floor(col("draw") / share * tasks).cast("int")
    return sampled_df.withColumn("task", task_id).repartitionById(
        num_partitions, "task"
    )


def _train(
    dealt: DataFrame, model: SubwordModel, common: Broadcast, epochs: int, rate: float
) -> SubwordModel:
    """Train one network replica per task and average the replicas, weighted by their window counts."""
    model_bc = dealt.sparkSession.sparkContext.broadcast(model)

    def train_replica(shard: pa.Table) -> pa.Table:
        (lexicon, frequent_words), model = common.value, model_bc.value
        words = Words.of(shard.sort_by("draw")["text"].combine_chunks())
        ids, lengths = lexicon.encode(words, frequent_words.places_of(words))
        windows, _ = build_windows(model.symbols.take(ids), lengths)
        weights = model.network.trained(
            windows, epochs, rate, seed=shard["task"][0].as_py()
        ).weights
        indices = np.arange(len(weights))
        return pa.table(
            {
                "place": indices,
                "weight": weights,
                "windows": np.full_like(indices, len(windows)),
            }
        )

    replicas_df = dealt.groupBy("task").applyInArrow(
        train_replica, "place bigint, weight float, windows bigint"
    )
    weights = (
        _average_weights(replicas_df).toArrow().sort_by("place")["weight"].to_numpy()
    )
    return (
        replace(model, network=replace(model.network, weights=weights))
        if len(weights)
        else model
    )


def _average_weights(replicas_df: DataFrame) -> DataFrame:
    """Average ``weight`` per parameter index (``place``) to nine decimals, weighting each replica by its ``windows``.

    Fixed-point integer sums (scaled by 1e9) are independent of row order and much cheaper than decimal sums.
    The low six digits are summed separately so that neither sum overflows on a large corpus.
    """
    scaled_weight = expr("bigint(double(weight) * 1e9 + signum(weight) / 2)")
    scaled_df = replicas_df.withColumn("billionths", scaled_weight)
    sums_df = scaled_df.groupBy("place").agg(
        expr("sum((billionths div 1000000) * windows) AS high"),
        expr("sum((billionths % 1000000) * windows) AS low"),
        expr("sum(windows) AS windows"),
    )
    weighted_sum = expr("high * 1e-3BD + low * 1e-9BD").cast("decimal(38, 9)")
    return sums_df.select(
        "place", (weighted_sum / col("windows")).cast("float").alias("weight")
    )
