"""Exact corpus word counts and the smoothed unigram scores derived from them.

The vocabulary grows with the corpus, so it stays in a DataFrame. Tasks look up only the most frequent words in
memory, up to a fixed byte budget. The remaining words are resolved with a join, which has no hot keys because
those words are rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from quotemill.llm.subwords import Words
from quotemill.llm.texts import iter_batch_slices, prepare_workers
from quotemill.session import stage

SMOOTHING = 0.5
# Words are counted once per batch of this size, so larger batches save work but need more memory.
BATCH_BYTES = 8 << 20
PARTIAL_SCORE_FIELDS = (
    "n_tokens: bigint, n_known: bigint, log_counts: double, rare_words: array<string>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FrequentWords:
    """An in-memory lookup of frequent words and their counts in the training texts."""

    words: pa.Array
    counts: np.ndarray

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """The distinct hashes, the first index of each, and the indices of collisions. Computed once per worker."""
        hashes = pd.Index(_hash_word_prefixes(self.words))
        is_duplicate = hashes.duplicated()
        return (
            hashes[~is_duplicate],
            np.flatnonzero(~is_duplicate),
            np.flatnonzero(is_duplicate),
        )

    def places_of(self, words: Words) -> np.ndarray:
        """Return each distinct word's index in the frequent words, or -1 if it is absent."""
        hashes, first_indices, collision_indices = self._index
        indices = hashes.get_indexer(_hash_word_prefixes(words.distinct))
        hits = np.flatnonzero(indices >= 0)
        indices[hits] = candidates = first_indices.take(indices[hits])
        is_mismatch = pc.not_equal(
            words.distinct.take(hits), self.words.take(candidates)
        )
        if len(mismatches := hits[is_mismatch.to_numpy(zero_copy_only=False)]):
            collision_matches = pc.index_in(
                words.distinct.take(mismatches), self.words.take(collision_indices)
            )
            indices[mismatches] = (
                pa.array(collision_indices)
                .take(collision_matches)
                .fill_null(-1)
                .to_numpy()
            )
        return indices

    def partial_scores(
        self, words: Words, indices: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's partial sums over frequent words, and the ``rare_words`` that remain to be scored."""
        counts = np.zeros(len(indices), np.int64)
        is_rare = indices < 0
        counts[~is_rare] = self.counts.take(indices[~is_rare])
        rare_positions = np.flatnonzero(is_rare.take(words.codes))
        rare_words = words.distinct.take(words.codes[rare_positions])
        return {
            "n_tokens": np.diff(words.offsets).astype(np.int64),
            "n_known": words.sum_per_text(np.sign(counts)),
            "log_counts": words.sum_per_text(
                np.where(is_rare, 0, np.log10(counts + SMOOTHING))
            ),
            "rare_words": pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, words.offsets), rare_words
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """The training count (``learned``) of each ``word``, with the total token count and vocabulary size."""

    table: DataFrame
    frequent: FrequentWords
    tokens: int
    distinct: int

    @classmethod
    def of(cls, texts: DataFrame, max_frequent_bytes: int) -> WordCounts:
        """Count the words in ``text``. Training counts use ``is_training`` rows; frequency ranking uses all rows."""
        prepare_workers(texts.sparkSession)
        batch_counts = texts.mapInArrow(
            _count_words, "word string, learned bigint, seen bigint"
        )
        vocab = stage(
            batch_counts.groupBy("word").agg(
                F.sum("learned").alias("learned"), F.sum("seen").alias("seen")
            )
        )
        frequency_band = floor(8 * log2("seen"))
        band_stats = vocab.groupBy(frequency_band.alias("band")).agg(
            expr("sum(learned) AS tokens"),
            expr("count_if(learned > 0) AS words"),
            expr("sum(octet_length(word) + 12) AS size"),
        )
        band_stats = sorted(band_stats.collect(), reverse=True)
        cumulative_sizes = np.cumsum([row.size for row in band_stats])
        excluded_bands = [
            row.band
            for row, size in zip(band_stats, cumulative_sizes)
            if size > max_frequent_bytes
        ]
        top_words = vocab.where(
            frequency_band > max(excluded_bands, default=-1)
        ).toArrow()
        frequent = FrequentWords(
            top_words["word"].combine_chunks(), top_words["learned"].to_numpy()
        )
        return cls(
            vocab,
            frequent,
            sum(row.tokens for row in band_stats),
            sum(row.words for row in band_stats),
        )

    def complete(self, partial_scores: DataFrame) -> DataFrame:
        """Add the rare-word counts to ``partial_scores`` and convert ``log_counts`` to the log10 ``base_score``."""
        df = stage(partial_scores.withColumn("serial", monotonically_increasing_id()))
        rare_word_scores = (
            df.select("serial", explode("rare_words").alias("word"))
            .join(self.table.where("learned > 0").select("word", "learned"), "word")
            .groupBy("serial")
            .agg(
                count("*").alias("known"),
                F.sum(log10(col("learned") / SMOOTHING + 1)).alias("gain"),
            )
        )
        baseline_log_counts = (
            col("log_counts") + F.size("rare_words") * np.log10(SMOOTHING).item()
        )
        log_total = np.log10(self.tokens + SMOOTHING * (self.distinct + 1)).item()
        score_columns = {
            "n_known": col("n_known") + coalesce("known", lit(0)),
            "base_score": baseline_log_counts
            + coalesce("gain", lit(0.0))
            - col("n_tokens") * log_total,
        }
        scored = df.join(rare_word_scores, "serial", "left").withColumns(score_columns)
        return scored.drop("serial", "known", "gain", "log_counts", "rare_words")


def _hash_word_prefixes(words: pa.Array) -> np.ndarray:
    """Hash the first 16 bytes of each word. Collisions are possible."""
    prefixes = pc.binary_slice(pc.ascii_rpad(words, 16).cast(pa.binary()), 0, 16)
    halves = np.frombuffer(prefixes.buffers()[2], np.uint64, 2 * len(words))
    return (halves[1::2] * _HASH_MULTIPLIER + halves[::2]) * _HASH_MULTIPLIER


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], BATCH_BYTES)
    ):
        words = Words.of(batch["text"])
        is_training = np.repeat(
            batch["is_training"].to_numpy(zero_copy_only=False), np.diff(words.offsets)
        )
        train_counts = np.bincount(
            words.codes[is_training], minlength=len(words.distinct)
        )
        yield pa.record_batch(
            {
                "word": words.distinct,
                "learned": train_counts,
                "seen": np.bincount(words.codes),
            }
        )
