"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a sample of its labelled text. A document is split into the longest
phrases that occur in that sample. Encoding a phrase costs log2(sample size) bits, which corrects for unequal sample
sizes, and the language with the lowest total cost is predicted. Ties go to the first language in code-point order.

Case, ASCII digits and ASCII punctuation are ignored. The full text is parsed in segments that each start a new
phrase, so that texts of different lengths can be batched together. Each row is classified from its own text only.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from xxhash import xxh64_intdigest

from quotemill.functions.columns import as_column
from quotemill.llm.model_files import load_arrays, save_arrays
from quotemill.llm.suffix_automaton import PADDING, CrossParser
from quotemill.llm.texts import (
    map_texts,
    iter_text_chunks,
    iter_batch_slices,
    prepare_workers,
    sanitize_text,
)
from quotemill.operators.ranking import first_per_group
from quotemill.session import stage

UNDETERMINED = "und"
PASSAGE_BYTES = 128
SEGMENT_BYTES = 512

_LETTER = regex.compile(r"\p{L}")
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def normalize_letters(text: str) -> bytes:
    """Return the text's lowercase words as UTF-8, separated and surrounded by single spaces."""
    parts = (
        b" ".join(chunk.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())
        for chunk in iter_text_chunks(text)
    )
    return b" ".join([b"", *filter(None, parts), b""])


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a parser and a per-phrase bit cost for each trained language."""

    languages: tuple[str, ...]
    parsers: tuple[CrossParser, ...]
    phrase_bits: np.ndarray

    @classmethod
    def from_samples(cls, samples: Mapping[str, bytes]) -> LanguageIdentifier:
        """Build a model from one sample per language, in the format returned by ``normalize_letters``."""
        languages = tuple(sorted(samples))
        parsers = tuple(CrossParser.of(samples[language]) for language in languages)
        return cls(
            languages,
            parsers,
            np.log2([len(samples[language]) + 256 for language in languages]),
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        bytes_per_language: int = 48 << 10,
        bytes_in_all: int = 1 << 20,
    ) -> LanguageIdentifier:
        """Train on the rows that have a language label and contain at least one letter.

        Each language's sample consists of the distinct passages with the lowest hashes across all of its texts, so it
        is independent of duplicates and row order. It is capped at ``bytes_per_language`` and at an equal share of
        ``bytes_in_all``. This bounds the model size, which is about 200 bytes per sampled byte of Latin script.
        """
        prepare_workers(docs.sparkSession)
        limit = bytes_per_language // PASSAGE_BYTES
        passages_df = stage(
            docs.select(
                as_column(language_column).cast("string").alias("lang"),
                sanitize_text(text_column).alias("text"),
            )
            .filter("lang IS NOT NULL")
            .mapInArrow(
                partial(_sample_passages, limit),
                "lang string, draw bigint, passage binary",
            )
            .distinct()
            .transform(first_per_group, ["lang"], ["draw", "passage"], limit, "place")
        )
        num_languages = passages_df.filter("place = 1").count()
        passage_quota = bytes_in_all // PASSAGE_BYTES // max(num_languages, 1)
        if not min(limit, passage_quota):
            raise ValueError(
                f"The sample is too small to give {num_languages} languages {PASSAGE_BYTES} bytes each"
            )
        samples: dict[str, bytes] = defaultdict(bytes)
        for language, _, passage, _ in sorted(
            passages_df.filter(col("place") <= passage_quota).collect()
        ):
            samples[language] += passage
        return cls.from_samples(samples)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so that later runs can classify unlabelled text."""
        columns = [parser.columns for parser in self.parsers]
        idle = [parser.idle for parser in self.parsers]
        tables = {
            f"table_{index}": parser.table for index, parser in enumerate(self.parsers)
        }
        save_arrays(
            spark,
            path,
            languages=self.languages,
            bits=self.phrase_bits,
            columns=columns,
            idle=idle,
            **tables,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        parsers = (
            CrossParser(arrays["columns"][index], arrays[f"table_{index}"], idle)
            for index, idle in enumerate(arrays["idle"].tolist())
        )
        return cls(tuple(arrays["languages"].tolist()), tuple(parsers), arrays["bits"])

    def predict(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's ID, ``lang_pred``, ``score`` and ``phrase_bytes``.

        ``score`` is the probability of the predicted language among the trained languages. ``phrase_bytes`` is the
        mean phrase length in that language, which is near 1 for text unlike any trained language. Text that is null
        or has no letters gets ``und`` and zeros, as does all text if the model has no languages.
        """
        predictions_df = docs.select(
            as_column(id_column).alias("id"),
            self._judge(docs, text_column).alias("found"),
        )
        return predictions_df.select(col("id").alias(id_column), "found.*")

    def drop_unrecognised(
        self,
        docs: DataFrame,
        languages: tuple[str, ...] | None = None,
        min_phrase_bytes: float = 2.0,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the full rows classified as one of ``languages`` (by default, any trained language).

        Texts are dropped if they have no letters or their mean phrase length is below ``min_phrase_bytes``, as with
        an unknown script. If the model has no languages and ``languages`` is None, there is nothing to filter
        against, so every text with letters is retained.
        """
        if not self.languages and languages is None:
            return docs.filter(sanitize_text(text_column).rlike(_LETTER.pattern))
        is_allowed = col("found.lang_pred").isin(
            *(self.languages if languages is None else languages)
        )
        predictions_df = docs.select(
            struct("*").alias("row"), self._judge(docs, text_column).alias("found")
        )
        return predictions_df.filter(
            is_allowed & (col("found.phrase_bytes") >= min_phrase_bytes)
        ).select("row.*")

    def identify(self, texts: list[str]) -> list[tuple[str, float, float]]:
        """Return the predicted language, score and mean phrase length of each text."""
        results = [(UNDETERMINED, 0.0, 0.0)] * len(texts)
        normalized = {
            row: normalize_letters(text)
            for row, text in enumerate(texts)
            if _LETTER.search(text)
        }
        if not normalized or not self.languages:
            return results
        phrase_counts = self._count_phrases(list(normalized.values()))
        bits = phrase_counts * self.phrase_bits
        scores = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        for (row, letters), counts, best, score in zip(
            normalized.items(), phrase_counts, bits.argmin(axis=1), scores
        ):
            results[row] = (self.languages[best], score, len(letters) / counts[best])
        return results

    def _count_phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        padded = [text + PADDING * (-len(text) % SEGMENT_BYTES) for text in texts]
        segment_offsets = np.cumsum([0, *map(len, padded[:-1])]) // SEGMENT_BYTES
        segments = (
            np.frombuffer(b"".join(padded), np.uint8)
            .reshape(-1, SEGMENT_BYTES)
            .T.copy()
        )
        counts = np.column_stack(
            [parser.count_phrases(segments) for parser in self.parsers]
        )
        return np.add.reduceat(counts, segment_offsets)

    def _judge(self, docs: DataFrame, text_column: str) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            sanitize_text(text_column),
            lambda texts: broadcast_model.value.identify(texts.to_pylist()),
            "struct<lang_pred: string, score: double, phrase_bytes: double>",
        )


def _sample_passages(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``limit`` distinct passages with the lowest hashes for each language in this partition."""
    samples: dict[str, dict[int, bytes]] = defaultdict(dict)
    for batch in (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    ):
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            letters = normalize_letters(text) if _LETTER.search(text) else b""
            for start in range(0, len(letters), PASSAGE_BYTES):
                passage = letters[start : start + PASSAGE_BYTES]
                samples[language][xxh64_intdigest(passage) >> 1] = passage
        for language, passages in samples.items():
            samples[language] = {
                digest: passages[digest] for digest in heapq.nsmallest(limit, passages)
            }
    for language, passages in samples.items():
        columns = {
            "lang": [language] * len(passages),
            "draw": list(passages),
            "passage": list(passages.values()),
        }
        yield pa.record_batch(
            columns,
            pa.schema(
                {"lang": pa.string(), "draw": pa.int64(), "passage": pa.binary()}
            ),
        )
