"""Scan texts for credentials, using a random forest to filter out false positives.

High-recall regex patterns generate candidates. The forest, trained on labelled findings, classifies each by
its length, character transitions and dictionary coverage, the words in its document's path and the surrounding
words.

A null text has no candidates, and a null path has no words. Every row is scanned independently, so duplicate rows
produce duplicate findings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    struct,
    transform,
    when,
)

from quotemill.functions.columns import as_column
from quotemill.llm.joins import row_key
from quotemill.llm.model_files import load_arrays, save_arrays
from quotemill.llm.secret_features import CANDIDATE_TYPE, SpellingModel, find_candidates
from quotemill.llm.subwords import read_vocabulary
from quotemill.llm.texts import map_texts, uniform_hash, sanitize_text
from quotemill.operators.joins import broadcast_if_small
from quotemill.session import new_temp_path, stage

FINDING_COLUMNS = ("value", "before", "after", "path", "is_secret")
# Number of most frequent path and context words used as features.
CONTEXT_WORDS = 64
TRAINING_TASKS = 4


def extract_secret_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Return all candidate secrets in plaintext. Add an ``is_secret`` label to use them as training data."""
    candidates = map_texts(
        sanitize_text(text_column), find_candidates, f"array<{CANDIDATE_TYPE}>"
    )
    df = docs.select(
        as_column(id_column).alias("id"),
        as_column(path_column).alias("path"),
        candidates.alias("found"),
    )
    return df.select(col("id").alias(id_column), "path", inline("found"))


@dataclass(frozen=True)
class SecretScanner:
    """A fitted secret scanner. Without a ``forest``, every candidate is classified as a secret."""

    spelling: SpellingModel
    context_words: list[str]
    forest: RandomForestClassificationModel | None = None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str] | None = None,
        max_examples: int = 20_000,
        trees: int = 50,
        max_depth: int = 10,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on findings with the columns ``FINDING_COLUMNS``.

        At most ``max_examples`` distinct findings are sampled by hash, and unlabelled ones are skipped.
        ``dictionary`` defaults to the words in the tokenizer's vocabulary.
        """
        if dictionary is None:
            dictionary = (
                word[1:].decode()
                for word in read_vocabulary()
                if word[:1] == b" " and word.isascii()
            )
        labelled_df = (
            findings.filter("is_secret IS NOT NULL").select(*FINDING_COLUMNS).distinct()
        )
        row_hash = uniform_hash(lit(seed), *FINDING_COLUMNS)
        sampled_df = (
            labelled_df.filter(row_hash * labelled_df.count() < max_examples)
            .orderBy(row_hash)
            .limit(max_examples)
        )
        examples_df = stage(sampled_df.withColumn("draw", row_hash))
        word_counts_df = (
            examples_df.select(explode(_context_tokens()).alias("word"))
            .groupBy("word")
            .count()
        )
        top_words = [
            row.word
            for row in word_counts_df.orderBy(desc("count"), "word").take(CONTEXT_WORDS)
        ]
        scanner = cls(SpellingModel.of(dictionary), top_words)
        if examples_df.isEmpty():
            return scanner
        features_df = stage(
            examples_df.select(
                "draw",
                scanner._features(examples_df),
                expr("double(is_secret) AS label"),
            )
        )
        # Bootstrap sampling depends on row position, so make the partitioning and row order deterministic.
        train_df = features_df.repartitionById(
            TRAINING_TASKS, F.hash("draw")
        ).sortWithinPartitions("draw")
        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        # A newly fitted forest references its session, which is not always serializable. Save and reload to drop it.
        model_path = new_temp_path(findings.sparkSession, "forest")
        forest.fit(train_df).save(model_path)
        return replace(scanner, forest=RandomForestClassificationModel.load(model_path))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the scanner to a new folder. The output contains none of the candidate values used in training."""
        if self.forest is not None:
            self.forest.save(f"{folder}/forest")
        word_lists = {
            "dictionary": sorted(self.spelling.words),
            "context": self.context_words,
        }
        save_arrays(
            spark,
            f"{folder}/words.npz",
            has_forest=self.forest is not None,
            **word_lists,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SecretScanner:
        """Load a scanner written by ``save``."""
        arrays = load_arrays(spark, f"{folder}/words.npz")
        forest = (
            RandomForestClassificationModel.load(f"{folder}/forest")
            if arrays["has_forest"]
            else None
        )
        return cls(
            SpellingModel.of(arrays["dictionary"].tolist()),
            arrays["context"].tolist(),
            forest,
        )

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` that each candidate or finding is a real secret."""
        if self.forest is None:
            return candidates.withColumn("probability", lit(1.0))
        scored_df = self.forest.transform(
            candidates.select(struct("*").alias("row"), self._features(candidates))
        )
        probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
        return scored_df.select(
            col("row").withField("probability", probability).alias("row")
        ).select("row.*")

    def scan(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        id_column: str = "doc_id",
        text_column: str = "text",
        path_column: str = "source",
    ) -> DataFrame:
        """Return one row per secret, with its span, ``kind``, ``probability`` and a masked ``preview``."""
        scored_df = self.judge(
            extract_secret_candidates(docs, id_column, text_column, path_column)
        )
        preview = expr("left(value, least(4, length(value) div 5)) || '...' AS preview")
        secrets_df = scored_df.filter(col("probability") >= threshold)
        return secrets_df.select(
            as_column(id_column), "start", "end", "kind", preview, "probability"
        )

    def redact(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        id_column: str = "doc_id",
        text_column: str = "text",
        path_column: str = "source",
    ) -> DataFrame:
        """Return all rows and columns with each secret replaced by ``[kind]``. Texts without secrets are unchanged."""
        join_key = row_key(
            id_column, struct(as_column(path_column), as_column(text_column))
        )
        keyed_df = docs.select(struct("*").alias("row"), join_key.alias("key"))
        text = col("row")[text_column]
        path = col("row")[path_column]
        secrets_df = self.scan(
            keyed_df.select("key", text.alias("text"), path.alias("path")),
            threshold,
            "key",
            "text",
            "path",
        )
        spans_df = stage(
            secrets_df.groupBy("key").agg(
                expr("sort_array(collect_set(struct(start, end, kind))) AS spans")
            )
        )
        has_secrets = col("spans").isNotNull()
        redacted = arrow_udf(_redact_spans, "string")(
            when(has_secrets, sanitize_text(text)), "spans"
        )
        columns = {name: col("row")[name] for name in docs.columns} | {
            text_column: coalesce(redacted, text)
        }
        joined_df = keyed_df.join(broadcast_if_small(spans_df), "key", "left")
        return joined_df.select(*(value.alias(name) for name, value in columns.items()))

    def _features(self, candidates: DataFrame) -> Column:
        spelling_bc = candidates.sparkSession.sparkContext.broadcast(self.spelling)
        lexical_features = map_texts(
            sanitize_text("value"),
            lambda values: list(map(spelling_bc.value.features, values.to_pylist())),
            "array<double>",
        )
        context_vocab = lit(self.context_words).cast("array<string>")

        def encode_multi_hot(context: Column) -> Column:
            return transform(
                context_vocab, lambda word: array_contains(context, word).cast("double")
            )

        return array_to_vector(
            concat(
                lexical_features,
                transform(array(_context_tokens()), encode_multi_hot)[0],
            )
        ).alias("features")


def _redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Replace each text's sorted spans with ``[kind]`` placeholders. Return null for texts without spans."""

    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, prev_end = [], 0
        for span in text_spans:
            parts += [text[prev_end : span["start"]], f"[{span['kind']}]"]
            prev_end = span["end"]
        return "".join([*parts, text[prev_end:]])

    return pa.array(
        [
            text_spans and redact_text(text, text_spans)
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
        pa.string(),
    )


def _context_tokens() -> Column:
    """Return the path's words, the three before a candidate and the two after it, each prefixed with its column."""

    def tokenize(column: str) -> Column:
        words = regexp_extract_all(
            sanitize_text(column), lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), 0
        )
        return transform(words, lambda word: concat(lit(f"{column}:"), lower(word)))

    adjacent_tokens = concat(
        F.slice(reverse(tokenize("before")), 1, 3), F.slice(tokenize("after"), 1, 2)
    )
    return array_union(tokenize("path"), adjacent_tokens)
