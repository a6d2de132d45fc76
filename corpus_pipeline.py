"""Build a training mix from raw documents: language filtering, exact and near deduplication, decontamination, mixing.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages except the
last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.decontamination import Decontamination
from quotemill.llm.jobs import EXACT_COPIES, MIXTURE, NEAR_COPIES
from quotemill.llm.language_id import LanguageIdentifier
from quotemill.session import stage
from quotemill.sources.inputs import Inputs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels, and drop documents with no letters or no recognised language."""
    return LanguageIdentifier.fit(docs).drop_unrecognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return EXACT_COPIES.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one document per cluster of SimHash fingerprints."""
    return NEAR_COPIES.drop_near_copies(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table in ``sf_dir``."""
    return Decontamination(
        Inputs(spark, sf_dir).as_stored("benchmark")
    ).drop_contaminated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, returning one row per document and epoch."""
    return MIXTURE.mix(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = Inputs(spark, sf_dir).as_stored("documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
