"""Jobs that run the corpus operators on a directory with the ``documents``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, crc32, format_string

from quotemill.llm import warc
from quotemill.llm.decontamination import Decontamination
from quotemill.llm.exact_dedup import ExactDedup
from quotemill.llm.language_id import LanguageIdentifier
from quotemill.llm.license_scan import LicenseScan
from quotemill.llm.lm_scoring import LmScoring
from quotemill.llm.mixing import Mixture
from quotemill.llm.secret_scan import SecretScanner
from quotemill.llm.simhash import SimHashDedup
from quotemill.llm.url_filter import RULE_SCHEMA, UrlFilter
from quotemill.session import new_temp_path
from quotemill.sources.inputs import Folders, Inputs

EXACT_COPIES = ExactDedup(keep="largest")
NEAR_COPIES = SimHashDedup(shingle_words=3, max_distance=2)
MIXTURE = Mixture(weights=(5, 2, 1), max_epochs=3)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _read_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    return Inputs(spark, data_dir).as_stored(name)


def _is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out, based on a hash of the ID. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def benchmark_leaks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Every passage of a document that repeats a benchmark item, as it is or with other numbers, names or units."""
    return Decontamination(_read_table(spark, data_dir, "benchmark")).leaks(
        _read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Allocate per-document word counts for a corpus-sized mixture, cycling through source weights 5, 2 and 1."""
    return MIXTURE.allocate(_read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each page's host as written, its path and longest match in ``URL_RULES``. Unmatched pages are allowed."""
    rules_df = spark.createDataFrame(list(URL_RULES), RULE_SCHEMA)
    return UrlFilter(rules_df, bare_hosts=False).judge(
        _read_table(spark, data_dir, "pages")
    )


def near_duplicates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linking at Hamming distance <= 2."""
    return NEAR_COPIES.groups(_read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group documents with identical text and mark the largest ID in each group as kept."""
    return EXACT_COPIES.groups(_read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = _read_table(spark, data_dir, "documents")
    predictions_df = LanguageIdentifier.fit(docs.filter(~_is_held_out(3))).predict(docs)
    return predictions_df.select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "lang_pred",
        "score",
        "phrase_bytes",
    )


def secrets(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Detect credentials in the documents with a forest classifier trained on the labelled ``secret_findings``."""
    return SecretScanner.fit(_read_table(spark, data_dir, "secret_findings")).scan(
        _read_table(spark, data_dir, "documents")
    )


def license_statements(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find licence statements in the documents, with their spans and differences from the standard wording."""
    return LicenseScan().findings(_read_table(spark, data_dir, "documents"))


def lm_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each document's log10 probability under a self-attention model and a unigram model.

    A fifth of the documents are held out of training for both models.
    """
    return LmScoring().score(_read_table(spark, data_dir, "documents"), _is_held_out(5))


def warc_round_trip(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read the records back, failing on any corruption.

    Duplicate payloads are written as revisit records.
    """
    archive_dir = out_dir or new_temp_path(spark, "warc")
    warc.WarcWriter().write(_read_table(spark, data_dir, "pages"), archive_dir)
    error_message = format_string(
        "%s at byte %d of %s", "gap_reason", "offset", "archive"
    )
    return (
        warc.scan_archives(spark, archive_dir)
        .filter(assert_true(col("gap_reason").isNull(), error_message).isNull())
        .select(
            col("page_id").cast("long"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            col("refers_to_page_id").cast("long").alias("refers_to"),
        )
    )
