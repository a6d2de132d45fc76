"""All credentials here are randomly generated test values."""

import random
import runpy
import string

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from quotemill.llm.secret_features import SpellingModel, find_candidates
from quotemill.llm.secret_scan import SecretScanner, extract_secret_candidates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    whole,
    with_clashing_columns,
)
from tests.support import assert_same_rows

PLACEHOLDER_WORDS = (
    "your",
    "example",
    "value",
    "here",
    "change",
    "please",
    "insert",
    "default",
    "service",
    "account",
)


def random_string(rng, length, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=length))


def generate_labelled_rows(doc_ids):
    """Yield documents with a secret for even IDs and a false positive for odd IDs.

    False positives differ from secrets only in spelling, surrounding words or file path.
    """
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        hex_token = random_string(rng, 40, "0123456789abcdef")
        line, path = [
            (f'token = "{random_string(rng, rng.randint(12, 40))}"', "src/app.py"),
            (f'token = "{"_".join(rng.sample(PLACEHOLDER_WORDS, 3))}"', "src/app.py"),
            (f"Bearer {hex_token}", "notes.txt"),
            (f"commit {hex_token}", "notes.txt"),
            (f"password={random_string(rng, 16)}", "deploy/prod.env"),
            (f"password={random_string(rng, 16)}", "tests/fixtures/login.env"),
        ][doc_id % 6]
        yield doc_id, f"{generate_text(doc_id, 8)} {line} {generate_text(-doc_id, 8)}", None, path


def findings(spark, doc_ids):
    return extract_secret_candidates(
        documents(spark, generate_labelled_rows(doc_ids))
    ).withColumn("is_secret", col("doc_id") % 2 == 0)


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(findings(spark, range(600)), max_examples=400, trees=20)


def test_scan_filters_false_positives_in_unseen_documents(spark, scanner):
    detections = scanner.scan(
        documents(spark, generate_labelled_rows(range(1000, 1300)))
    ).collect()
    assert sorted(row.doc_id for row in detections) == list(range(1000, 1300, 2))


def test_scan_works_after_other_jobs_observe_metrics(spark, scanner):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        len(scanner.scan(documents(spark, generate_labelled_rows([0]))).collect()) == 1
    )


def test_fit_is_independent_of_partitioning(spark, scanner):
    refitted = SecretScanner.fit(
        findings(spark, reversed(range(600))).repartition(5), max_examples=400, trees=20
    )
    assert_same_rows(
        *(
            model.judge(findings(spark, range(700, 730)))
            for model in (scanner, refitted)
        )
    )


def test_each_secret_kind_is_found_once_with_correct_span():
    rng = random.Random(0)
    secrets = {
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END",
            f"{random_string(rng, 64)}\n{random_string(rng, 30)}==",
        ),
        "aws_access_key": (
            "key = {}",
            "AKIA" + random_string(rng, 16, string.ascii_uppercase),
        ),
        "github_token": ("({})", "ghp_" + random_string(rng, 36)),
        "slack_token": ("{}", "xoxb-" + random_string(rng, 24)),
        "json_web_token": (
            "Bearer {}",
            "eyJ" + ".".join(random_string(rng, 20) for _ in range(3)),
        ),
        "url_password": ("postgres://admin:{}@db.example", random_string(rng, 9)),
        "assignment": ('"DB_Password": "{}",', random_string(rng, 8) + "!"),
        "opaque": ("use {} now", random_string(rng, 32)),
    }
    text = " größe 😀 counterrevolutionaries\n".join(
        template.format(value) for template, value in secrets.values()
    )
    (matches,) = find_candidates(pa.array([text]))
    assert [(match.kind, text[match.start : match.end]) for match in matches] == [
        (k, v) for k, (_, v) in secrets.items()
    ]


def test_dictionary_coverage_and_degenerate_values():
    spelling = SpellingModel.of(["pass", "Password", "here", "a"])
    assert spelling.coverage("PASSWORD_a_here") == 12 / 15
    assert (
        len({len(spelling.features(value)) for value in ("", "x", "İİ", "x" * 10_000)})
        == 1
    )


def test_scan_handles_edge_case_rows(spark, scanner):
    secret = random_string(random.Random(1), 30)
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, f'{LONG_TEXT} token = "{secret}"', None, None)] * 2,
    ]
    detections_df = scanner.scan(with_clashing_columns(documents(spark, rows))).drop(
        "probability"
    )
    start = len(LONG_TEXT) + len(' token = "')
    assert_same_rows(
        detections_df, [(None, start, start + 30, "assignment", f"{secret[:4]}...")] * 2
    )


def test_empty_tables_and_single_class_labels(spark, scanner, no_docs):
    assert scanner.scan(no_docs).isEmpty()
    docs_df = documents(spark, generate_labelled_rows(range(6)))
    assert (
        SecretScanner.fit(findings(spark, []), PLACEHOLDER_WORDS).scan(docs_df).count()
        == 6
    )
    assert (
        SecretScanner.fit(findings(spark, [1, 3, 5]), PLACEHOLDER_WORDS, trees=2)
        .scan(docs_df)
        .isEmpty()
    )


def test_redact_masks_only_secrets(scattered, scanner, no_docs):
    template = 'größe 😀 token = "{}" and token = "your_example_value" and password={}'
    secrets = [random_string(random.Random(seed), 16) for seed in range(2)]

    def make_rows(*values):
        return [
            *EDGE_CASE_ROWS,
            *[(None, template.format(*values), None, "deploy/prod.env")] * 2,
        ]

    redacted_df = scanner.redact(
        with_clashing_columns(documents(scattered, make_rows(*secrets)))
    )
    assert_same_rows(redacted_df, whole(make_rows("[assignment]", "[assignment]")))
    assert scanner.redact(no_docs).isEmpty()


def test_save_load_round_trip_preserves_predictions(spark, scanner, tmp_path):
    for i, original in enumerate([scanner, SecretScanner(SpellingModel.of([]), [])]):
        original.save(spark, f"{tmp_path}/{i}")
        loaded = SecretScanner.load(spark, f"{tmp_path}/{i}")
        assert_same_rows(
            *(
                model.judge(findings(spark, range(700, 712)))
                for model in (original, loaded)
            )
        )


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    findings(spark, range(300)).write.parquet(
        f"{tmp_path}/labels/secret_findings.parquet"
    )
    documents(spark, generate_labelled_rows(range(1000, 1012))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "secrets",
            str(tmp_path),
            f"{tmp_path}/labels",
            "--result",
            f"{tmp_path}/out",
        ],
    )
    runpy.run_module("quotemill.llm")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id"),
        [(n,) for n in range(1000, 1012, 2)],
    )
