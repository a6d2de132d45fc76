import re
import textwrap

import pytest

from quotemill.llm import jobs, license_templates
from quotemill.llm.license_scan import LicenseScan
from quotemill.llm.license_templates import (
    BSD_3_TEXT,
    COPYLEFT,
    MIT_TEXT,
    RESTRICTED,
    TEMPLATES,
    Template,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    whole,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table

LICENSE_PHRASES = {
    "MIT": "mit license",
    "Apache-2.0": "apache license version 2",
    "GPL-3.0": "gnu general public license version 3",
    "CC-BY-NC-4.0": "cc by nc 4",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
}


def scan(text):
    return [
        (finding.license_id, finding.confirmed)
        for finding in LicenseScan().scan_text(text)
    ]


def test_each_template_is_best_match_for_its_own_text():
    for seed, template in enumerate(TEMPLATES):
        comment_block = textwrap.indent(
            textwrap.fill(template.text, 40, break_on_hyphens=False), " * "
        ).upper()
        for text in (template.text, comment_block):
            assert scan(
                f"{generate_text(seed, 60)}\n{text}\n{generate_text(-seed, 60)}"
            ) == [(template.license_id, True)]


def test_changed_terms_are_reported_but_not_confirmed():
    (finding,) = LicenseScan().scan_text(
        MIT_TEXT.replace("and/or sell", "but not sell")
    )
    assert (finding.license_id, finding.confirmed) == ("MIT", False)
    assert (finding.missing_words, finding.added_words) == (
        ["and", "or"],
        ["but", "not"],
    )
    assert scan(license_templates.APACHE_NOTICE.replace("2.0", "1.1")) == [
        ("Apache-2.0", False)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This is not licensed under the terms of the MIT License.", [("MIT", False)]),
        (
            "It isn't under the MIT License but under Apache-2.0.",
            [("MIT", False), ("Apache-2.0", True)],
        ),
        ("NO LONGER\nAVAILABLE UNDER CC BY 4.0", [("CC-BY-4.0", False)]),
        ("You may not use it except under the MIT License.", [("MIT", True)]),
        ("It is not only released under the MIT License.", [("MIT", True)]),
        (
            "Like it or not\nAll rights reserved",
            [("LicenseRef-All-Rights-Reserved", True)],
        ),
    ],
)
def test_negated_statement_is_not_confirmed(text, expected):
    assert scan(text) == expected


def test_harmless_differences_are_confirmed_and_listed():
    (finding,) = LicenseScan().scan_text(
        BSD_3_TEXT.replace("the copyright holder", "Example Works")
    )
    assert (finding.license_id, finding.confirmed, finding.added_words) == (
        "BSD-3-Clause",
        True,
        ["example", "works"],
    )
    assert finding.saved_bytes > 300


def test_reports_span_for_each_statement():
    text = (
        "© Müller. All rights reserved. Code: MIT Licence or GNU GPLv2; text: CC BY-NC-SA 4.0. "
        * 40
    )
    spans = [
        (finding.license_id, text[finding.start : finding.end])
        for finding in LicenseScan().scan_text(text)
    ]
    assert spans == 40 * [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("MIT", "MIT Licence"),
        ("GPL-2.0", "GNU GPLv2"),
        ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "license",
        "You need a license to drive, and permission to park.",
        "Submit license forms by mail.",
        "A gnu.",
    ],
)
def test_keywords_alone_produce_no_findings(text):
    assert scan(text) == []


def test_supports_custom_templates():
    template = Template(
        "LicenseRef-House", RESTRICTED, "Licensed for use inside the lighthouse only"
    )
    assert (
        LicenseScan((template,))
        .scan_text(f"{generate_text(1, 30)} {template.text}")[0]
        .license_id
        == template.license_id
    )
    with pytest.raises(ValueError, match="cue"):
        LicenseScan((Template("LicenseRef-Mute", RESTRICTED, "Hands off"),))


def test_license_statements_job_finds_all_statements(spark, medium_data):
    expected = [
        (row["doc_id"], license_id, True)
        for row in read_table(medium_data, "documents")
        for license_id, phrase in LICENSE_PHRASES.items()
        for _ in re.finditer(phrase.replace(" ", r"\W+"), row["text"], re.IGNORECASE)
    ]
    assert_same_rows(
        jobs.license_statements(spark, medium_data).select(
            "doc_id", "license_id", "confirmed"
        ),
        expected,
    )
    assert {row[1] for row in expected} == set(LICENSE_PHRASES)


def test_handles_edge_case_rows_and_empty_table(scattered, no_docs):
    permissive_row = (90, "MIT License", None, None)
    copyleft_row = (None, f"{LONG_TEXT} GNU AGPL-3.0", None, None)
    docs_df = with_clashing_columns(
        documents(
            scattered, [*EDGE_CASE_ROWS, permissive_row, copyleft_row, copyleft_row]
        )
    )
    findings_df = (
        LicenseScan().findings(docs_df).select("doc_id", "license_id", "start")
    )
    assert_same_rows(
        findings_df, [(90, "MIT", 0), *[(None, "AGPL-3.0", len(LONG_TEXT) + 1)] * 2]
    )
    assert_same_rows(
        LicenseScan().drop_licensed(docs_df, [COPYLEFT, RESTRICTED]),
        whole([*EDGE_CASE_ROWS, permissive_row]),
    )
    assert LicenseScan().findings(no_docs).isEmpty()
