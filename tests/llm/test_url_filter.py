import random
import re

import pytest

from quotemill.llm import jobs, jobs_sql
from quotemill.llm.url_filter import RULE_SCHEMA, UrlFilter
from tests.llm.corpus import pages, run_sql, whole, with_clashing_columns
from tests.support import assert_same_rows

LONG_PATH = "/" + "x" * 300
EDGE_CASE_URLS = [
    None,
    "",
    "net/x",
    "://",
    "http://net",
    "http://a.network/x",
    "HTTP://A.B.NET/X/y?z=/x#top",
    "http://Ä.net?next=http://a.org/x",
    "http://net.:80/x",
    f"http://a.net{LONG_PATH}/y",
    f"http://a.net{LONG_PATH}/z" + "z" * 100_000,
]


def reference_rule_match(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_sql(jobs_sql.URL_VERDICTS_SQL, medium_data, "pages")
    assert_same_rows(jobs.url_verdicts(spark, medium_data), expected)
    assert len(expected["rule"].unique()) == len(jobs.URL_RULES) + 1


def test_nested_rules_across_ranges_match_brute_force_reference(scattered):
    rng = random.Random(5)

    def random_host_and_path():
        labels = [
            *rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(0, 2)),
            rng.choice(["net", "org", "network"]),
        ]
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, 3))
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    rules += [
        ("net", f"{LONG_PATH}/y", "block"),
        ("b.org", "/x", "allow"),
        ("b.org", "/x", "block"),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(f"https://{''.join(random_host_and_path())}" for _ in range(200)),
        *["http://b.org/x"] * 150,
    ]
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(urls)),
        *[(None, "http://b.org/x", None)] * 2,
    ]
    pages_df = with_clashing_columns(pages(scattered, rows))
    url_filter = UrlFilter(
        scattered.createDataFrame(rules, RULE_SCHEMA), bare_hosts=False
    )

    expected = [
        (page_id, *reference_rule_match(url, rules)) for page_id, url, _ in rows
    ]
    assert_same_rows(url_filter.judge(pages_df), expected)
    allowed_rows = [
        row for row, verdict_row in zip(rows, expected) if verdict_row[-1] == "allow"
    ]
    assert_same_rows(url_filter.drop_blocked(pages_df), whole(allowed_rows))


def test_userinfo_port_and_trailing_dot_do_not_bypass_rules(spark):
    rules_df = spark.createDataFrame(
        [(".Bad.Example", None, "block"), (None, "/ads/", "block")], RULE_SCHEMA
    )
    urls = [
        "http://good.example@bad.example.:8080",
        "http://bad.example@good.example/",
        "http://good.example/ads/1",
    ]
    verdicts_df = UrlFilter(rules_df).judge(pages(spark, enumerate(urls)))
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"),
        [(0, "block"), (1, "allow"), (2, "block")],
    )


def test_empty_rules_empty_pages_and_invalid_verdicts(spark):
    block_all = UrlFilter(spark.createDataFrame([], RULE_SCHEMA), default="block")
    assert_same_rows(
        block_all.judge(pages(spark, [(1, "http://a.net/")])),
        [(1, "a.net", "/", None, "block")],
    )
    assert block_all.judge(pages(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        UrlFilter(spark.createDataFrame([("net", "/", None)], RULE_SCHEMA)).judge(
            pages(spark, [])
        )
