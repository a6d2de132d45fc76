"""Filter URLs against allow and block rules using a sort-merge range join.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain whose path starts
with the rule's path. With the host labels reversed, a rule becomes a key prefix, which is an interval in the sort
order, and any two such intervals are either nested or disjoint. Rules and URLs are therefore sorted together, and
a single scan maintains a stack of the active rules. Only the partition boundaries are broadcast, so the rule table
can be as large as the URL table.

The longest matching rule takes precedence. Ties go to the longer host, then to block over allow. A null host or
path in a rule is treated as empty and matches everything. A URL that is null or has no ``://`` has an empty host
and path.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from quotemill.functions.columns import as_column
from quotemill.llm.joins import row_key, with_row_key
from quotemill.llm.texts import sanitize_text
from quotemill.operators.joins import broadcast_if_small
from quotemill.session import ship_package, stage

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
SPLITTER_BYTES = 200
SAMPLES_PER_RANGE = 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_ROOT_DOT = r"(?s)^.*@|\.?(:\d*)?\z"


@dataclass(frozen=True)
class UrlFilter:
    """Applies a table of ``rules`` to URLs, falling back to the ``default`` verdict when no rule matches.

    With ``bare_hosts``, the user info, port and trailing dot are stripped from the host so that they cannot be used
    to bypass a rule. A rule with an unknown verdict raises ``ValueError``.
    """

    rules: DataFrame
    default: str = "allow"
    bare_hosts: bool = True
    id_column: str = "page_id"
    url_column: str = "url"

    def __post_init__(self) -> None:
        if self.default not in VERDICTS:
            raise ValueError(f"The default verdict must be one of {VERDICTS}")

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return the id, ``host``, ``path``, applied ``rule`` and ``verdict`` for each row, including duplicates."""
        exploded = self._verdicts(pages).withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        return exploded.select(
            col("key.id").alias(self.id_column), "host", "path", "rule", "verdict"
        )

    def drop_blocked(self, pages: DataFrame) -> DataFrame:
        """Return the rows whose URLs are allowed, with all of their columns."""
        blocked_keys = stage(
            self._verdicts(pages).filter("verdict = 'block'").select("key")
        )
        keyed_pages = with_row_key(pages, self.id_column, self.url_column)
        return keyed_pages.join(
            broadcast_if_small(blocked_keys), "key", "left_anti"
        ).select("row.*")

    def _verdicts(self, pages: DataFrame) -> DataFrame:
        intervals = self._intervals()
        depths = sorted(
            row.depth for row in intervals.select("rule.depth").distinct().collect()
        )
        points = self._points(pages, depths or [0])
        sorted_df = _range_partition_and_sort(
            points.unionByName(intervals, allowMissingColumns=True)
        )
        return (
            sorted_df.mapInArrow(
                _match_longest_prefix, sorted_df.drop("sort_key").schema
            )
            .groupBy("page")
            .agg(F.max("rule").alias("best"), count_if("is_first").alias("copies"))
            .select(
                "page.*",
                "copies",
                col("best.name").alias("rule"),
                coalesce("best.verdict", lit(self.default)).alias("verdict"),
            )
        )

    def _intervals(self) -> DataFrame:
        """Validate and deduplicate the rules. The field order of the ``rule`` struct defines rule precedence."""
        if not self.rules.filter(
            ~coalesce("verdict", lit("")).isin(*VERDICTS)
        ).isEmpty():
            raise ValueError(f"Every rule's verdict must be one of {VERDICTS}")
        host = btrim(_ascii_lower(sanitize_text("host")), lit("."))
        grouped_rules = self.rules.groupBy(
            host.alias("host"), sanitize_text("path").alias("path")
        )
        name = concat("host", "path")
        labels = _reversed_labels(col("host"))
        rule = struct(
            length(name).alias("length"),
            size(labels).alias("depth"),
            name.alias("name"),
            "verdict",
        )
        strictest_rules = grouped_rules.agg(F.max("verdict").alias("verdict"))
        return stage(
            strictest_rules.select(_sort_key(labels, col("path")), rule.alias("rule"))
        )

    def _points(self, pages: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Explode each URL into one lookup key per rule host depth (label count), capped at the URL's own depth."""
        url = sanitize_text(self.url_column)
        host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))
        path = regexp_extract(url, _HOST_AND_PATH, 2)
        if self.bare_hosts:
            host = regexp_replace(host, _USER_PORT_OR_ROOT_DOT, "")
        key = row_key(as_column(self.id_column), self.url_column)
        parsed = pages.select(
            struct(key.alias("key"), host.alias("host"), path.alias("path")).alias(
                "page"
            )
        )
        url_depths = array_distinct(
            transform(lit(list(depths)), lambda depth: least(depth, size("labels")))
        )
        return (
            parsed.withColumn("labels", _reversed_labels(col("page.host")))
            .select("*", posexplode(url_depths).alias("place", "depth"))
            .select(
                _sort_key(F.slice("labels", 1, col("depth")), col("page.path")),
                "page",
                (col("place") == 0).alias("is_first"),
            )
        )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_labels(host: Column) -> Column:
    return when(host != "", reverse(split(host, r"\."))).otherwise(array())


def _sort_key(labels: Column, path: Column) -> Column:
    """Build the binary sort key. A slash terminates the host so that a rule for ``net`` does not match ``network``."""
    return (
        concat(array_join(labels, "."), lit("/"), path).cast("binary").alias("sort_key")
    )


def _range_partition_and_sort(df: DataFrame) -> DataFrame:
    """Range-partition URLs evenly, replicate each rule to every partition it overlaps, and sort within partitions.

    Keys are salted with a hash so that the rows of a very frequent URL can be split across partitions.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = substring("sort_key", 1, SPLITTER_BYTES)
    salted_key = concat(prefix, F.hex(xxhash64("page")).cast("binary"))
    fraction = min(1.0, num_partitions * SAMPLES_PER_RANGE / max(df.count(), 1))
    sample = sorted(
        bytes(row[0])
        for row in df.sample(fraction, seed=0).select(salted_key).collect()
    )
    boundaries = (
        [sample[len(sample) * i // num_partitions] for i in range(1, num_partitions)]
        if sample
        else []
    )

    @arrow_udf("array<int>")
    def get_partition_ids(lows: pa.Array, highs: pa.Array) -> pa.Array:
        key_ranges = zip(lows.to_pylist(), highs.to_pylist())
        spans = [
            range(bisect_right(boundaries, low), bisect_right(boundaries, high) + 1)
            for low, high in key_ranges
        ]
        return pa.array(map(list, spans), pa.list_(pa.int32()))

    ship_package(spark)
    is_rule = col("rule").isNotNull()
    low = when(is_rule, prefix).otherwise(salted_key)
    high = when(is_rule, concat(prefix, lit(b"\xff"))).otherwise(salted_key)
    return (
        df.withColumn("key_range", explode(get_partition_ids(low, high)))
        .repartitionById(num_partitions, "key_range")
        .sortWithinPartitions("sort_key", ~is_rule)
        .drop("key_range")
    )


def _match_longest_prefix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each URL in a sorted partition the rule with the longest matching key prefix."""
    rule_stack: list[tuple[bytes, dict | None]] = [(b"", None)]
    for batch in batches:
        matched_rules = []
        for key, rule in zip(batch["sort_key"].to_pylist(), batch["rule"].to_pylist()):
            while not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is None:
                matched_rules.append(rule_stack[-1][1])
            else:
                rule_stack.append((key, rule))
        urls = batch.select(["page", "is_first"]).filter(batch["rule"].is_null())
        yield urls.append_column("rule", pa.array(matched_rules, batch["rule"].type))
