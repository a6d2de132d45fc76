from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from quotemill.sources.table import KeyViolationError, Table, stage_batch

SCHEMA = "name STRING, value INT"


@pytest.fixture
def rows(spark):
    return lambda *pairs, **values: spark.createDataFrame(
        [*pairs, *values.items()], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, f"{tmp_path}/my table", SCHEMA, ["name"], compact_after=3)
    table.create_if_missing(rows(a=1, b=2))
    return table


def content(df):
    pairs = df.collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_upsert_replaces_entire_rows_and_is_idempotent(table, rows):
    for _ in range(2):
        assert table.upsert(rows(b=None, c=3).select("value", "name")) == 2
        assert content(table.read()) == {"a": 1, "b": None, "c": 3}


def test_differing_returns_only_new_and_changed_rows(table, rows):
    table.upsert(rows(("it's ${x}\\", None), c=3))
    batch_df = rows(("it's ${x}\\", None), a=1, b=None, c=4, d=5)
    assert content(table.differing(batch_df)) == {"b": None, "c": 4, "d": 5}


def test_create_if_missing_skips_existing_table_and_replace_overwrites_it(table, rows):
    table.create_if_missing(rows(z=9))
    initial_df = table.read()
    table.replace(rows(z=9))
    assert content(initial_df) == {"a": 1, "b": 2}
    assert content(table.read()) == {"z": 9}


@pytest.mark.parametrize(
    "batch", [[("c", 1), ("c", 1)], [(None, 1)]], ids=["repeated", "null"]
)
def test_rejects_duplicate_or_null_keys(table, rows, batch):
    for write in (table.upsert, table.replace, partial(stage_batch, key=table.key)):
        with pytest.raises(KeyViolationError):
            write(rows(*batch))
    assert content(table.read()) == {"a": 1, "b": 2}


def test_failed_write_preserves_existing_rows(table, rows):
    with pytest.raises(Exception, match="disk is full"):
        table.replace(
            rows(c=3).withColumn("value", raise_error("disk is full").cast("int"))
        )
    table.upsert(rows(d=4))
    assert content(table.read()) == {"a": 1, "b": 2, "d": 4}


def test_compacts_changes_into_snapshot_at_threshold(table, rows):
    for value in (10, 20, 30):
        assert table.superseded_folders() == []
        table.upsert(rows(b=value))
        assert table.superseded_folders() == []
        table.compact_if_due()
        assert content(table.read()) == {"a": 1, "b": value}
    assert len(table.superseded_folders()) == 4
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_recency_columns_override_write_order_after_compaction(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, ["name"], recency=["value"])
    table.upsert(rows(a=5, b=None))
    table.upsert(rows(a=7))
    assert table.compact() == 2
    table.upsert(rows(a=6, b=1))
    assert content(table.read()) == {"a": 7, "b": 1}
