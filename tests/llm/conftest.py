"""Spark session and DataFrame fixtures for the corpus operator tests."""

import pytest

from quotemill.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that simulates large tables: no broadcasts, and groups span tasks and Arrow batches."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def odd_docs(scattered):
    return with_clashing_columns(documents(scattered, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
