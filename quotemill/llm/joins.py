"""Helpers for joining per-row results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from quotemill.functions.columns import as_column


def row_key(id_column: Column | str, content_column: Column | str) -> Column:
    """Build a compact join key from the ID and a content hash, to distinguish rows with null or duplicate IDs."""
    return struct(
        as_column(id_column).alias("id"),
        xxhash64(as_column(content_column)).alias("content"),
    )


def with_row_key(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid column name collisions, and add its join ``key``."""
    return df.select(
        struct("*").alias("row"), row_key(id_column, content_column).alias("key")
    )
