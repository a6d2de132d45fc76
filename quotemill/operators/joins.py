"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

# Broadcast threshold for a lookup table, in bytes of JSON. The Spark setting overrides the default.
BROADCAST_BYTES_SETTING = "spark.quotemill.broadcastBytes"
BROADCAST_BYTES = 16 << 20
NUM_SALT_BUCKETS = 1024


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a staged table's measured size is within the broadcast threshold."""
    max_bytes = int(
        lookup.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    return (
        lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table if it is within the broadcast threshold."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the join keys with a hash of the ``salt_by`` column.

    Each ``lookup`` row is replicated only to the salt buckets its key occupies, which limits fan-out for rare keys.
    ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a staged ``lookup``, using a broadcast join if it is small enough and ``salted_join`` otherwise."""
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, salt_by, how)
