"""Helpers for passing whole texts to Python workers in size-bounded batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quotemill.functions.columns import as_column
from quotemill.session import ship_package

PORTION_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_SPACE = {str: re.compile(r"\s"), bytes: re.compile(rb"\s")}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the session's Arrow batch size unless it is already configured.

    By default, Spark lets a batch of documents grow to 64 MB, and the JVM and Python each hold several copies of it.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so that Python can decode the column."""
    return coalesce(make_valid_utf8(as_column(column)), lit(""))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = PORTION_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``batch_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // batch_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def iter_text_chunks[Text: (str, bytes)](
    text: Text, chunk_size: int = PORTION_BYTES
) -> Iterator[Text]:
    """Split a long text into chunks at whitespace, to avoid holding all of its words in memory at once."""
    start = 0
    while space := _SPACE[type(text)].search(text, start + chunk_size):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    result_ddl: str,
    batch_bytes: int = PORTION_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to a text column without nulls.

    ``func`` must return one value of the SQL type ``result_ddl`` per text.
    """
    prepare_workers(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[rows]), arrow_type)
                for rows in iter_batch_slices(texts, batch_bytes)
            ]
        )

    # Mark the UDF nondeterministic, or the optimiser duplicates the call in every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text)
