"""Save and load a bounded-size model as a single file on any file system that Spark can access.

The file contains plain arrays and no pickles, so loading it does not execute code.
"""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from quotemill.sources.files import HadoopFiles


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the arrays to a compressed ``.npz`` file. Fail if the file already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    HadoopFiles(spark).write(path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays from a file, keyed by name."""
    with np.load(
        io.BytesIO(HadoopFiles(spark).read(path)), allow_pickle=False
    ) as arrays:
        return dict(arrays)
