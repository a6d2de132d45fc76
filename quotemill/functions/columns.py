"""Putting names and numbers into expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """``name`` as a SQL identifier, so that dots, hyphens and carets are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(number: float) -> str:
    """``number`` as a SQL literal of type double. Written plainly it would be a decimal."""
    return f"{float(number)!r}D"


def as_column(column: Column | str) -> Column:
    """``column`` itself, or the column of exactly that name."""
    return col(quoted(column)) if isinstance(column, str) else column
