"""Test helpers for building input tables and comparing results."""

import datetime as dt
import itertools
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quotemill.schemas import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
SCHEMAS = {
    table: pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, ddl.split(","))
    )
    for table, ddl in INPUT_SCHEMAS.items()
}
_QUOTE_STRUCT = pa.struct(list(SCHEMAS["tickers_prices"])[2:])
SCHEMAS["wide_quotes"] = pa.schema(
    {
        "frame_id": pa.int64(),
        "date": pa.date32(),
        "abc": _QUOTE_STRUCT,
        "x.de": _QUOTE_STRUCT,
    }
)


def day(offset):
    """Return the date ``offset`` days after Monday 2024-01-01."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=offset)


def make_timestamp(days, hours=0.0):
    """Return the timestamp at the given offset from 2025-09-15 00:00 UTC."""
    return dt.datetime(2025, 9, 15, tzinfo=dt.UTC) + dt.timedelta(
        days=days, hours=hours
    )


def make_bars(closes, ticker="AAA"):
    """Build daily OHLCV bars with open, high and low equal to the close."""
    return [
        (day(i), ticker, close, close, close, close, 100)
        for i, close in enumerate(closes)
    ]


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. A table is empty unless its rows are given as tuples."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def column(df, name, order_by=("ticker", "date")):
    return [row[name] for row in df.orderBy(*order_by).collect()]


def tree_depth(tree, node=0):
    """Return the number of splits on the longest path from ``node`` to a leaf."""
    children = (tree.left[node], tree.left[node] + 1) if tree.width[node] else ()
    return max((1 + tree_depth(tree, child) for child in children), default=0)


def _to_arrow_table(result):
    """Convert ``result`` to an Arrow table with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(result):
    rows = (
        result
        if isinstance(result, list)
        else zip(*(c.to_pylist() for c in result.columns))
    )

    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance.

    ``expected`` is a list of tuples, or a table whose column names and types must also match.
    """
    actual = _to_arrow_table(actual)
    if not isinstance(expected, list):
        expected = _to_arrow_table(expected)
        schemas = [
            [(field.name, field.type.id) for field in table.schema]
            for table in (actual, expected)
        ]
        assert schemas[0] == schemas[1], f"{actual.schema}\nis not\n{expected.schema}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"\n{left} is not\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def fail_on_call(monkeypatch, target, method_name, *call_numbers, afterwards=False):
    """Patch a method to raise ``OSError`` on the given 1-based ``call_numbers``.

    Failing calls skip the original method, or run it before raising if ``afterwards`` is true.
    """
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) not in call_numbers:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise OSError("a made-up crash")

    monkeypatch.setattr(target, method_name, inject_failure)
