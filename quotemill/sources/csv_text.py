"""Parsers for cached CSV files, stored as one row of text per file.

The files differ in their columns and column order, but Spark's CSV reader applies a single schema to all files
in a read. Instead, each file's header is parsed once and used to map column names to field positions.
The parsers preserve the file's metadata columns and add the raw ``line``, its position ``line_no``, the typed
fields and a rejection ``reason``, which is null for valid records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from quotemill.functions.dates import parse_iso_date
from quotemill.functions.numbers import parse_number, parse_integer
from quotemill.functions.text import empty_as_null
from quotemill.operators.ranking import first_per_group
from quotemill.schemas import BAR_COLUMNS, COMPANY_COLUMNS, PRICE_COLUMNS
from quotemill.session import stage

# Cache file names.
COMPANY_FILE = "snp500.csv"
GENERAL_PRICE_FILE = "tickers_prices.csv"
DATED_PRICE_FILE = "tickers_{start}-{end}.csv"
PRICE_FILE_PREFIX, CSV_SUFFIX = "tickers_", ".csv"

PRICE_FIELDS = (*BAR_COLUMNS, "adj_close")

LINE_END_PATTERN = r"\r?\n|\r\z"
# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+[^,\r\n]*+"
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read CSV files into the ``cache_files`` schema from a directory with one subdirectory per watchlist."""
    files = spark.read.text(
        directory,
        wholetext=True,
        pathGlobFilter=f"*{CSV_SUFFIX}",
        recursiveFileLookup=True,
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "try_cast(split_part(_metadata.file_path, '/', -2) AS BIGINT) AS watchlist_id",
        "_metadata.file_name AS file_name",
        "value AS content",
    )


def filter_price_files(files: DataFrame) -> DataFrame:
    """Return the files whose names identify them as price files."""
    return files.filter(
        col("file_name").startswith(PRICE_FILE_PREFIX)
        & col("file_name").endswith(CSV_SUFFIX)
    )


def select_preferred_price_files(
    files: DataFrame, start: dt.date, end: dt.date | None
) -> DataFrame:
    """Select one non-empty price file per ``watchlist_id``, preferring the exact date range over the general file."""
    file_name = col("file_name")
    dated_names = [DATED_PRICE_FILE.format(start=start, end=end)] if end else []
    candidates = files.filter(file_name.isin(*dated_names, GENERAL_PRICE_FILE))
    dated_first = [file_name == GENERAL_PRICE_FILE]
    return first_per_group(
        candidates.filter("content <> ''"), ["watchlist_id"], dated_first, 1, "_pick"
    ).drop("_pick")


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, f"^{QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_quoted_fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1),
        _unquote,
    )


def _parse_named_fields(
    files: DataFrame,
    lines: Column,
    split_fields: Callable[[Column], Column],
    field_names: Sequence[str],
) -> DataFrame:
    """Parse each non-empty data line into a row with one string column per field name.

    ``complete`` is true when the line has the same number of fields as the header.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    # Exploding a one-element array stops the optimizer from inlining the split into later filters and repeating it.
    files_with_lines = files.select(
        *metadata_columns, explode(array(lines)).alias("lines")
    )
    files_with_header = files_with_lines.withColumn(
        "header", split_fields(get("lines", 0))
    )
    files_with_positions = files_with_header.selectExpr(
        *metadata_columns,
        "lines",
        "size(header) AS width",
        *(
            f"int(array_position(header, '{name}')) - 1 AS at_{name}"
            for name in field_names
        ),
    )
    records = (
        files_with_positions.selectExpr(
            "*",
            "posexplode(slice(lines, 2, greatest(size(lines), 0))) AS (line_no, line)",
        )
        .filter("line <> ''")
        .withColumn("fields", explode(array(split_fields(col("line")))))
    )
    field_exprs = [f"get(fields, at_{name}) AS {name}" for name in field_names]
    return records.selectExpr(
        *metadata_columns,
        "line_no",
        "line",
        *field_exprs,
        "size(fields) = width AS complete",
    )


def _with_rejection_reason(
    records: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'no valid {name}'" for name in required_columns
    )
    reason = expr(f"CASE WHEN NOT complete THEN 'wrong field count' {null_checks} END")
    return records.withColumn("reason", reason).drop("complete")


def parse_price_files(files: DataFrame) -> DataFrame:
    """Parse unquoted price files into `PRICE_FIELDS`. Malformed numbers become null without rejecting the record."""
    records = _parse_named_fields(
        files,
        split("content", LINE_END_PATTERN),
        lambda line: split(line, ","),
        PRICE_FIELDS,
    )
    typed_columns = {
        "date": parse_iso_date("date"),
        "ticker": empty_as_null("ticker"),
        "volume": parse_integer("volume"),
        **{name: parse_number(name) for name in (*PRICE_COLUMNS, "adj_close")},
    }
    return _with_rejection_reason(
        records.withColumns(typed_columns), ["ticker", "date"]
    )


def parse_company_files(files: DataFrame) -> DataFrame:
    """Parse company files, whose quoted fields may contain commas, doubled quotes and newlines."""
    lines = regexp_extract_all("content", lit(RECORD_PATTERN), 0)
    records = _parse_named_fields(files, lines, _split_quoted_fields, COMPANY_COLUMNS)
    typed_columns = {name: empty_as_null(name) for name in COMPANY_COLUMNS}
    typed_columns["founded_year"] = parse_integer("founded_year", "int")
    return _with_rejection_reason(
        records.withColumns(typed_columns), ["ticker", "founded_year"]
    )


def stage_records(records: DataFrame) -> DataFrame:
    """Stage records so valid and rejected rows share one parse. Only rejected rows keep the raw line."""
    return stage(records.withColumn("line", expr("if(reason IS NULL, NULL, line)")))


def filter_valid_records(records: DataFrame, numbered: bool = False) -> DataFrame:
    """Return the valid records, including ``line_no`` if ``numbered`` is true."""
    valid_records = records.filter("reason IS NULL").drop("line", "reason")
    return valid_records if numbered else valid_records.drop("line_no")


def rejected(records: DataFrame) -> DataFrame:
    """Return the rejected lines with their ``file_id`` and rejection ``reason``."""
    return records.filter("reason IS NOT NULL").select("file_id", "line", "reason")
