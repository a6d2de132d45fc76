"""Parse the first HTML table of each stored web page.

Cells are extracted with Spark's regex functions. Spark cannot decode HTML entities, so that step uses a Python
UDF, which receives only each page's distinct cells that contain an ampersand. Nested tables and rowspan/colspan
get no special handling.
"""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    transform,
    trim,
    when,
)

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TAG_NAME_END_PATTERN = r"(?=[\s/>])"
# Matches all markup. Only table, tr, td and th tags are captured by the `open` and `close` groups.
MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<(?<raw>script|style){TAG_NAME_END_PATTERN}{ATTRIBUTES_PATTERN}>.*?(?:</\k<raw>\s*+>|\z)",
        rf"(?<open></?(?:table|tr|td|th)){TAG_NAME_END_PATTERN}{ATTRIBUTES_PATTERN}(?<close>>)",
        rf"</?[a-z]{ATTRIBUTES_PATTERN}(?:>|\z)",
        r"<[!?][^>]*+(?:>|\z)",
    ]
)
FIRST_TABLE_PATTERN = r"(?i)<table>((?:[^<]++|<(?!/table>))*+)"
ROW_PATTERN = r"(?i)(?:<tr>|(?=<t[dh]>))((?:[^<]++|<(?!/?tr>))*+)"
CELL_PATTERN = r"(?i)<t[dh]>((?:[^<]++|<(?!/?(?:t[dh]|table)>))*+)"
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"


def _decode_html_entities(texts: Column) -> Column:
    """Decode the HTML entities in an array of strings."""

    @arrow_udf("array<string>")
    def decode(batch: pa.Array) -> pa.Array:
        decoded = [
            list(map(html.unescape, escaped or [])) for escaped in batch.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.string()))

    return decode(texts)


def _clean_cell_text(cell: Column) -> Column:
    """Resolve HTML entities through the ``decoded`` map and collapse whitespace. Empty cells become null."""
    text = when(cell.contains("&"), col("decoded")[cell]).otherwise(cell)
    return regexp_substr(trim(regexp_replace(text, WHITESPACE_PATTERN, " ")), lit(".+"))


def parse_first_tables(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the ``header`` and data ``rows`` of the page's first table.

    A page without a table has a null header and no rows.
    """
    table = regexp_extract(
        regexp_replace("html", MARKUP_PATTERN, "${open}${close}"),
        FIRST_TABLE_PATTERN,
        1,
    )
    rows = regexp_extract_all(table, lit(ROW_PATTERN), 1)
    cells = transform(rows, lambda row: regexp_extract_all(row, lit(CELL_PATTERN), 1))
    passthrough_cols = [name for name in pages.columns if name != "html"]
    # Exploding a one-element array blocks predicate pushdown, which would parse each page a second time.
    raw_df = pages.select(*passthrough_cols, explode(array(cells)).alias("raw"))
    escaped = array_distinct(F.filter(flatten("raw"), lambda cell: cell.contains("&")))
    cleaned_cells = coalesce(
        transform("raw", lambda row: transform(row, _clean_cell_text)), array()
    )
    decoded_df = raw_df.withColumn(
        "decoded",
        explode(array(map_from_arrays(escaped, _decode_html_entities(escaped)))),
    )
    parsed_df = decoded_df.select(
        *passthrough_cols, explode(array(cleaned_cells)).alias("cells")
    )
    return parsed_df.selectExpr(
        *passthrough_cols,
        "get(cells, 0) AS header",
        "slice(cells, 2, size(cells)) AS rows",
    )


def explode_labelled_cells(tables: DataFrame) -> DataFrame:
    """Explode `parse_first_tables` output to one row per data row and header position. Missing cells are null."""
    rows = tables.selectExpr(
        "page_id", "header AS headers", "posexplode(rows) AS (row_index, cells)"
    )
    cells = rows.selectExpr(
        "page_id", "row_index", "cells", "posexplode(headers) AS (col_index, header)"
    )
    return cells.selectExpr(
        "page_id",
        "row_index + 1 AS row_no",
        "col_index + 1 AS col_no",
        "header",
        "get(cells, col_index) AS cell",
    )
