"""Small synthetic corpora and related test helpers."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CLASHING_NAMES = (
    "id",
    "key",
    "row",
    "found",
    "content",
    "size",
    "score",
    "fingerprint",
    "rule",
    "_salt",
    "a.b",
)

SYLLABLES = {
    "north": ("th", "ing", "er", "an", "ou", "st", "ly", "wh", "ed"),
    "south": ("ción", "ra", "ez", "ñ", "os", "que", "do", "ll", "an"),
    "east": ("sch", "ung", "ei", "ß", "en", "keit", "ü", "pf", "er"),
}


def generate_text(seed, num_words, language="north"):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 180_000)
# Covers nulls in every column, blank and very long texts, a heavily duplicated text, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None, "north", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "south", None),
    (4, "12 + 34", "north", "empty"),
    (5, LONG_TEXT, "north", "books"),
    (6, "\tTwo\N{NO-BREAK SPACE}Wörds  ÄND\x0bmore\x1f😀 ", "east", "Web"),
    (7, generate_text(7, 40, "south"), "south", None),
    (7, generate_text(7, 40, "south"), "south", None),
    (8, generate_text(8, 30, "east"), "east", "wiki"),
    (8, generate_text(9, 30, "east"), "east", "wiki"),
    (None, generate_text(10, 30), "north", "web"),
    (None, generate_text("hot", 50), None, "web"),
    *((doc_id, generate_text("hot", 50), "north", "web") for doc_id in range(20, 60)),
    *(
        (doc_id, generate_text(doc_id, 60, language), language, "web")
        for doc_id, language in enumerate([*SYLLABLES] * 4, 60)
    ),
]


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. Omitted trailing fields are null."""
    return spark.createDataFrame(_to_arrow_table(rows, DOCUMENT_SCHEMA)).coalesce(3)


def pages(spark, rows):
    return spark.createDataFrame(_to_arrow_table(rows, PAGE_SCHEMA)).coalesce(3)


def with_clashing_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def whole(rows):
    """Extend each tuple in ``rows`` with the values that ``with_clashing_columns`` adds."""
    return [(*row, *CLASHING_NAMES) for row in rows]


def run_sql(query, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()


def smallest(identifiers):
    return min(
        (identifier for identifier in identifiers if identifier is not None),
        default=None,
    )
