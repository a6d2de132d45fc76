import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quotemill.llm import jobs, templates
from quotemill.llm.decontamination import Decontamination
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, whole
from tests.support import assert_same_rows, read_table

# These benchmark questions are synthetic.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school every morning, while {1} rides {3} {4} on the bus. If {0} stays at home on "
    "{2} of the school mornings, how much farther than {0} does {1} travel with {5} bag?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", 3, 12, "miles", "her")
ARITHMETIC_TEMPLATE = (
    "A box holds {0} apples and {1} pears, and {0} apples are sold. What is left?"
)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "Which große river flows through Vienna?"),
    (3, "1 1 2 3 5 8 13 21 34 55 89 144 233 377"),
    (4, "Yes or no?"),
    (5, None),
    (6, ARITHMETIC_TEMPLATE.format("twenty-five", "thirty-five")),
]
CONTAMINATED_CASES = {
    "as written": BENCHMARK_ITEM,
    "in capitals and with other punctuation": BENCHMARK_ITEM.upper().replace(
        " ", " |\n"
    ),
    "in lower case": BENCHMARK_ITEM.lower(),
    "with other values": QUESTION_TEMPLATE.format(
        "Priyanka", "Olu", "seven", "1,250.5", "km", "his"
    ),
    "with longer names": QUESTION_TEMPLATE.format(
        "Mary Lou Jones", "Jo Smith", 4, 4, "meters", "their"
    ),
    "with digits for numbers of two words": ARITHMETIC_TEMPLATE.format(7, 9),
    "with numbers of more words": ARITHMETIC_TEMPLATE.format(
        "two hundred sixty-one", "twelve"
    ),
    "in part": " ".join(BENCHMARK_ITEM.split()[5:22]),
    "with a word put in": BENCHMARK_ITEM.replace("the bus", "the yellow bus"),
    "a short item": "WHICH GROSSE RIVER FLOWS THROUGH VIENNA",
    "an item of numbers": "1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377",
}
CLEAN_CASES = {
    "a few words of an item": " ".join(BENCHMARK_ITEM.split()[4:13]),
    "one name for two": QUESTION_TEMPLATE.format("Lee", "Lee", 5, 9, "km", "her"),
    "two names for one": QUESTION_TEMPLATE.format(
        "Lee", "Kim", 5, 9, "km", "her"
    ).replace("Lee", "Max", 1),
    "two numbers for one": QUESTION_TEMPLATE.format(
        "Lee", "Kim", 5, 9, "km", "her"
    ).replace("5", "6", 1),
    "two units for one": QUESTION_TEMPLATE.format(
        "Lee", "Kim", 5, 9, "km", "her"
    ).replace("km", "hours", 1),
    "two numbers that end alike for one": ARITHMETIC_TEMPLATE.format(
        "forty-two", 9
    ).replace("forty", "sixty", 1),
    "a list for one number": ARITHMETIC_TEMPLATE.format("one, two", "three, four"),
    "other numbers": "2 4 6 8 10 12 14 16 18 20 22 24 26 28",
    "an item that is too short to count": "Yes or no?",
}
FRAGMENTS = [
    "Ann",
    "Lee ",
    "two",
    "forty ",
    "km ",
    "walks ",
    "she ",
    "3.5",
    "商",
    "-",
    ",",
    " ",
    "\xa0",
    "\x1f",
    "\n",
]


def wrap_in_filler_text(passage):
    return f"{generate_text(1, 20, 'east')}. {passage} {generate_text(2, 20)}"


def benchmark(spark, rows):
    return Decontamination(spark.createDataFrame(rows, "item_id bigint, text string"))


@pytest.fixture(scope="module")
def found(spark):
    cases = (
        CONTAMINATED_CASES
        | CLEAN_CASES
        | {
            "twice": f"{CONTAMINATED_CASES['with other values']} {CONTAMINATED_CASES['with longer names']}"
        }
    )
    docs_df = spark.createDataFrame(
        [(name, wrap_in_filler_text(text)) for name, text in cases.items()],
        ["doc_id", "text"],
    )
    leaks = benchmark(spark, BENCHMARK).leaks(docs_df).collect()
    return {name: [leak for leak in leaks if leak.doc_id == name] for name in cases}


@pytest.mark.parametrize("name", CONTAMINATED_CASES | CLEAN_CASES)
def test_flags_only_contaminated_texts(found, name):
    assert len(found[name]) == (name in CONTAMINATED_CASES)


def test_leak_reports_span_and_changed_slots(found):
    (exact_match,), (variant,) = found["as written"], found["with other values"]
    assert (exact_match.item_id, exact_match.coverage, exact_match.changed_slots) == (
        1,
        1.0,
        0,
    )
    assert (variant.coverage, variant.changed_slots) == (1.0, 5)
    assert (
        wrap_in_filler_text(CONTAMINATED_CASES["with other values"])[
            variant.start : variant.end
        ]
        + "?"
        == CONTAMINATED_CASES["with other values"]
    )


def test_matches_variants_in_same_text_independently(found):
    assert len(found["twice"]) == 2


def test_benchmark_leaks_job_matches_substring_search(spark, medium_data):
    items = read_table(medium_data, "benchmark")
    docs = read_table(medium_data, "documents")
    texts = {doc["doc_id"]: doc["text"].upper() for doc in docs}
    expected = [
        (doc_id, item["item_id"])
        for doc_id, text in texts.items()
        for item in items
        if item["text"].upper() in text
    ]
    assert_same_rows(
        jobs.benchmark_leaks(spark, medium_data).select("doc_id", "item_id").distinct(),
        expected,
    )
    assert expected


def test_handles_edge_case_rows(scattered, odd_docs):
    leaked_texts = [
        LONG_TEXT[-150:],
        generate_text("hot", 50),
        generate_text(9, 30, "east"),
    ]
    clean_df = benchmark(
        scattered, [(None, text) for text in leaked_texts]
    ).drop_contaminated(odd_docs)
    assert_same_rows(
        clean_df,
        whole(
            row
            for row in EDGE_CASE_ROWS
            if not any(text in (row[1] or "") for text in leaked_texts)
        ),
    )


def test_handles_empty_tables(spark, no_docs):
    assert benchmark(spark, BENCHMARK).leaks(no_docs).isEmpty()
    assert (
        benchmark(spark, [])
        .drop_contaminated(documents(spark, [(1, BENCHMARK_ITEM)]))
        .count()
        == 1
    )


def test_shared_boilerplate_does_not_cause_join_fan_out(scattered, monkeypatch):
    boilerplate = "which of the following is the best answer to this question"
    items = [
        (item_id, f"{boilerplate} {generate_text(item_id, 20, 'south')}")
        for item_id in range(60)
    ]
    minimal_overlap = " ".join(items[8][1].split()[:13])
    rows = [
        (-1, items[7][1]),
        (-2, minimal_overlap),
        *((i, f"{boilerplate} {generate_text(i, 20)}") for i in range(60)),
    ]
    operator = benchmark(scattered, items)
    docs_df = documents(scattered, rows)
    assert_same_rows(
        operator._matches(docs_df).select("key.id").distinct(), [(-1,), (-2,)]
    )
    leaks = operator.leaks(docs_df).toArrow()
    assert_same_rows(
        leaks.select(["doc_id", "item_id", "matched_tokens"]),
        [(-1, 7, 31), (-2, 8, 13)],
    )

    def skip_boilerplate_detection(_, index_df):
        return index_df.withColumn("is_stock", lit(False))

    monkeypatch.setattr(
        Decontamination, "_mark_stock_windows", skip_boilerplate_detection
    )
    assert_same_rows(operator.leaks(docs_df), leaks)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_prefilter_has_no_false_negatives(texts):
    for i, text in enumerate(texts):
        for window in templates.windows(text, [1, 3]):
            candidates = templates.prefilter_texts(
                pa.array(texts),
                [1, 3],
                lambda hashes: np.flatnonzero(hashes == window.hash),
            )
            assert i in candidates
