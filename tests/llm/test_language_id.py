import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import jobs
from quotemill.llm.language_id import LanguageIdentifier, normalize_letters
from quotemill.llm.suffix_automaton import PADDING, CrossParser
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text, whole
from tests.support import assert_same_rows, read_table


def reference_phrases(text, sample):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcé", max_size=60))
def test_automaton_finds_longest_matches(sample, text):
    byte_column = np.frombuffer(text.encode() + PADDING * 3, np.uint8)[:, None]
    assert CrossParser.of(sample.encode()).count_phrases(byte_column) == [
        reference_phrases(text.encode(), sample.encode())
    ]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    predictions_df = jobs.languages(spark, medium_data)
    labels = {
        row["doc_id"]: row["lang"] for row in read_table(medium_data, "documents")
    }
    held_out_rows = predictions_df.filter("held_out").collect()
    assert (
        len(held_out_rows) > 250
        and np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows])
        > 0.99
    )
    assert all(0 <= row.score <= 1 for row in held_out_rows)

    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet").repartition(3)
    mislabelled_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.languages(spark, str(tmp_path)), predictions_df)


def test_identifies_languages_despite_class_imbalance():
    sizes = {"north": 20_000, "south": 150, "east": 150}
    model = LanguageIdentifier.from_samples(
        {
            lang: normalize_letters(generate_text(0, size, lang))
            for lang, size in sizes.items()
        }
    )
    texts = [generate_text(1, 12, lang).upper() for lang in SYLLABLES]
    assert [prediction[0] for prediction in model.identify(texts)] == list(SYLLABLES)


def test_breaks_ties_alphabetically():
    assert LanguageIdentifier.from_samples({"b": b" same ", "a": b" same "}).identify(
        ["Same."]
    ) == [("a", 0.5, 6.0)]


def test_handles_edge_case_rows(odd_docs):
    model = LanguageIdentifier.fit(odd_docs)
    expected = [
        (doc_id, "und" if doc_id in (1, 2, 3, 4) else lang or "north")
        for doc_id, _, lang, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(model.predict(odd_docs).select("doc_id", "lang_pred"), expected)
    assert_same_rows(model.drop_unrecognised(odd_docs), whole(EDGE_CASE_ROWS[4:]))
    assert_same_rows(
        model.drop_unrecognised(odd_docs, ("south",)).select("lang").distinct(),
        [("south",)],
    )
    assert model.drop_unrecognised(
        documents(odd_docs.sparkSession, [(1, "совсем другое письмо")])
    ).isEmpty()


def test_handles_empty_training_set(spark, no_docs):
    model = LanguageIdentifier.fit(no_docs)
    docs_df = documents(spark, [(1, "words")])
    assert_same_rows(model.predict(docs_df), [(1, "und", 0.0, 0.0)])
    assert (
        model.predict(no_docs).isEmpty()
        and model.drop_unrecognised(docs_df, ("north",)).isEmpty()
    )


def test_drops_only_texts_without_letters_from_unlabelled_corpus(spark):
    docs_df = documents(spark, [(1, "words"), (2, "письмо"), (3, "12 + 34"), (4, None)])
    assert_same_rows(
        LanguageIdentifier.fit(docs_df).drop_unrecognised(docs_df).select("doc_id"),
        [(1,), (2,)],
    )


def test_sample_byte_limit_is_shared_across_languages(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 500), f"language {doc_id}")
            for doc_id in range(4)
        ],
    )
    assert max(
        LanguageIdentifier.fit(docs_df, bytes_in_all=1024).phrase_bits
    ) <= np.log2(256 + 256)
    with pytest.raises(ValueError, match="4 languages"):
        LanguageIdentifier.fit(docs_df, bytes_in_all=256)


@pytest.mark.parametrize(
    "languages", [list(SYLLABLES), []], ids=["three languages", "none"]
)
def test_save_and_load_preserves_predictions(spark, tmp_path, languages):
    model = LanguageIdentifier.from_samples(
        {lang: normalize_letters(generate_text(0, 300, lang)) for lang in languages}
    )
    model.save(spark, f"{tmp_path}/model.npz")
    texts = ["", "письмо", *(generate_text(1, 12, lang) for lang in SYLLABLES)]
    assert LanguageIdentifier.load(spark, f"{tmp_path}/model.npz").identify(
        texts
    ) == model.identify(texts)
