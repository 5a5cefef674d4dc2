"""Tests for language identification: cross-parsing versus substring search, and accuracy on held-out documents."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.language import (
    PASSAGE_CHARS,
    STRIP,
    LanguageModel,
    fit_language_model,
    filter_by_language,
    symbols_of,
    with_language,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.rows import frame

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
# Syllables for two synthetic languages.
SYLLABLES = {"soft": ("la", "mi", "lu", "né"), "hard": ("krz", "tsch", "pf", "ök")}


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def model(spark):
    majority_rows = [(i, prose(i, 80, SYLLABLES["soft"]), "soft") for i in range(600)]
    minority_rows = [(None, prose(i, 80, SYLLABLES["hard"]), "hard") for i in range(3)]
    edge_cases = [(1, None, "soft"), (2, "123", "digits"), (3, "unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(
            frame(
                spark,
                LABELLED_DOCS_SCHEMA,
                *majority_rows,
                *minority_rows,
                *minority_rows,
                *edge_cases,
            )
        ),
        passages=20,
    )


@settings(deadline=None, database=None)
@given(
    st.text("abcé ", min_size=1, max_size=80),
    st.lists(st.text("abcdéB ,", max_size=40), min_size=1),
)
def test_phrase_counts_match_brute_force(reference, texts):
    symbols = [symbols_of(text * 9) for text in texts]
    expected = [
        count_phrases_brute_force(text, symbols_of(reference)) for text in symbols
    ]
    assert LanguageModel({"only": reference}).count_phrases(symbols).tolist() == [
        expected
    ]


@pytest.mark.parametrize(
    "reference", ["aaa", "a" * 700, "abababa", prose(1, 400)], ids=len
)
def test_phrases_span_chunk_boundaries(reference):
    texts = [
        "a" * 9 * STRIP,
        "a" * (2 * STRIP - 2),
        "",
        "ab" * 5 * STRIP + prose(2, 300),
        prose(1, 900),
        reference,
    ]
    symbols = list(map(symbols_of, texts))
    expected = [
        count_phrases_brute_force(text, symbols_of(reference)) for text in symbols
    ]
    assert (
        LanguageModel({"only": reference}).count_phrases(symbols).tolist() == [expected]
        and expected[-1] == 1
    )


def test_references_are_size_limited_and_require_letters(model):
    assert model.languages == ["hard", "soft"]
    assert [len(text) + 1 for text in model.references.values()] == [
        n * (PASSAGE_CHARS + 1) for n in (3, 20)
    ]


def test_classifies_on_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mostly_hard = (
        prose(1, 2_000, SYLLABLES["soft"]) + " " + prose(2, 100_000, SYLLABLES["hard"])
    )
    texts = [
        "LAMI, LUNÉ!",
        "LAMI, LUNÉ!",
        mostly_hard,
        None,
        "",
        "12 + 3 €",
        "другое письмо",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    *predictions, unseen_script = collect_rows(
        with_language(docs_df, model)
        .orderBy("doc_id")
        .select("lang_pred", F.round("score", 1))
    )
    assert (
        predictions
        == [("soft", 1), ("soft", 1), ("hard", 1), ("und", 0), ("und", 0), ("und", 0)]
        and unseen_script[1] == 0
    )
    assert_same_rows(filter_by_language(docs_df, model), docs_df.where("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs_df, model, languages=["hard"]),
        docs_df.where("doc_id = 2"),
    )


def test_filter_drops_unseen_latin_script_languages_and_keeps_short_clean_texts(
    spark, data_dir
):
    # Synthetic samples: a Finnish sentence, an Indonesian sentence and random letters.
    unseen_texts = [
        "Aamulla kävelin järven rantaan ja katselin kuinka aurinko nousi hitaasti metsän takaa.",
        "Pada pagi hari saya berjalan ke pasar untuk membeli sayuran dan buah segar.",
        prose(1, 60, tuple("abcdefghijklmnopqrstuvwxyz")),
    ]
    sample_df = queries.read_table(spark, data_dir, "documents")
    clean_df = sample_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).where("quality = 1 AND n_chars > 500")
    short_texts = [
        " ".join(row.text.split()[:num_words])
        for row in clean_df.collect()
        for num_words in (4, 12)
    ]
    docs_df = documents(spark, unseen_texts + short_texts)
    assert_same_rows(
        filter_by_language(docs_df, queries.train_language_model(sample_df)),
        docs_df.where(f"doc_id >= {len(unseen_texts)}"),
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = LanguageModel({"b": "same words", "a": "same words"})
    assert collect_rows(
        with_language(documents(spark, ["same"]), tied_model).drop("text")
    ) == [(0, "a", 0.5)]


def test_empty_tables(spark, model):
    assert collect_rows(with_language(documents(spark, []), model)) == []
    assert (
        with_language(
            documents(spark, ["words"]),
            fit_language_model(frame(spark, LABELLED_DOCS_SCHEMA)),
        )
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_documents_are_classified_accurately_and_excluded_from_training(
    spark, data_dir
):
    docs_df = queries.read_table(spark, data_dir, "documents")
    predictions = (
        queries.document_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.99 * len(held_out)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    ).repartition(5)
    assert (
        queries.train_language_model(relabelled_df).references
        == queries.train_language_model(docs_df).references
    )
