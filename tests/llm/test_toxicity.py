"""Tests for the toxicity model on synthetic insults and for its accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from lapsewatch.llm import queries
from lapsewatch.llm.boosting import CalibratedForest, fit_isotonic
from lapsewatch.llm.toxic_features import FEATURES, extract_dense_features
from lapsewatch.llm.toxicity import (
    _deduplicate_texts,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import frame

LABELS_SCHEMA = "doc_id long, toxic int"
# Invented words used as placeholders for insults.
INSULTS = ("blorgh", "zwick", "grumpfish", "ädwurz")


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 40):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, (prose if i % 5 else insulting)(i, 20 + i % 200), int(i % 5 == 0))
        for i in range(400)
    ]
    rows += [
        (400 + i, f"{insulting(999, 300)} harmless {prose(i, 2)}", 1)
        for i in range(200)
    ]
    rows += [rows[-1]] * 50 + [
        (700, None, 0),
        (None, "no id", 1),
        (701, "no label", None),
    ]
    docs = frame(spark, DOCS_SCHEMA, *(row[:2] for row in rows))
    labels = frame(spark, LABELS_SCHEMA, *(row[::2] for row in rows))
    return fit_toxicity_model(with_conflicting_columns(docs), labels)


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are a z.w.1.c.k!!", "far from the zwickest,blorgh", ""])
    features = extract_dense_features(
        texts, pa.array(["zwick", "zwic-"], pa.large_string()), np.array([0.9, 0.5])
    )
    targeted, mild, empty = (dict(zip(FEATURES, row, strict=True)) for row in features)
    expected = {
        "word_density": 0.25,
        "second_person_proximity": 0.225,
        "capitals_rate": 0.25,
    }
    expected |= {
        "exclamation_rate": 0.5,
        "obfuscation_rate": 0.25,
        "obfuscated_hit_rate": 0.25,
    }
    assert {name: targeted[name] for name in expected} == approx(expected)
    assert (
        mild["word_hits"],
        mild["stem_density"],
        mild["second_person_proximity"],
    ) == (0, 0.2, 0)
    assert not any(empty.values())


def test_isotonic_regression_pools_violators_and_ties():
    knots, fitted_values = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert np.interp([1, 2, 3, 4, 5], knots, fitted_values) == approx(
        [0, 0.5, 0.5, 0.5, 1]
    )


def test_forest_learns_interaction_and_returns_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((9000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.8, 0.1
    )
    labels = (rng.random(9000) < true_probabilities).astype(int)
    forest = CalibratedForest.fit(features[:6000], labels[:6000], np.arange(6000) % 5)
    assert (
        np.abs(forest.probabilities(features[6000:]) - true_probabilities[6000:]).mean()
        < 0.03
    )


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(model):
    terms = model.lexicon.to_pylist()
    assert set(INSULTS) <= set(terms) and "harmless" not in terms


def test_texts_sharing_a_line_are_not_duplicates(spark, either_join):
    texts = [f"{prose(i, 40)} {prose(999, 30)}" for i in range(60)] + [
        prose(998, 200),
        "",
    ]
    duplicates = [texts[7], texts[60] + " and more", " "]
    rows = [(i, text, 1) for i, text in enumerate(texts + duplicates)]
    labelled_df = frame(
        spark, f"{DOCS_SCHEMA}, toxic int", *rows, rows[0], (99, texts[60], 0)
    )
    expected = [(0, 2), (0, 2), *((i, 1) for i in range(1, len(texts))), (99, 1)]
    assert_same_rows(
        _deduplicate_texts(labelled_df).select("doc_id", "copies"), expected
    )


def test_learns_stem_from_distinct_forms_in_one_text_but_not_from_repeats(spark):
    word_forms = (
        "grumpfish grumpfest grumpfing grumpfer "
        + "lonesome LONESOME lonesome, l0nesome " * 5
    )
    docs = documents(
        spark, [f"{prose(0, 30)} {word_forms}", *(prose(i, 30) for i in range(1, 20))]
    )
    labels = frame(spark, LABELS_SCHEMA, *((i, int(i == 0)) for i in range(20)))
    terms = set(fit_toxicity_model(docs, labels).lexicon.to_pylist())
    assert "grumpf-" in terms and not terms & {"grumpfish", "lonesome", "lones-"}


def test_drops_toxic_texts_and_keeps_edge_cases(spark, model):
    text_with_toxic_suffix = prose(1, 50_000) + " " + " ".join(INSULTS * 500)
    toxic_texts = [
        insulting(2001, 60),
        insulting(2002, 150).upper(),
        f"{prose(3, 30)} bl0rgh zw!ck b-l-o-r-g-h",
        text_with_toxic_suffix,
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*toxic_texts, prose(2003, 90), prose(2003, 90), *EDGE_CASE_TEXTS]
        )
    )
    assert_same_rows(
        drop_toxic(docs, model), docs.where(f"doc_id >= {len(toxic_texts)}")
    )
    scores = dict(collect_rows(with_toxicity(docs, model).select("text", "score")))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert collect_rows(with_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(0, 0)], 0), ([(0, 0), (0, 1), (1, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, ["some words", "others"])
    scored_df = with_toxicity(
        docs, fit_toxicity_model(docs, frame(spark, LABELS_SCHEMA, *labels))
    )
    assert [row.score for row in scored_df.collect()] == approx(
        [expected] * 2, abs=0.01
    )


def test_held_out_f1_score_meets_threshold(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in held_out) >= 0.75
    )
