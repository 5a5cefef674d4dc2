"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the data, so it works for any language: Spark counts words and stems across all
labelled texts to find those that occur mostly in toxic ones. Training features use out-of-fold counts to avoid
target leakage, which would make the trees rely too heavily on the lexicon for unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import (
    Columns,
    map_batches,
    iter_slices,
    sanitize_text,
    with_text_columns,
)
from lapsewatch.llm.boosting import CalibratedForest
from lapsewatch.llm.frames import ROW_KEY, join_documents, adaptive_join, row_key
from lapsewatch.llm.simhash import shingle_hashes
from lapsewatch.llm.toxic_features import (
    FEATURES,
    TokenizedBatch,
    extract_dense_features,
)
from lapsewatch.operators.joins import unique_column_name
from lapsewatch.session import stored

NUM_FOLDS = 5
# A term's weight is the toxic fraction of its texts, smoothed with this clean pseudocount to penalize rare terms.
SMOOTHING_PSEUDOCOUNT = 3
# Lexicon terms must exceed this weight. A term seen only in two toxic texts, often by chance, falls just below it.
MIN_WEIGHT = 0.41
# Clean texts are upweighted to cap the toxic class prior at this value, so that common words never qualify.
MAX_PRIOR = 0.12
# A stem is counted once per distinct word form in a text, up to this cap, so it can be learned from a few texts.
MAX_FORMS = 4
# Minimum Jaccard similarity of shingle sets for two texts to be near-duplicates.
MIN_SIMILARITY = 0.8

_SHINGLE_WORDS, _SKETCH_HASHES = 5, 4
# Each odd multiplier permutes the hashes. A MinHash band is the sum of the minimums of four permutations.
_BAND_FACTORS = np.random.default_rng(0).integers(2**63, size=(8, 4, 1)) | 1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: a ``lexicon`` of words and stems, their ``weights``, and calibrated ``trees``."""

    lexicon: pa.Array
    weights: np.ndarray
    trees: CalibratedForest

    def __call__(self, texts: pa.Array) -> Columns:
        return [
            self.trees.probabilities(
                extract_dense_features(texts, self.lexicon, self.weights)
            )
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    lexicon_size: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The lexicon holds the ``lexicon_size`` highest-weighted terms across all labelled documents. The trees are
    fitted on a hash-based sample of at most ``sample_rows``. Near-duplicates count once; otherwise every rare word
    in a duplicated toxic text would look toxic. Null labels and ids are ignored, and conflicting labels resolve to
    toxic. With only one class, all texts score near that label; with no labels, they score near 0.
    """
    doc_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    labelled = stored(
        adaptive_join(
            docs.select("doc_id", sanitize_text()),
            doc_labels,
            ["doc_id"],
            ["text"],
            "inner",
        )
    )
    deduplicated = _deduplicate_texts(labelled).withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))
    )
    class_counts = dict(
        deduplicated.groupBy("toxic").agg(F.sum(1 / F.col("copies"))).collect()
    )
    clean_weight = max(
        1.0,
        class_counts.get(1, 0) / class_counts.get(0, 1) * (1 - MAX_PRIOR) / MAX_PRIOR,
    )
    lexicon, weights = _fit_lexicon(deduplicated, clean_weight, lexicon_size)

    sample_key = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(2**40)) / 2**40
    sampled_docs = deduplicated.withColumn("draw", sample_key).where(
        F.col("draw") * sum(class_counts.values()) < 1.1 * sample_rows
    )
    featurized = map_batches(
        sampled_docs.select("text", "draw", "toxic", "fold"),
        partial(
            _extract_fold_features,
            docs.sparkSession.sparkContext.broadcast((lexicon, weights)),
        ),
        "draw double, toxic int, fold long, features array<double>",
    )
    sample = (
        featurized.dropDuplicates(["draw", "toxic"])
        .orderBy("draw", "toxic")
        .limit(sample_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    trees = CalibratedForest.fit(
        feature_matrix, sample["toxic"].to_numpy(), sample["fold"].to_numpy()
    )
    return ToxicityModel(lexicon, weights[:, NUM_FOLDS], trees)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add the toxicity probability of each full text, without a shuffle.

    The score depends only on the text, so duplicate rows get equal scores. Null text is scored as an empty string.
    An existing ``output_column`` is replaced and other columns are preserved. Empty input returns no rows.
    """
    return with_text_columns(docs, model, f"{output_column} double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, unchanged."""
    score_column = unique_column_name("score", docs)
    return (
        with_toxicity(docs, model, score_column)
        .where(F.col(score_column) < threshold)
        .drop(score_column)
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Drop texts detected as near-duplicates of an earlier text with the same label.

    A shared sketch hash only identifies a candidate, which is then compared with the first text that has the hash.
    Fully identical rows are all retained, with their count in ``copies``.
    """
    sketched = with_text_columns(
        labelled, _compute_sketches, "sketch array<long>, shingles long"
    )
    sketches = sketched.groupBy(
        row_key().alias(ROW_KEY), "toxic", "sketch", "shingles"
    ).agg(F.count("*").alias("copies"))
    sketches = stored(sketches)
    hashed = sketches.select(
        ROW_KEY, "toxic", "shingles", F.explode("sketch").alias("hash")
    )
    first_doc = F.min(F.struct(ROW_KEY, "shingles")).alias("first")
    buckets = (
        hashed.groupBy("hash", "toxic")
        .agg(first_doc, F.count("*").alias("texts"))
        .where("texts > 1")
    )
    # Prune pairs whose shingle counts differ too much to reach the threshold, to avoid shuffling their texts.
    may_match = F.least("shingles", "first.shingles") >= MIN_SIMILARITY * F.greatest(
        "shingles", "first.shingles"
    )
    pairs = adaptive_join(hashed, buckets, ["hash", "toxic"], [ROW_KEY], "inner").where(
        may_match
    )
    pairs = pairs.select(ROW_KEY, F.col(f"first.{ROW_KEY}").alias("earlier")).where(
        f"earlier != {ROW_KEY}"
    )
    deduplicated = sketches.join(
        _verify_near_duplicates(labelled, stored(pairs.distinct())), ROW_KEY, "anti"
    )
    return join_documents(labelled, deduplicated.select(ROW_KEY, "copies"), "inner")


def _verify_near_duplicates(labelled: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``ROW_KEY`` of each candidate whose full text is a near-duplicate of its ``earlier`` text."""
    earlier = join_documents(
        labelled, pairs.select(F.col("earlier").alias(ROW_KEY)).distinct(), "semi"
    )
    earlier = earlier.select(
        row_key().alias("earlier"), F.col("text").alias("original")
    ).dropDuplicates(["earlier"])
    later = join_documents(
        labelled,
        pairs.groupBy(ROW_KEY).agg(F.collect_list("earlier").alias("earlier")),
        "inner",
    )
    later = later.select(
        row_key().alias(ROW_KEY), "text", F.explode("earlier").alias("earlier")
    )
    text_pairs = adaptive_join(later, earlier, ["earlier"], [ROW_KEY], "inner").drop(
        "earlier"
    )
    return map_batches(
        text_pairs, _filter_similar_pairs, "id long, digest long"
    ).select(F.struct("id", "digest").alias(ROW_KEY))


def _fit_lexicon(
    docs: DataFrame, clean_weight: float, lexicon_size: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and their weights: one out-of-fold column per fold, then one computed on all folds."""
    columns = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]
    schema = ", ".join(["term string", *(f"{name} float" for name in columns)])
    counts = map_batches(
        docs.select("text", "toxic", "fold", "copies"), _count_terms, schema
    )
    counts = counts.groupBy("term").agg(*(F.sum(name).alias(name) for name in columns))

    def build_weight_sql(held_out_fold: int | None) -> str:
        clean, toxic = (
            "round("
            + " + ".join(
                f"{label}_{fold}" for fold in range(NUM_FOLDS) if fold != held_out_fold
            )
            + ", 3)"
            for label in ("clean", "toxic")
        )
        toxic_fraction = (
            f"{toxic} / ({toxic} + {clean} * {clean_weight}d + {SMOOTHING_PSEUDOCOUNT})"
        )
        return f"IF({toxic_fraction} > {MIN_WEIGHT}, {toxic_fraction}, 0)"

    frequent = counts.where(f"term != '' AND {' + '.join(columns[NUM_FOLDS:])} > 1")
    weighted = frequent.selectExpr(
        "term",
        f"array({', '.join(map(build_weight_sql, [*range(NUM_FOLDS), None]))}) AS weights",
    )
    top_terms = (
        weighted.where("array_max(weights) > 0")
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(lexicon_size)
        .toArrow()
    )
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return top_terms["term"].combine_chunks().cast(pa.large_string()), weights


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    text_hashes = (
        shingle_hashes(text, _SHINGLE_WORDS)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    sorted_hashes = (np.sort(hashes.view(np.int64)) for hashes in text_hashes)
    return (
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    )


def _compute_sketches(texts: pa.Array) -> Columns:
    """Return each text's sketch and distinct shingle count.

    A sketch holds the smallest shingle hashes plus MinHash bands, which a boilerplate line is unlikely to dominate.
    """

    def build_sketch(shingles: np.ndarray) -> list[int]:
        bands = [(factors * shingles).min(axis=1).sum() for factors in _BAND_FACTORS]
        return np.append(shingles[:_SKETCH_HASHES], bands).tolist()

    shingle_sets = list(_shingle_sets(texts))
    return [
        build_sketch(shingles) if len(shingles) else [0] for shingles in shingle_sets
    ], list(map(len, shingle_sets))


def _filter_similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size >= MIN_SIMILARITY * (
            len(left) + len(right) - intersection_size
        )

    for batch in batches:
        mask = map(
            is_near_duplicate,
            _shingle_sets(batch["text"]),
            _shingle_sets(batch["original"]),
        )
        yield batch[ROW_KEY].filter(np.fromiter(mask, bool)).flatten()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield weighted word and stem counts by label and fold for each slice of texts."""
    for batch in batches:
        for offset, texts in iter_slices(batch["text"]):
            chunk = batch.slice(offset, len(texts))
            tokens = TokenizedBatch(texts)
            terms = pa.concat_arrays([tokens.terms, *tokens.stems]).dictionary_encode()
            term_codes = (
                terms.indices.to_numpy()
                .astype(np.int64)
                .reshape(1 + len(tokens.stems), len(tokens.terms))
            )
            _, first_positions = np.unique(
                term_codes[0, tokens.codes] * len(texts) + tokens.text,
                return_index=True,
            )
            pairs = (
                term_codes[:, tokens.codes[first_positions]] * len(texts)
                + tokens.text[first_positions]
            )
            pairs, form_counts = np.unique(pairs, return_counts=True)
            term_idx, text_idx = np.divmod(pairs, len(texts))
            column_idx = (
                chunk["toxic"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy()
            )[text_idx]
            vocab_size = len(terms.dictionary)
            weights = (
                np.minimum(form_counts, MAX_FORMS)
                / chunk["copies"].to_numpy()[text_idx]
            )
            counts = np.bincount(
                column_idx * vocab_size + term_idx, weights, 2 * NUM_FOLDS * vocab_size
            )
            yield terms.dictionary, *counts.astype(np.float32).reshape(
                2 * NUM_FOLDS, vocab_size
            )


def _extract_fold_features(
    broadcast_lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    lexicon, weights = broadcast_lexicon.value
    for batch in batches:
        for fold in range(NUM_FOLDS):
            fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
            for offset, texts in iter_slices(fold_rows["text"]):
                chunk = fold_rows.slice(offset, len(texts))
                features = extract_dense_features(texts, lexicon, weights[:, fold])
                yield chunk["draw"], chunk["toxic"], chunk["fold"], features.tolist()
