"""Queries that run the corpus operators on full tables with production parameters. Each takes ``(spark, sf_dir)``.

``sf_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations``. The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import SetupError
from lapsewatch.llm.chat import build_chat_perspectives
from lapsewatch.llm.decontamination import find_contamination
from lapsewatch.llm.extraction import extract_main_text
from lapsewatch.llm.language import LanguageModel, fit_language_model, with_language
from lapsewatch.llm.neighbours import top_inner_products
from lapsewatch.llm.packing import Encoder, pack
from lapsewatch.llm.simhash import find_near_duplicate_groups
from lapsewatch.llm.token_counts import with_token_counts
from lapsewatch.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity

NEIGHBOURS, QUERY_EVERY, QUANTIZATION = 5, 50, 256
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHINGLE_WORDS, RADIUS = 3, 2
WINDOW_WORDS = 10
TOXICITY_THRESHOLD = 0.5


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings to integers and return the top five neighbours by inner product for every 50th id."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf,
            F.floor(component.cast("double") * QUANTIZATION),
        )

    embeddings_df = read_table(spark, sf_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(
        vectors_df.where(F.col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as ChatML with loss spans, once per participating role."""
    rendered_df = build_chat_perspectives(read_table(spark, sf_dir, "conversations"))
    return rendered_df.withColumn("n_turns", F.size("messages").cast("long")).drop(
        "messages"
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    model_path = resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    counts_df = with_token_counts(read_table(spark, sf_dir, "documents"), model_path)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, RADIUS
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    docs_df, benchmark_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs_df, benchmark_df, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    docs_df = read_table(spark, sf_dir, "documents")
    predictions_df = with_language(docs_df, train_language_model(docs_df))
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training for evaluation."""
    docs_df = read_table(spark, sf_dir, "documents")
    scored_df = with_toxicity(
        docs_df, train_toxicity_model(docs_df, read_table(spark, sf_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    return fit_language_model(docs_df.where(~_is_language_holdout()))


def train_toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    return fit_toxicity_model(docs_df, labels_df.where(~_is_toxicity_holdout()))


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoder = Encoder(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID, by_word=True
    )
    return pack(docs_df, encoder, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _is_language_holdout() -> Column:
    return _is_in_fold(2, of=4)


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(0, of=5)


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids return false."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
