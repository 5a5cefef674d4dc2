"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the full output of the previous one. Intermediate results are materialized as Parquet in shared
storage, so losing an executor recomputes at most part of one stage. All stages except the last are row filters: the
first drops null and empty texts, the third drops duplicate rows, and other columns pass through unchanged.
No stage truncates long texts, and every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm import queries
from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.language import filter_by_language
from lapsewatch.llm.simhash import drop_near_duplicates
from lapsewatch.llm.toxicity import drop_toxic
from lapsewatch.session import build_session, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from ``docs.lang``."""
    return filter_by_language(docs, queries.train_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a model trained on ``labels`` rates as more likely toxic than not. No-op without labels."""
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.RADIUS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and sequence positions. Null text is treated as empty."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input yields an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack documents."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
