"""Tests for the corpus pipeline on sample documents with injected synthetic cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapsewatch.llm.queries import read_table
from lapsewatch.session import stored
from tests.compare import collect_rows
from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns
from tests.rows import frame


def test_each_stage_removes_only_its_target_cases(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    english_df = (
        docs.join(labels, "doc_id")
        .where("lang = 'en' AND quality = 1 AND n_chars > 1500")
        .orderBy("doc_id")
    )
    clean_text = english_df.where("toxic = 0").first().text
    toxic_text = english_df.where("toxic = 1").first().text
    reversed_text = " ".join(reversed(clean_text.split()))
    cases_by_stage = {
        "language_id": [None, "", "123 456", "текст на другом языке"],
        "toxicity": [" ".join(reversed(toxic_text.split()))],
        "simhash_near_dedup": [clean_text, clean_text.upper().replace(" ", "  ")],
        "decontamination": [
            f"{reversed_text[:900]} {read_table(spark, data_dir, 'benchmark').first().text}"
        ],
        "packing": [reversed_text],
    }
    injected = list(
        enumerate(
            ((name, text) for name, texts in cases_by_stage.items() for text in texts),
            10**9,
        )
    )
    injected_df = frame(
        spark, DOCS_SCHEMA, *((doc_id, text) for doc_id, (_, text) in injected * 2)
    )
    docs = stored(
        with_conflicting_columns(
            docs.unionByName(injected_df, allowMissingColumns=True)
        )
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stored(stage(spark, docs, data_dir))
        assert (
            filtered_df.schema == docs.schema
            and filtered_df.exceptAll(docs).isEmpty()
            and filtered_df.count() > 0.85 * docs.count()
        )
        injected = [case for case in injected if case[1][0] != name]
        assert {
            row.doc_id for row in filtered_df.where(F.col("doc_id") >= 10**9).collect()
        } == set(dict(injected))
        docs = filtered_df
    first_pieces_df = pack(spark, docs, data_dir).where("start = 0").select("doc_id")
    assert sorted(collect_rows(first_pieces_df)) == sorted(
        set(collect_rows(docs.select("doc_id")))
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_all_null_rows(spark, data_dir, stage):
    null_df = frame(spark, read_table(spark, data_dir, "documents").schema, (), ())
    expected = {"language_id": 0, "simhash_near_dedup": 1}.get(stage, 2)
    assert (
        dict(corpus_pipeline.STAGES)[stage](spark, null_df, data_dir).count()
        == expected
    )


def test_empty_tables_produce_empty_output(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
