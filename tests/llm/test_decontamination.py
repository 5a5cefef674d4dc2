"""Tests for benchmark decontamination, checked against hand-computed results and brute-force SQL."""

import re

import pytest

from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import frame

ITEMS_SCHEMA = "item_id long, text string"


@pytest.fixture
def benchmark_items(spark):
    items = [
        (9, "One two three four five"),
        (10, "three four five"),
        (2, "Zwölf É"),
        (2, "Zwölf É"),
    ]
    return frame(spark, ITEMS_SCHEMA, *items, (3, None), (4, "?!"), (None, "nameless"))


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 300], ids=["one_broadcast", "several"]
)
def test_finds_expected_contaminated_spans(spark, benchmark_items, broadcast_bytes):
    rows = [
        (1, "so ONE, two;three-four five! and one two three"),
        (2, "one two 3 four five"),
        (3, "zwölf é ZWöLF É"),
    ]
    rows += [(4, None), (None, "Nameless"), (3, "zwölf é ZWöLF É"), (3, "clean")]
    result_df = find_contamination(
        with_conflicting_columns(frame(spark, DOCS_SCHEMA, *rows)),
        benchmark_items,
        3,
        broadcast_bytes,
    )
    duplicate_row = (3, 4, 2, [2], [{"start": 2, "end": 4}])
    assert_same_rows(
        result_df,
        [
            (1, 10, 8, [9, 10], [{"start": 1, "end": 6}, {"start": 7, "end": 10}]),
            (2, 5, 0, [], []),
            *(duplicate_row, duplicate_row, (3, 1, 0, [], [])),
            (4, 0, 0, [], []),
            (None, 1, 1, [], [{"start": 0, "end": 1}]),
        ],
    )


def test_removes_contaminated_documents_or_spans(spark, benchmark_items, either_join):
    docs_df = with_conflicting_columns(
        documents(
            spark, ["  Keep: ONE two three. And\nthis, nameless", " clean! ", None]
        )
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_items, 3), docs_df.where("doc_id > 0")
    )
    cleaned_df = cut_contaminated_spans(docs_df, benchmark_items, 3)
    assert cleaned_df.columns == docs_df.columns
    expected = [(text, "mine") for text in ("  Keep: And\nthis, ", " clean! ", None)]
    assert_same_rows(cleaned_df.select("text", "spans"), expected)


def test_empty_tables(spark, benchmark_items):
    assert collect_rows(find_contamination(documents(spark, []), benchmark_items)) == []
    assert collect_rows(
        find_contamination(documents(spark, ["a b"]), frame(spark, ITEMS_SCHEMA))
    ) == [(0, 2, 0, [], [])]


def test_edge_case_texts_and_passages_at_varying_offsets_match_sql(spark, tmp_path):
    passage = prose(7, 14, "abcdefg")
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(1, offset)} {passage}" for offset in range(497, 515)),
        f"{passage} x " * 3000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, ITEMS_SCHEMA, *enumerate([*EDGE_CASE_TEXTS, passage])).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_matches_sql(
        queries.benchmark_contamination(spark, tmp_path),
        queries_sql.BENCHMARK_CONTAMINATION,
        tmp_path,
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_dir, plan_of):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert "BroadcastHashJoin" in plan_of(result_df) and not re.search(
        "Python|Arrow|Pandas", plan_of(result_df)
    )
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, data_dir)
