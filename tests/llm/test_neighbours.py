"""Tests for the k-nearest-neighbour join, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from lapsewatch.errors import SetupError
from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.neighbours import TILE_COMPONENTS, assign_tiles, top_inner_products
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import frame

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def find_neighbours_brute_force(
    vectors: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors @ vectors[query_id]).tolist()
        ranked_ids = sorted(
            (i for i in range(len(vectors)) if i != query_id),
            key=lambda i: (-scores[i], i),
        )
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def clustered() -> np.ndarray:
    rng = np.random.default_rng(3)
    return (
        np.eye(12)[rng.integers(12, size=3000)] * 1000 + rng.normal(size=(3000, 12)) * 5
    ).astype(int)


def tied() -> np.ndarray:
    """Generate vectors with tied scores: a third are identical, some are zero, and their norms vary widely."""
    rng = np.random.default_rng(4)
    vectors = rng.integers(-2, 3, size=(600, 3)) * rng.choice(
        [0, 1, 1, 40], size=(600, 1)
    )
    vectors[::3] = [50, 50, 1]
    return vectors


def beyond_doubles() -> np.ndarray:
    return 10**9 + np.random.default_rng(5).integers(3, size=(100, 4))


@pytest.mark.parametrize(
    ("make", "tile"),
    [(clustered, TILE_COMPONENTS), (tied, 100), (beyond_doubles, 1000)],
)
def test_results_match_brute_force(spark, make, tile):
    df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, *enumerate(make().tolist()))
    )
    assert_same_rows(
        top_inner_products(df.where("vec_id % 7 = 0"), df, 5, tile),
        find_neighbours_brute_force(make(), 7, 5),
    )


def test_floating_point_vectors_are_scored_as_doubles(spark):
    vectors = np.random.default_rng(6).normal(size=(200, 5))
    df = frame(spark, "vec_id long, vector array<double>", *enumerate(vectors.tolist()))
    assert_same_rows(
        top_inner_products(df.where("vec_id % 7 = 0"), df, 3),
        find_neighbours_brute_force(vectors, 7, 3),
    )


def test_clustered_vectors_are_replicated_only_to_relevant_groups(spark):
    df = frame(spark, VECTORS_SCHEMA, *enumerate(clustered().tolist()))
    queries_df, candidates_df = assign_tiles(df, df, 5, tile_components=13 * 250)
    assert queries_df.select("group").distinct().count() >= 12
    assert candidates_df.select("group", "vec_id").distinct().count() < 3 * df.count()


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (None, [9.0, 9.0]),
    ]
    df = frame(
        spark,
        "vec_id long, vector array<double>",
        *rows,
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0])
    )
    assert_same_rows(
        top_inner_products(df.where("vec_id % 3 = 0"), df, 5),
        [(0, 1, 1, 3.0), (0, 2, 2, 0.0)],
    )
    assert collect_rows(top_inner_products(df.limit(1), df.limit(1), 5)) == []
    assert collect_rows(top_inner_products(df, df.limit(0), 5)) == []


def test_raises_when_scores_overflow_long(spark):
    df = frame(spark, VECTORS_SCHEMA, (0, [2**32]), (1, [2**32]))
    with pytest.raises(SetupError, match="overflow"):
        top_inner_products(df, df, 1)


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        queries_sql.NEAREST_EMBEDDINGS,
        data_dir,
    )
