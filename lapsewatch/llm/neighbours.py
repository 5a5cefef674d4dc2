"""Exact top-k inner product search using a Voronoi k-nearest-neighbour join (Lu, Shen, Chen and Ooi, 2012).

Adding one dimension maps all data vectors onto a sphere, where maximizing the inner product is equivalent to
minimizing distance. Queries and data are assigned to their nearest pivot. Per-cell statistics bound the
distance from each query to its neighbours, which determines the candidate data for a group of cells. Only
those candidates are replicated to the group, which is processed in tiles of bounded size. The choice of
pivots affects performance, never the result.

Pruning is effective on clustered data. On uniformly distributed high-dimensional vectors it removes little,
and the join approaches a brute-force scan of the data for each block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapsewatch.errors import SetupError
from lapsewatch.llm.batches import Columns, map_batches
from lapsewatch.session import checkpoint, create_local_dataframe

# Together these limit the size of the cell statistics and the broadcast routing table.
MAX_PIVOTS = 1024
MAX_GROUPS = 256
# Target number of vector components on each side (queries and data) of a tile.
TILE_COMPONENTS = 2**21

_SCORES_PER_STEP = 2**22
# Slack applied to every bound; well above the rounding error of a distance on the unit sphere.
_TOLERANCE = 1e-6
_ROUTE_SCHEMA = "cell int, group int, least double, is_home boolean, query_slices long, data_slices long"


def top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring data rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` columns. Self-matches (equal ids) are excluded, and ties are broken
    by ascending id. Scores are exact longs if both inputs contain integer vectors, and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise SetupError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries_df, data_df)
    )
    element_type = "long" if is_integral else "double"
    schema = f"query_id long, vec_id long, score {element_type}"
    tiles = assign_tiles(
        _prepare_vectors(queries_df, element_type),
        _prepare_vectors(data_df, element_type),
        k,
        tile_components,
    )
    if tiles is None:
        candidates_df = create_local_dataframe(data_df.sparkSession, [], schema)
    else:
        by_tile = [df.groupBy("group", "query_slice", "data_slice") for df in tiles]
        candidates_df = (
            by_tile[0]
            .cogroup(by_tile[1])
            .applyInArrow(
                lambda queries, data: _compute_tile_top_k(queries, data, k), schema
            )
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def assign_tiles(
    queries_df: DataFrame, data_df: DataFrame, k: int, tile_components: int
) -> tuple[DataFrame, DataFrame] | None:
    """Assign the queries and their candidate data rows to tiles. Return None if either input is empty."""
    spark = data_df.sparkSession
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    agg_exprs = (
        F.count("*").alias("rows"),
        F.max(F.size("vector")).alias("size"),
        F.sqrt(F.max(squared_norm)).alias("norm"),
    )
    query_stats = queries_df.agg(*agg_exprs).first()
    data_stats = data_df.agg(*agg_exprs).first()
    if not query_stats.rows or not data_stats.rows:
        return None
    is_integral = isinstance(
        data_df.schema["vector"].dataType.elementType, IntegralType
    )
    if not query_stats.norm * data_stats.norm < (
        2**63 * (1 - _TOLERANCE) if is_integral else math.inf
    ):
        raise SetupError(
            "the vectors are so long that their inner products could overflow"
        )

    transform = _SphericalTransform(
        max(query_stats.size, data_stats.size), data_stats.norm or 1.0
    )
    sample = (
        data_df.orderBy(F.xxhash64("vec_id"))
        .limit(min(MAX_PIVOTS, math.isqrt(data_stats.rows)))
        .toArrow()
    )
    pivots = transform.lift_data(
        _to_matrix(sample["vector"].combine_chunks(), transform.size)
    )
    cell_schema = f"vec_id long, vector {data_df.schema['vector'].dataType.simpleString()}, cell int, distance double"
    pivots_bc = spark.sparkContext.broadcast(pivots)
    queries_df = checkpoint(
        map_batches(
            queries_df,
            partial(
                _assign_to_pivots, pivots_bc, transform.size, transform.lift_queries
            ),
            cell_schema,
        )
    )
    data_df = checkpoint(
        map_batches(
            data_df,
            partial(_assign_to_pivots, pivots_bc, transform.size, transform.lift_data),
            cell_schema,
        )
    )

    tile_rows = max(1, tile_components // (transform.size + 1))
    num_groups = min(
        MAX_GROUPS,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(query_stats.rows / tile_rows),
        ),
    )
    # Use k + 1 because a query's nearest neighbours may include a self-match.
    routes = _CellStats.of(queries_df, data_df, len(pivots), k + 1).routes(
        pivots, num_groups, tile_rows
    )
    routes = create_local_dataframe(spark, routes, _ROUTE_SCHEMA)
    routed_data_df = data_df.join(F.broadcast(routes), "cell").where(
        F.col("distance") >= F.col("least")
    )
    routed_queries_df = queries_df.join(F.broadcast(routes.where("is_home")), "cell")
    return _replicate_to_tiles(routed_queries_df, "query", "data"), _replicate_to_tiles(
        routed_data_df, "data", "query"
    )


@dataclass(frozen=True)
class _SphericalTransform:
    """Reduces maximum inner product search to Euclidean nearest-neighbour search."""

    size: int
    longest: float

    def lift_data(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack(
            [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
        )


@dataclass(frozen=True)
class _CellStats:
    """Per-cell row counts and radii for queries and data, plus the smallest data-to-pivot distances."""

    query_rows: np.ndarray
    query_radius: np.ndarray
    data_rows: np.ndarray
    data_radius: np.ndarray
    closest: np.ndarray

    @classmethod
    def of(
        cls,
        queries_df: DataFrame,
        data_df: DataFrame,
        num_cells: int,
        num_neighbours: int,
    ) -> _CellStats:
        stats = np.zeros((2, 2, num_cells))
        for side_stats, df in zip(stats, (queries_df, data_df)):
            for cell, *values in (
                df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
            ):
                side_stats[:, cell] = values
        rank_col = (
            F.row_number()
            .over(Window.partitionBy("cell").orderBy("distance"))
            .alias("place")
        )
        closest = np.full((num_cells, num_neighbours), np.inf)
        for cell, rank, distance in (
            data_df.select("cell", rank_col, "distance")
            .where(F.col("place") <= num_neighbours)
            .collect()
        ):
            closest[cell, rank - 1] = distance
        return cls(*stats[0], *stats[1], closest)

    def routes(
        self, pivots: np.ndarray, num_groups: int, tile_rows: int
    ) -> Iterator[dict]:
        """Group nearby query cells and yield cell-to-group routes. ``least`` is a candidate's minimum pivot distance."""
        pivot_distances = _pairwise_distances(pivots, pivots)
        num_neighbours = self.closest.shape[1]
        query_cells = np.flatnonzero(self.query_rows)
        lower_bounds = np.empty((len(query_cells), len(pivots)))
        for row, cell in enumerate(query_cells):
            # By the triangle inequality, every query in the cell has enough neighbours within the search radius.
            upper_bounds = (pivot_distances[cell, :, None] + self.closest).ravel()
            search_radius = (
                self.query_radius[cell]
                + np.partition(upper_bounds, num_neighbours - 1)[num_neighbours - 1]
            )
            lower_bounds[row] = (
                pivot_distances[cell]
                - self.query_radius[cell]
                - search_radius
                - _TOLERANCE
            )

        query_cell_distances = pivot_distances[np.ix_(query_cells, query_cells)]
        seeds = [0]
        while len(seeds) < min(num_groups, len(query_cells)):
            seeds.append(int(query_cell_distances[seeds].min(axis=0).argmax()))
        group_ids = query_cell_distances[seeds].argmin(axis=0)
        for group in np.unique(group_ids):
            group_cells = set(query_cells[group_ids == group].tolist())
            group_bounds = lower_bounds[group_ids == group].min(axis=0)
            data_cells = np.flatnonzero(
                (self.data_rows > 0) & (self.data_radius >= group_bounds)
            )
            tile_layout = {
                "group": int(group),
                "query_slices": math.ceil(
                    self.query_rows[list(group_cells)].sum() / tile_rows
                ),
                "data_slices": math.ceil(self.data_rows[data_cells].sum() / tile_rows),
            }
            for cell in group_cells.union(data_cells.tolist()):
                yield tile_layout | {
                    "cell": cell,
                    "least": group_bounds[cell],
                    "is_home": cell in group_cells,
                }


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    vectors_df = df.where(F.col("vec_id").isNotNull() & is_finite)
    vectors_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    return checkpoint(vectors_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _replicate_to_tiles(routed_df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash-partition one side of each group by id, splitting skewed cells, and replicate it per opposite slice."""
    # Both sides get ``group`` from the same routing table, so re-alias it to avoid an ambiguous column reference.
    return routed_df.select(
        F.col("group").alias("group"),
        F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_slices")).alias(f"{side}_slice"),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)).alias(
            f"{other_side}_slice"
        ),
        "vec_id",
        "vector",
    )


def _to_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), size), values.dtype)
    matrix[np.arange(size) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_to_pivots(
    pivots_bc: Broadcast, size: int, transform_fn, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunk_size = _SCORES_PER_STEP // (len(pivots_bc.value) + size)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            distances = _pairwise_distances(
                transform_fn(_to_matrix(chunk["vector"], size).astype(float)),
                pivots_bc.value,
            )
            yield chunk["vec_id"], chunk["vector"], distances.argmin(
                axis=1
            ), distances.min(axis=1)


def _compute_tile_top_k(
    query_table: pa.Table, data_table: pa.Table, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring data rows for each query in a tile."""
    score_type = data_table.schema.field("vector").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(query_table) or not len(data_table):
        return schema.empty_table()
    # argmax returns the first maximum, so sorting by id breaks ties in favour of the smallest id.
    data_table = data_table.sort_by("vec_id")
    query_ids = query_table["vec_id"].to_numpy()
    data_ids = data_table["vec_id"].to_numpy()
    vector_arrays = [
        table["vector"].combine_chunks() for table in (query_table, data_table)
    ]
    size = max(
        int(vectors.value_lengths().to_numpy().max()) for vectors in vector_arrays
    )
    queries, data = (_to_matrix(vectors, size) for vectors in vector_arrays)
    # Matrix multiplication is much faster on doubles than longs, and is exact for integers below 2**53.
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max()
        < 2**52
    ):
        queries = queries.astype(float)
        data = data.astype(float)
    mask_value = -np.inf if data.dtype == float else np.iinfo(np.int64).min

    result_batches = []
    chunk_size = max(1, _SCORES_PER_STEP // len(data))
    for start in range(0, len(queries), chunk_size):
        ids = query_ids[start : start + chunk_size]
        scores = queries[start : start + chunk_size] @ data.T
        scores[ids[:, None] == data_ids] = mask_value
        row_idx = np.arange(len(ids))
        for _ in range(min(k, len(data))):
            top_idx = scores.argmax(axis=1)
            top_scores, scores[row_idx, top_idx] = scores[row_idx, top_idx], mask_value
            is_valid = top_scores != mask_value
            result_batches.append(
                pa.record_batch(
                    [ids[is_valid], data_ids[top_idx[is_valid]], top_scores[is_valid]],
                    schema.names,
                )
            )
    return pa.Table.from_batches(result_batches).cast(schema)
