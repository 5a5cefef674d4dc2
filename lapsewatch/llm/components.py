"""Distributed connected components for graphs of any size.

Each iteration hooks every node to its smallest neighbour, shortcuts the parent pointers and moves the remaining
edges to the parents, as in Liu and Tarjan, "Simple concurrent labeling algorithms for connected components"
(2019). The edge count never increases, and the number of iterations is logarithmic in the component size.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import find_hot_keys, salted_join
from lapsewatch.session import stored


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` must have ``node`` and ``peer`` columns of any orderable type.
    """
    edges = _canonicalize_edges(input_edges, F.col("node"), F.col("peer"))
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(
            edges.select(F.explode(F.array("node", "peer")).alias("end")), ["end"]
        )
        parents = edges.groupBy("node").agg(F.min("peer").alias("parent"))
        joined_df = salted_join(edges, parents, ["node"], ["peer"], "inner", hot_keys)
        joined_df = salted_join(
            joined_df,
            parents.toDF("peer", "peer_parent"),
            ["peer"],
            ["node"],
            "left",
            hot_keys,
        )
        new_src = F.when(F.col("peer") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = _canonicalize_edges(
            joined_df, new_src, F.coalesce("peer_parent", "peer")
        )
    return edges.toDF("node", "root")


def merge_local_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of ``left`` and ``right`` in the label array ``roots``, using task-local union-find."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("peer")
    )
    # A checkpoint would retain Spark's size estimate, which is cubed on each iteration and would stall query planning.
    return stored(edges.where(F.col("node") != F.col("peer")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "peer")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.where("side = 0 AND degree > 1").count() == 0
