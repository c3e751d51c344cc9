"""Distributed connected components for graphs that need not fit in a single task or on the driver.

Each node takes its smallest neighbour as its parent and then shortcuts to its grandparent, while other edges move
to the parents of their endpoints (Liu and Tarjan, 2019). This takes O(log² n) iterations and never adds an edge.
Between iterations, each task contracts the edges in its partition with union-find.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from liftwright.llm.arrays import gathered
from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.joins import skew_aware_join, measure_size_bytes

_UNION_FIND_BYTES = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``edges`` has two columns of the same numeric, string or binary type. Edges are undirected, and duplicates and
    edges with a null endpoint are ignored. The smallest node of each component has no row in the output.
    """
    edges = checkpoint(edges.toDF("node", "component").dropna())
    # Larger partitions contract more edges locally, so coalesce as far as possible while keeping all cores busy.
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        measure_size_bytes(edges) // _UNION_FIND_BYTES,
    )
    stars = _contract_local_components(edges.coalesce(n_partitions))
    while not (
        internal_nodes := checkpoint(_find_internal_nodes(stars).coalesce(n_partitions))
    ).isEmpty():
        stars = _contract_local_components(
            _link_to_grandparents(stars, internal_nodes).coalesce(n_partitions)
        )
    return checkpoint(stars.distinct().coalesce(n_partitions))


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left`` and ``right`` pair and return the smallest member of each node's set."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with edges from each node to its smallest locally reachable node."""
    node_type = edges.schema[0].dataType.simpleString()
    return checkpoint(
        edges.mapInArrow(_build_local_stars, f"node {node_type}, component {node_type}")
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in gathered(batches, _UNION_FIND_BYTES):
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        roots = union_find(
            len(nodes),
            *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in batch.columns),
        )
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "component": nodes.take(roots[children])}
        )


def _find_internal_nodes(stars: DataFrame) -> DataFrame:
    """Find nodes with a smaller neighbour and at least one other. If none remain, every component is a star."""
    endpoints = stars.union(stars.select("component", lit(None)))
    smaller_neighbour = col("component")
    has_others = (F.max(smaller_neighbour) > F.min(smaller_neighbour)) | bool_or(
        smaller_neighbour.isNull()
    )
    nodes = endpoints.groupBy("node").agg(
        F.min(smaller_neighbour).alias("parent"), has_others.alias("has_others")
    )
    return nodes.filter(col("parent").isNotNull() & col("has_others")).drop(
        "has_others"
    )


def _link_to_grandparents(stars: DataFrame, internal_nodes: DataFrame) -> DataFrame:
    edges = skew_aware_join(
        stars, internal_nodes, "node", spread="component", how="left"
    )
    edges = skew_aware_join(
        edges,
        internal_nodes.toDF("component", "grandparent"),
        "component",
        spread="node",
        how="left",
    )
    is_non_tree_edge = col("parent") != col("component")
    return edges.select(
        when(is_non_tree_edge, col("parent")).otherwise(col("node")).alias("node"),
        coalesce("grandparent", "component").alias("component"),
    )
