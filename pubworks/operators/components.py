"""Compute connected components in few iterations, even for graphs with a large diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from pubworks.operators.joins import lookup
from pubworks.workspace import materialize


def with_component(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    output_col: str,
    chunk_edges: int = 1_000_000,
) -> DataFrame:
    """Add `output_col`, the smallest node in `node_col`'s component, given two-column `edges`."""
    roots = component_roots(edges, chunk_edges).toDF(node_col, output_col)
    return lookup(df, roots, [node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def component_roots(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Map each non-root node (`high`) to its root (`low`), the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until the edges form a star forest. Between iterations each task
    contracts its edges locally, `chunk_edges` at a time, which eliminates most iterations.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    while True:
        # Range partitioning co-locates a node's edges but still splits up high-degree nodes.
        partitioned = (
            edges.filter("high > low").distinct().repartitionByRange("low", "high")
        )
        edges = materialize(_contract_chunks(partitioned, chunk_edges))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run local union-find on the 2 x N `edges` and return each node's smallest connected index."""
    roots = roots.copy()
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    neighbour_edges = lookup(edges, min_neighbours, ["high"]).select("low", "lowest")
    return min_neighbours.union(neighbour_edges).toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _contract_chunks(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Replace each chunk of a partition's edges with a star forest that preserves connectivity."""

    def contract(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("high", "low") for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = merge_roots(np.arange(len(nodes)), edge_index)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                if sum(map(len, chunk)) >= chunk_edges:
                    yield contract(chunk)
                    chunk = []
        if chunk:
            yield contract(chunk)

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
