"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.steps import Materializer, aggregate_for_skew_join
from millrace.llm.tasks import ship_library
from millrace.operators.combine import aggregate


def component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``id`` and ``root``, the minimum id in its component, for every non-root node.

    ``edges`` has the same two columns, with each edge pointing from a larger id to a smaller one.
    The number of iterations is logarithmic in the longest path. Adjacency lists are never
    collected: each step is a partial aggregation and a join that Spark can split on a skewed key.
    """
    ship_library(edges.sparkSession)
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_contract, "id long, root long")
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` of an in-memory graph to their component's minimum node."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with one star per local component to reduce iterations."""
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        ids, indices = np.unique(endpoints, return_inverse=True)
        roots = ids[local_roots(*np.split(indices, 2), len(ids))]
        yield pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("id", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "id", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return edges.join(_min_neighbours(edges), "id").selectExpr(
        "if(root = lowest, id, root) AS id", "lowest AS root"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["id"], {"lowest": "min(root)"})


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, id, true, root, false) AS (node, is_leaf)")
    nodes = aggregate(
        endpoints, ["node"], {"is_leaf": "any(is_leaf)", "edges": "count(*)"}
    )
    return nodes.filter("is_leaf AND edges > 1").isEmpty()
