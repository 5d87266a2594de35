"""Connected components on 64-bit node IDs, using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sql import named_columns
from creditloom.llm.frames import with_group_minimum
from creditloom.sources.storage import Materialiser

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Union-find over the nodes of one batch, which reduces any number of edges to at most one per node."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.places = np.unique(nodes, return_inverse=True)
        self.roots = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self.places[left]
        right = self.places[right]
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its tree."""
        is_non_root = self.roots != np.arange(len(self.nodes))
        return pa.record_batch(
            {
                "node": self.nodes[is_non_root],
                "parent": self.nodes[self.roots[is_non_root]],
            }
        )


def connected_components(edges: DataFrame, store: Materialiser) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a node to a smaller parent.

    Root nodes have no output row. The edge count never grows, and high-degree nodes are salted to avoid skew.
    """
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(
            _small_star(_large_star(edges))
            .mapInArrow(_compress_paths, EDGE_SCHEMA)
            .distinct()
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (hub, spoke)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = with_group_minimum(
        _symmetrize_edges(edges), "hub", "spoke", "lowest"
    )
    return (
        neighbours_df.filter("spoke > hub")
        .selectExpr("spoke AS node", "least(hub, lowest) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its parents to the smallest of those parents."""
    parents_df = with_group_minimum(edges, "node", "parent", "lowest")
    return parents_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        union_find = UnionFind(
            np.concatenate([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        )
        union_find.link(
            np.arange(batch.num_rows), np.arange(batch.num_rows, 2 * batch.num_rows)
        )
        yield union_find.links()


def _is_star_forest(edges: DataFrame) -> bool:
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(*named_columns(n_links="count(*)", has_parent="bool_or(spoke < hub)"))
    )
    return degrees_df.filter("has_parent AND n_links > 1").isEmpty()
