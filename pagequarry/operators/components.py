"""Connected components of a graph given as an edge list of (node, other)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry import limits
from pagequarry.operators.arrays import rebatch
from pagequarry.operators.joins import lookup_join
from pagequarry.runtime import materialize_table, ship_package

EDGE_SCHEMA = "node bigint, other bigint"


class SpanningForest:
    """Union-find over the nodes in one task. Reduces any number of input edges to at most one edge per node."""

    def __init__(self, *ids: np.ndarray):
        self._nodes = np.unique(np.concatenate(ids))
        self._roots = np.arange(len(self._nodes))

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Map node ids to the indices that ``connect`` expects."""
        return np.searchsorted(self._nodes, ids)

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of nodes, given as indices from ``places``."""
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.Table:
        """Return an edge from each non-root node to its root, the smallest node in its component."""
        is_non_root = self._roots != np.arange(len(self._nodes))
        return pa.table(
            {
                "node": self._nodes[is_non_root],
                "other": self._nodes[self._roots[is_non_root]],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest node in its connected component.

    A graph that fits within ``limits.LOCAL_EDGES`` is solved in a single task. A larger one is reduced by alternating
    large-star and small-star steps (Kiveris et al., 2014); the number of rounds grows logarithmically with its size.
    """
    ship_package(edges.sparkSession)
    max_local_edges = limits.LOCAL_EDGES.of(edges)

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, max_local_edges):
            endpoints = [block[name].to_numpy() for name in ("node", "other")]
            forest = SpanningForest(*endpoints)
            forest.connect(*map(forest.places, endpoints))
            yield from forest.links().to_batches()

    previous_state = None
    while True:
        edges = materialize_table(_canonicalize_edges(edges))
        state = edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "other"))
        ).collect()[0]
        if state == previous_state:
            return edges.toDF("node", "root")
        if state[0] <= max_local_edges:
            return (
                edges.coalesce(1)
                .mapInArrow(find_local_components, EDGE_SCHEMA)
                .toDF("node", "root")
            )
        previous_state = state
        edges = _small_star(materialize_table(_canonicalize_edges(_large_star(edges))))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    endpoints = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame, canonical_edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each edge's node and its neighbours. The lookup join salts high-degree nodes."""
    min_neighbours = canonical_edges.groupBy("node").agg(F.min("other").alias("least"))
    return lookup_join(edges, min_neighbours, "node", "left").withColumn(
        "least", F.coalesce("least", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    return (
        _with_min_neighbour(reversed_edges, edges)
        .select("other", "least")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    return (
        _with_min_neighbour(edges, edges)
        .select(F.explode(F.array("node", "other")), "least")
        .toDF("node", "other")
    )
