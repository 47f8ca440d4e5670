"""Similarity self-joins for finding related documents and clustering paraphrased questions."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.vectors import fingerprint, is_valid_vector
from pagequarry.operators.arrays import to_matrix
from pagequarry.operators.blocks import BlockAssignments, scan_blocks
from pagequarry.operators.components import (
    EDGE_SCHEMA,
    SpanningForest,
    connected_components,
)
from pagequarry.operators.distances import (
    Distances,
    VectorMatrix,
    pair_distances,
    split_query_batches,
)
from pagequarry.operators.joins import lookup_join
from pagequarry.operators.knn import nearest
from pagequarry.operators.means import vector_means
from pagequarry.runtime import materialize
from pagequarry.schemas import DIMENSION
from pagequarry.sources.index import SearchIndex

# Questions whose vectors are within this distance are treated as paraphrases.
PARAPHRASE_DISTANCE = 0.25
_SCREEN_AXES, _ROWS_FOR_AXES = 24, 2048
# Above this fraction of candidate pairs, a full matrix product is cheaper than computing each distance separately.
_MAX_CANDIDATE_FRACTION = 0.01


def find_related_sources(index: SearchIndex, count: int = 5) -> DataFrame:
    """For each document, return the ``count`` other documents with the nearest mean vectors."""
    means = vector_means(index.live_chunks("source"), "source")
    documents = materialize(means.select("source", F.col("mean").alias("embedding")))
    queries = documents.select(
        F.col("source").alias("query_id"), F.lit(count).alias("top_k"), "embedding"
    )
    return nearest(queries, documents, decimals=6, skip_self=True).toDF(
        "source", "rank", "related_source", "score"
    )


def cluster_questions(
    questions: DataFrame,
    distance: float = PARAPHRASE_DISTANCE,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return (query_id, group_id, group_size), where a group is a connected component of pairs within ``distance``.

    Identical vectors are deduplicated first, and each task emits a spanning forest instead of all its close pairs, so
    a very frequent question, whether verbatim or paraphrased, produces no more rows than any other.
    """
    valid = questions.filter(
        F.col("query").isNotNull() & is_valid_vector("embedding", dimension)
    )
    valid = valid.select(
        "query_id", "embedding", fingerprint("embedding").alias("vector")
    )
    aggregations = [
        F.min("query_id").alias("node"),
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
    ]
    nodes = materialize(valid.groupBy("vector").agg(*aggregations))
    points = nodes.select(F.col("node").alias("query_id"), "embedding")
    roots = connected_components(
        scan_blocks(
            points, points, partial(_link_close_pairs, distance), EDGE_SCHEMA
        ).rows
    )

    grouped = nodes.join(roots, "node", "left").select(
        "vector", "copies", F.coalesce("root", "node").alias("group_id")
    )
    grouped = materialize(grouped)
    with_sizes = lookup_join(
        grouped,
        grouped.groupBy("group_id").agg(F.sum("copies").alias("group_size")),
        "group_id",
    )
    return lookup_join(valid.drop("embedding"), with_sizes, "vector").select(
        "query_id", "group_id", "group_size"
    )


def _link_close_pairs(
    distance: float, queries: pa.Table, visits: BlockAssignments
) -> Iterator[pa.Table]:
    query_vectors = VectorMatrix(to_matrix(queries["embedding"]))
    query_ids = queries["query_id"].to_numpy()
    axes = _principal_axes(query_vectors.values[:_ROWS_FOR_AXES])
    projected_queries = VectorMatrix(query_vectors.values @ axes)
    for slots, block in visits:
        block = block.sort_by("query_id")
        block_vectors = VectorMatrix(to_matrix(block["embedding"]))
        block_ids = block["query_id"].to_numpy()
        forest = SpanningForest(query_ids, block_ids)
        projected_block = VectorMatrix(block_vectors.values @ axes)
        query_indices = forest.places(query_ids)
        block_indices = forest.places(block_ids)
        for batch in split_query_batches(
            slots[np.argsort(query_ids[slots])], block.num_rows
        ):
            # Edges are undirected, so each batch only needs comparing with ids greater than its first.
            start = np.searchsorted(block_ids, query_ids[batch[0]], "right")
            if start < block.num_rows:
                higher_ids = slice(start, None)
                lower_bounds = Distances(
                    projected_queries.take(batch), projected_block.take(higher_ids)
                )
                rows, columns = _find_close_pairs(
                    query_vectors.take(batch),
                    block_vectors.take(higher_ids),
                    lower_bounds,
                    distance,
                )
                forest.connect(
                    query_indices[batch[rows]], block_indices[start + columns]
                )
        yield forest.links()


def _principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Return the top principal components as columns. Any orthonormal axes keep the prefilter exact."""
    centered = vectors - vectors.mean(axis=0, dtype=np.float64)
    return np.linalg.eigh(centered.T @ centered)[1][:, -_SCREEN_AXES:]


def _find_close_pairs(
    left: VectorMatrix, right: VectorMatrix, lower_bounds: Distances, distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs within ``distance``. Projected distances are lower bounds, so they safely prune most pairs."""
    tolerance = 1e-12 * (left.norms.max() + right.norms.max())
    rows, columns = lower_bounds.possibly_within(distance + tolerance)
    if len(rows) > _MAX_CANDIDATE_FRACTION * len(left.norms) * len(right.norms):
        return Distances(left, right).within(distance)
    is_close = pair_distances(left, rows, right, columns) <= distance
    return rows[is_close], columns[is_close]
