"""Exact top-k inner product search with a vector-approximation file, or VA-file (Weber, Schek and Blott, 1998).

Each component is quantized to a one-byte cell index. Scanning the cells gives lower and upper bounds on every
distance, here the negated inner product. Candidates are then scored exactly in order of their lower bounds, until the
next bound exceeds the distance of the kth result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pagequarry.llm.frames import add_columns, materialize_to_storage
from pagequarry.llm.texts import to_utf8_bytes, from_bytes, concat_ranges
from pagequarry.llm.vectors import (
    QUERIES_PER_BATCH,
    TopKAccumulator,
    limit_duplicate_vectors,
    inner_products,
    to_padded_matrix,
    select_top_k_hits,
    select_valid_vectors,
)
from pagequarry.operators.arrays import rebatch
from pagequarry.operators.blocks import BlockAssignments, scan_blocks

# Bounds are widened by this fraction of the maximum possible score, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class VaFile:
    """A VA-file index. ``rows`` holds (id, vector, cells); ``marks[dimension]`` holds that dimension's cell edges."""

    rows: DataFrame
    marks: np.ndarray
    score_type: str


def build_va_file(vectors: DataFrame, bits: int = 6) -> VaFile:
    """Index (vec_id, embedding) rows using ``2 ** bits`` approximate quantile cells per dimension, up to 256.

    Integer vectors are scored as 64-bit integers, others as doubles. Rows are dropped if the id or vector is null, a
    component is null or non-finite, or the squared norm would overflow the score type. Duplicate ids keep the
    lexicographically smallest vector, shorter vectors are zero-padded, and other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    score_type = (
        "bigint"
        if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )
    rows = materialize_to_storage(
        _filter_scorable_vectors(vectors, "vec_id", score_type)
    )
    quantiles = F.percentile_approx(
        "col", (np.arange(1, 1 << bits) / (1 << bits)).tolist(), 4 << bits
    )
    edges_expr = F.concat(F.array(F.min("col")), quantiles, F.array(F.max("col")))
    edges_by_dimension = sorted(
        rows.select(F.posexplode("vector")).groupBy("pos").agg(edges_expr).collect()
    )
    cell_edges = np.array(
        [edges for _, edges in edges_by_dimension] or [[0, 0]], np.float64
    )
    cell_edges[:, 0], cell_edges[:, -1] = np.minimum(cell_edges[:, 0], 0), np.maximum(
        cell_edges[:, -1], 0
    )

    def quantize(block: pa.RecordBatch) -> list:
        matrix = to_padded_matrix(block["vector"], len(cell_edges))
        cells = np.column_stack(
            [
                np.searchsorted(edges[1:-1], values)
                for edges, values in zip(cell_edges, matrix.T)
            ]
        )
        return [
            from_bytes(
                cells.astype(np.uint8).ravel(),
                np.arange(len(cells) + 1) * len(cell_edges),
            )
        ]

    return VaFile(
        materialize_to_storage(add_columns(rows, quantize, "cells binary", "vector")),
        cell_edges,
        score_type,
    )


def exact_top_k(
    queries: DataFrame, index: VaFile, k: int, skip_own: bool = False
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to k highest inner products of each (query_id, embedding) row.

    Ties are broken by the smaller vec_id. ``skip_own`` excludes matches whose vec_id equals the query_id. Queries are
    validated as in ``build_va_file``. If either input is empty, no rows are returned. The index is never shuffled.
    """
    cell_edges = index.marks

    def search_blocks(
        query_table: pa.Table, assigned_blocks: BlockAssignments
    ) -> Iterator[pa.Table]:
        query_batches = []
        for batch in rebatch(query_table.to_batches(), QUERIES_PER_BATCH):
            matrix = to_padded_matrix(batch["vector"], len(cell_edges))[
                :, : len(cell_edges)
            ]
            query_batches.append(
                (matrix, TopKAccumulator(batch["query_id"].to_numpy(), k, matrix.dtype))
            )
        for _, rows in assigned_blocks:
            page = VaPage(
                limit_duplicate_vectors(rows, k + skip_own), cell_edges, k, skip_own
            )
            for matrix, top_k in query_batches:
                page.search(matrix, top_k)
        yield pa.Table.from_batches([top_k.to_batch() for _, top_k in query_batches])

    valid_queries = materialize_to_storage(
        _filter_scorable_vectors(
            queries, "query_id", index.score_type
        ).withColumnRenamed("id", "query_id")
    )
    schema = f"query_id bigint, vec_id bigint, score {index.score_type}"
    return select_top_k_hits(
        scan_blocks(valid_queries, index.rows, search_blocks, schema).rows, k
    )


class VaPage:
    """A searchable block of VA-file rows. ``vectors_read`` counts the exact scores computed across its searches."""

    def __init__(self, rows: pa.Table, cell_edges: np.ndarray, k: int, skip_own: bool):
        self._k = k
        self._skip_own = skip_own
        self._ids = rows["id"].to_numpy()
        cells = to_utf8_bytes(rows["cells"].combine_chunks())[0].reshape(
            -1, len(cell_edges)
        )
        dimensions = np.arange(len(cell_edges))
        low = cell_edges[:, :-1][dimensions, cells]
        high = cell_edges[:, 1:][dimensions, cells]
        self._middles = (low + high) / 2
        self._reaches = (high - low) / 2 + _ROUNDING_TOLERANCE * np.abs(cell_edges).max(
            axis=1
        )
        self._vectors = to_padded_matrix(rows["vector"], len(cell_edges))
        self.vectors_read = 0

    def search(self, queries: np.ndarray, top_k: TopKAccumulator) -> None:
        """Update ``top_k`` with this block's hits, scoring candidates in rounds that double the search depth."""
        query_indices, rows, upper_bounds = self._scan(
            queries.astype(np.float64), top_k
        )
        rank, depth = concat_ranges(0, np.bincount(query_indices)), self._k
        while len(rows):
            in_round = rank < depth
            top_k.add(
                query_indices[in_round],
                self._ids[rows[in_round]],
                inner_products(
                    queries, query_indices[in_round], self._vectors, rows[in_round]
                ),
            )
            self.vectors_read += int(in_round.sum())
            is_pending, depth = (
                ~in_round & (upper_bounds >= top_k.kth_score[query_indices]),
                2 * depth,
            )
            query_indices, rows, upper_bounds, rank = (
                values[is_pending]
                for values in (query_indices, rows, upper_bounds, rank)
            )

    def _scan(
        self, queries: np.ndarray, top_k: TopKAccumulator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unpruned (query, row) candidates and their score upper bounds, sorted by query and descending bound."""
        approx_scores = queries @ self._middles.T
        error_bounds = np.abs(queries) @ self._reaches.T
        thresholds = top_k.kth_score
        if self._skip_own:
            approx_scores[top_k.query_ids[:, None] == self._ids] = -np.inf
        if len(self._ids) >= self._k:
            thresholds = np.maximum(
                thresholds,
                np.partition(approx_scores - error_bounds, -self._k, axis=1)[
                    :, -self._k
                ],
            )
        upper_bounds = approx_scores + error_bounds
        query_indices, rows = np.nonzero(
            (upper_bounds >= thresholds[:, None]) & (upper_bounds > -np.inf)
        )
        order = np.lexsort((-upper_bounds[query_indices, rows], query_indices))
        return (
            query_indices[order],
            rows[order],
            upper_bounds[query_indices, rows][order],
        )


def _filter_scorable_vectors(
    rows: DataFrame, id_column: str, score_type: str
) -> DataFrame:
    """Keep valid vectors whose norms are small enough that no inner product between them overflows."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    scorable_df = select_valid_vectors(rows, id_column).filter(
        squared_norm < (9e18 if score_type == "bigint" else 1e300)
    )
    return scorable_df.withColumn(
        "vector", F.col("vector").cast(f"array<{score_type}>")
    )
