"""Shared helpers for both vector search methods: input validation, exact scoring, and top-k selection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagequarry.llm.texts import from_bytes, concat_ranges

QUERIES_PER_BATCH = 256

_VALUES_PER_BATCH = 1 << 21


def select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return (id, vector) for rows with a non-null id and a finite ``embedding``, keeping the minimum vector per id."""
    is_finite = F.forall(
        "embedding",
        lambda value: F.coalesce(
            F.abs(value.cast("double")) < float("inf"), F.lit(False)
        ),
    )
    valid_df = (
        df.select(F.col(id_column).cast("bigint").alias("id"), "embedding")
        .dropna()
        .filter(is_finite)
    )
    return valid_df.groupBy("id").agg(F.min("embedding").alias("vector"))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to at least ``dimension`` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def limit_duplicate_vectors(table: pa.Table, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` smallest ids for each distinct vector.

    The remaining duplicates lose the tie-break on id, so they cannot appear in the top ``max_copies`` results.
    """
    matrix = to_padded_matrix(table["vector"], 1)
    vectors = from_bytes(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).dictionary_encode()
    counts = np.bincount(vectors.indices)
    if counts.max(initial=0) <= max_copies:
        return table
    return table.take(
        np.lexsort((table["id"], vectors.indices))[
            concat_ranges(0, counts) < max_copies
        ]
    )


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs. Identical vector pairs produce exactly equal results."""
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products


class TopKAccumulator:
    """Tracks the k highest scores for each query in a batch, breaking ties by the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, dtype: np.dtype):
        self.query_ids, self._k = query_ids, k
        self._hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))
        self.kth_score = np.full(len(query_ids), -np.inf)

    def add(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = scores >= self.kth_score[query_indices]
        query_indices, ids, scores = (
            np.r_[old, new[is_candidate]]
            for old, new in zip(self._hits, (query_indices, ids, scores))
        )
        order = np.lexsort((ids, -scores, query_indices))
        rank = concat_ranges(1, np.bincount(query_indices))
        self._hits = tuple(
            values[order[rank <= self._k]] for values in (query_indices, ids, scores)
        )
        self.kth_score[query_indices[order[rank == self._k]]] = scores[
            order[rank == self._k]
        ]

    def to_batch(self) -> pa.RecordBatch:
        query_indices, ids, scores = self._hits
        return pa.record_batch(
            {"query_id": self.query_ids[query_indices], "vec_id": ids, "score": scores}
        )


def select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top k hits. Tasks prune locally before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
