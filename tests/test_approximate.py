"""Check the guarantees of approximate jobs against brute-force NumPy reference implementations."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pagequarry.operators.arrays import matrix_to_list_array, to_matrix
from pagequarry.operators.cells import train_cells
from pagequarry.operators.requests import to_search_queries
from pagequarry.queries.shared_sql import STORED_VECTORS, VALID_QUESTIONS
from pagequarry.schemas import INDEX_VECTORS, QUESTIONS
from tests.support import pairwise_squared_distances, data_folder, sorted_rows, run_sql


@dataclass
class GroundTruth:
    folder: str
    ids: np.ndarray
    vectors: np.ndarray
    query_ids: np.ndarray
    depths: np.ndarray
    queries: np.ndarray


@pytest.fixture(scope="module", params=["sample", "awkward"])
def truth(request, awkward) -> GroundTruth:
    data_dir = awkward if request.param == "awkward" else data_folder("sf0.01")
    corpus = run_sql(
        data_dir, f"select distinct * from {STORED_VECTORS} order by chunk_int_id"
    )
    questions = run_sql(
        data_dir,
        f"select query_id, top_k, embedding from {VALID_QUESTIONS} order by query_id",
    )
    query_columns = [questions[name].to_numpy() for name in ("query_id", "top_k")]
    ids = corpus["chunk_int_id"].to_numpy()
    vectors = to_matrix(corpus["embedding"])
    return GroundTruth(
        data_dir, ids, vectors, *query_columns, to_matrix(questions["embedding"])
    )


def compute_centroids(vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return np.array(
        [
            vectors[cells == cell].mean(axis=0, dtype=np.float64)
            for cell in range(cells.max() + 1)
        ]
    )


def assert_valid_cells(
    vectors: np.ndarray, assignments: pa.Table, n_cells: int
) -> None:
    assignments = assignments.sort_by("chunk_int_id")
    cells = assignments["cell"].to_numpy()
    _, unique_indices, inverse_indices = np.unique(
        vectors + 0.0, axis=0, return_index=True, return_inverse=True
    )
    assert set(cells) == set(range(min(n_cells, len(unique_indices))))
    assert (cells == cells[unique_indices][inverse_indices]).all()

    distances = pairwise_squared_distances(vectors, compute_centroids(vectors, cells))
    assigned_distances = distances[np.arange(len(cells)), cells]
    assert assignments["distance"].to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert distances.min(axis=1).sum() >= 0.99 * assigned_distances.sum()
    initial_cells = pairwise_squared_distances(
        vectors, vectors[np.sort(unique_indices)[:n_cells]]
    ).argmin(axis=1)
    assert (
        assigned_distances.sum()
        <= (
            (vectors - compute_centroids(vectors, initial_cells)[initial_cells]) ** 2
        ).sum()
        + 1e-9
    )


def validate_and_compute_recall(
    hits,
    query_ids: np.ndarray,
    top_ks: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
) -> float:
    """Assert that each query's hits are complete, sorted and correctly scored, and return the mean recall."""
    hits_by_query, recalls = {}, []
    for query_id, rank, chunk_id, score in sorted_rows(hits):
        hits_by_query.setdefault(query_id, []).append((score, chunk_id))
        assert rank == len(hits_by_query[query_id])
    assert list(hits_by_query) == query_ids.tolist()
    for query_hits, top_k, exact_distances in zip(
        hits_by_query.values(), top_ks, distances
    ):
        scores, chunk_ids = map(np.array, zip(*query_hits))
        assert query_hits == sorted(set(query_hits)) and len(query_hits) == min(
            top_k, np.isfinite(exact_distances).sum()
        )
        assert scores == pytest.approx(
            exact_distances[np.searchsorted(ids, chunk_ids)], abs=1e-12
        )
        recalls.append(np.mean(scores <= np.sort(exact_distances)[len(query_hits) - 1]))
    return float(np.mean(recalls))


def search_recall(hits, truth: GroundTruth) -> float:
    return validate_and_compute_recall(
        hits,
        truth.query_ids,
        truth.depths,
        pairwise_squared_distances(truth.queries, truth.vectors),
        truth.ids,
    )


@pytest.mark.parametrize(
    "values",
    [[0, 1, 19, 0.4, 0.4, 9.9, 10.1, 10.1, 10.1], [5] * 8 + [7]],
    ids=["a cell loses all its vectors", "fewer distinct vectors than cells"],
)
def test_train_cells_produces_no_empty_cells(spark, values):
    vectors = np.array(values, np.float32)[:, None]
    vectors_df = spark.createDataFrame(
        pa.table(
            {
                "chunk_int_id": range(len(values)),
                "embedding": matrix_to_list_array(vectors),
            }
        )
    )
    assert_valid_cells(
        vectors, train_cells(vectors_df.coalesce(2), dimension=1)[0].toArrow(), 3
    )
