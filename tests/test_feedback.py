"""Check that feedback search reruns only the queries that have not converged."""

import numpy as np
import pytest

from pagequarry.operators import search
from pagequarry.operators.knn import nearest
from pagequarry.sources.index import SearchIndex
from tests.support import pairwise_squared_distances, sorted_rows
from tests.test_knn import brute_force_search, tables


@pytest.mark.parametrize("passes, n_chunks", [(3, 300), (2, 2)])
def test_converged_queries_are_skipped_and_keep_full_results(
    spark, monkeypatch, passes, n_chunks
):
    points = (
        np.random.default_rng(0).integers(-4, 5, (60 + n_chunks, 5)).astype(np.float32)
    )
    query_vectors = points[:60]
    chunk_vectors = points[60:]
    top_ks = np.resize([1, 4, 9, 2**31 - 1], 60)
    refined_vectors = query_vectors
    neighbours_by_pass = []
    for _ in range(passes):
        neighbours_by_pass.append(
            np.sort(
                np.argsort(
                    pairwise_squared_distances(refined_vectors, chunk_vectors),
                    kind="stable",
                )[:, :4]
            )
        )
        refined_vectors = 0.5 * query_vectors + 0.5 * chunk_vectors[
            neighbours_by_pass[-1]
        ].mean(axis=1, dtype=np.float64)
    unconverged_counts = [
        (previous != current).any(axis=1).sum()
        for previous, current in zip(neighbours_by_pass, neighbours_by_pass[1:])
    ]

    query_counts = []
    monkeypatch.setattr(
        search,
        "nearest",
        lambda queries_df, live_vectors: query_counts.append(queries_df.count())
        or nearest(queries_df, live_vectors),
    )
    questions, vectors = map(
        spark.createDataFrame,
        tables(query_vectors, top_ks, chunk_vectors, np.arange(n_chunks)),
    )
    hits = search.feedback_search(
        questions, SearchIndex(vectors, vectors, 5, sound=True), passes
    )
    assert sorted_rows(hits) == brute_force_search(
        *tables(refined_vectors, top_ks, chunk_vectors, np.arange(n_chunks))
    )
    assert query_counts == [60, 60, *unconverged_counts] and query_counts[-1] < 30
