"""Check that candidate pruning skips most distance computations in a long scan without changing the results."""

import numpy as np
import pytest

from pagequarry.operators import distances, knn, screens
from pagequarry.operators.distances import Distances, VectorMatrix, row_distances
from pagequarry.operators.screens import CandidatePruner
from pagequarry.operators.shortlist import round_half_up
from tests.test_knn import run_kernel, tables

DIMENSION = 64


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return (points / np.maximum(np.linalg.norm(points, axis=1), 1e-9)[:, None]).astype(
        np.float32
    )


def model_vectors(count: int) -> np.ndarray:
    """Generate vectors whose variance decays across principal components, like a trained model's embeddings."""
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(DIMENSION, DIMENSION))
    ).Q
    return l2_normalize(
        np.random.default_rng(count).normal(size=(count, DIMENSION))
        * 0.85 ** np.arange(DIMENSION)
        @ rotation
    )


def word_counts(count: int) -> np.ndarray:
    """Generate normalized sparse vectors of signed counts. Every 500th vector is zero, to simulate empty text."""
    rng = np.random.default_rng(count)
    counts = rng.choice(
        [-2, -1, 0, 1, 2], (count, DIMENSION), p=[0.005, 0.06, 0.87, 0.06, 0.005]
    )
    counts[::500] = 0
    return l2_normalize(counts)


def check_scan_and_get_matmul_fraction(
    monkeypatch, queries: np.ndarray, corpus: np.ndarray, decimals: int | None = None
) -> float:
    """Assert that a scan matches brute force and return the fraction of pairs computed by the full matmul."""
    pair_counts = []
    top_ks = np.resize([1, 3, 5], len(queries))

    def distances_spy(left: VectorMatrix, right: VectorMatrix) -> Distances:
        pair_counts.append(len(left.norms) * len(right.norms))
        return Distances(left, right)

    monkeypatch.setattr(knn, "Distances", distances_spy)
    kernel = knn.NearestKernel(["chunk_int_id"], decimals)
    expected = []
    for query_id, (vector, top_k) in enumerate(zip(queries, top_ks)):
        scores = round_half_up(row_distances(corpus, vector), decimals)
        expected += [
            (query_id, row, scores[row])
            for row in np.argsort(scores, kind="stable")[:top_k]
        ]
    assert run_kernel(
        kernel, *tables(queries, top_ks, corpus, np.arange(len(corpus))), 1000
    ) == sorted(expected)
    return sum(pair_counts) / len(queries) / len(corpus)


@pytest.mark.parametrize("vectors", [model_vectors, word_counts])
def test_long_scan_skips_full_matmul_for_most_pairs(monkeypatch, vectors):
    assert (
        check_scan_and_get_matmul_fraction(
            monkeypatch, vectors(700), vectors(8000), decimals=6
        )
        < 0.3
    )


@pytest.mark.parametrize("vectors", [model_vectors, word_counts])
@pytest.mark.parametrize("scale", [1e-30, 1e-9, 1.0, 1e12, 1e25])
@pytest.mark.parametrize("unevenness", [0.0, 0.002, 0.3])
def test_pruning_keeps_all_pairs_at_or_below_cutoff(vectors, scale, unevenness):
    rng = np.random.default_rng(1)
    queries, corpus = (
        (
            vectors(count)
            * scale
            * (1 + unevenness * rng.normal(size=(count, DIMENSION)))
        ).astype(np.float32)
        for count in (600, 1000)
    )
    corpus[:50] = queries[:50]
    exact_distances = np.array([row_distances(corpus, vector) for vector in queries])
    cutoffs = np.sort(exact_distances)[np.arange(600), np.arange(600) % 3]
    unpruned_queries, query_indices, corpus_indices = CandidatePruner(
        VectorMatrix(queries)
    ).sift(np.arange(600), VectorMatrix(corpus), cutoffs)
    candidate_mask = np.zeros(exact_distances.shape, bool)
    candidate_mask[unpruned_queries], candidate_mask[query_indices, corpus_indices] = (
        True,
        True,
    )
    assert (
        candidate_mask[exact_distances <= cutoffs[:, None]].all()
        and not np.isin(query_indices, unpruned_queries).any()
    )


def test_pairs_are_enumerated_only_for_queries_with_high_sum(monkeypatch):
    queries = word_counts(600)
    corpus = word_counts(1000)
    corpus = corpus[corpus.any(axis=1)]
    query_counts = []
    original_places = screens._places
    corpus[:10] = queries[1:11]
    monkeypatch.setattr(
        screens,
        "_places",
        lambda mask: query_counts.append(len(mask)) or original_places(mask),
    )
    _, query_indices, corpus_indices = CandidatePruner(VectorMatrix(queries)).sift(
        np.arange(600), VectorMatrix(corpus), np.full(600, 0.01)
    )
    assert set(zip(query_indices, corpus_indices)) >= set(zip(range(1, 11), range(10)))
    assert 10 <= sum(query_counts) < 60


def random_decaying_vectors(count: int, decay: float) -> np.ndarray:
    return l2_normalize(
        np.random.default_rng(count).normal(size=(count, DIMENSION))
        * decay ** np.arange(DIMENSION)
    )


def test_slow_variance_decay_uses_more_pca_components_instead_of_full_matmul(
    monkeypatch,
):
    assert (
        check_scan_and_get_matmul_fraction(
            monkeypatch,
            random_decaying_vectors(700, 0.955),
            random_decaying_vectors(8000, 0.955),
        )
        < 0.3
    )


def test_fast_variance_decay_uses_fewer_pca_components(monkeypatch):
    levels = []
    original_candidates = screens.PcaBound.candidates

    def candidates_spy(bound, slots: np.ndarray, level: int):
        levels.extend([level] * len(slots))
        return original_candidates(bound, slots, level)

    monkeypatch.setattr(screens.PcaBound, "candidates", candidates_spy)
    assert (
        check_scan_and_get_matmul_fraction(
            monkeypatch,
            random_decaying_vectors(700, 0.5),
            random_decaying_vectors(12_000, 0.5),
        )
        < 0.3
    )
    assert screens.PcaBound.costs[levels[-700:]].mean() < 1 / 6


def test_distinct_vectors_with_equal_norms_skip_bytewise_comparison(monkeypatch):
    corpus = (
        np.random.default_rng(0)
        .choice([-0.125, 0.125], (1000, DIMENSION))
        .astype(np.float32)
    )
    monkeypatch.delattr(distances, "value_codes")
    assert (
        distances.DuplicateVectors.among(
            VectorMatrix(corpus),
            tables(corpus[:1], [1], corpus)[1].select(["chunk_int_id"]),
        )
        is None
    )
