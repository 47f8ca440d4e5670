import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from pagequarry import limits
from pagequarry.operators import shortlist
from pagequarry.operators.arrays import matrix_to_list_array, rebatch
from pagequarry.operators.distances import Distances
from pagequarry.operators.knn import NearestKernel, nearest
from pagequarry.operators.results import attach_metadata
from pagequarry.operators.shortlist import round_half_up
from tests.support import pairwise_squared_distances, physical_plan, sorted_rows
from tests.support import settings as session_settings


def tables(
    queries: np.ndarray, top_ks, corpus: np.ndarray, ids=None, **labels
) -> tuple[pa.Table, pa.Table]:
    ids = np.arange(len(corpus))[::-1] - len(corpus) // 2 if ids is None else ids
    return (
        pa.table(
            {
                "query_id": np.arange(len(queries)),
                "top_k": top_ks,
                "embedding": matrix_to_list_array(queries),
            }
        ),
        pa.table(
            {"chunk_int_id": ids, **labels, "embedding": matrix_to_list_array(corpus)}
        ),
    )


def brute_force_search(
    queries: pa.Table, corpus: pa.Table, decimals=None, one_per=None, allowed=None
) -> list[tuple]:
    scores = round_half_up(
        pairwise_squared_distances(
            queries["embedding"].to_pylist(), corpus["embedding"].to_pylist()
        ),
        decimals,
    )
    ids, hits = corpus["chunk_int_id"].to_pylist(), []
    group_keys = corpus[one_per].to_pylist() if one_per else range(len(ids))
    for query_id, top_k in enumerate(queries["top_k"].to_pylist()):
        best_by_group = {}
        for score, chunk_int_id, row in sorted(
            zip(scores[query_id], ids, range(len(ids)))
        ):
            if allowed is None or allowed[query_id, row]:
                best_by_group.setdefault(group_keys[row], (chunk_int_id, score))
        hits += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(list(best_by_group.values())[:top_k], 1)
        ]
    return hits


def run_kernel(
    kernel: NearestKernel, queries: pa.Table, corpus: pa.Table, block_rows: int
) -> list[tuple]:
    query_block_pairs = (
        (np.arange(queries.num_rows), block)
        for block in rebatch(corpus.to_batches(), block_rows)
    )
    partial_results = list(kernel(queries, query_block_pairs))
    return sorted_rows(
        pa.concat_tables(partial_results), "query_id", "chunk_int_id", "score"
    )


def same_parity(queries: pa.Table, labels: pa.Table) -> np.ndarray:
    return (
        queries["query_id"].to_numpy()[:, None] % 2
        == labels["chunk_int_id"].to_numpy() % 2
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    dimension=st.sampled_from([1, 2, 40]),
    scale=st.sampled_from([1e-30, 1e-4, 1.0, 1e25]),
    offset=st.sampled_from([0.0, 1e5]),
    noise=st.sampled_from([0.0, 1e-7, 1.0]),
    block_rows=st.sampled_from([7, 100, 1000]),
    decimals=st.sampled_from([None, 6]),
    one_per=st.sampled_from([None, "source"]),
    filtered=st.booleans(),
)
def test_kernel_matches_brute_force_with_ties_duplicates_and_extreme_values(
    seed, dimension, scale, offset, noise, block_rows, decimals, one_per, filtered
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-1, 2, (306, dimension)) + noise * rng.normal(
        size=(306, dimension)
    )
    points[rng.random(306) < 0.34] = points[0]
    points = ((points + offset) * scale).astype(np.float32)
    ids = rng.permutation(300) - 150
    sources = rng.zipf(1.3, 300).astype(str)
    queries, corpus = tables(
        points[:6], [1, 2, 3, 5, 70, 2**31], points[6:], ids, source=sources
    )
    kernel = NearestKernel(
        ["chunk_int_id", "source"],
        decimals,
        one_per,
        eligible=same_parity if filtered else None,
    )
    expected = brute_force_search(
        queries,
        corpus,
        decimals,
        one_per,
        same_parity(queries, corpus) if filtered else None,
    )
    assert run_kernel(kernel, queries, corpus, block_rows) == sorted(
        (query_id, *hit) for query_id, _, *hit in expected
    )


def test_round_half_up_tolerates_floating_point_summation_error():
    midpoint = 0.0890625
    scores = np.array(
        [
            np.nextafter(midpoint, 0),
            midpoint,
            np.nextafter(midpoint, 1),
            midpoint - 1e-12,
        ]
    )
    assert round_half_up(scores, 6).tolist() == [0.089063, 0.089063, 0.089063, 0.089062]


@pytest.mark.parametrize("noise, decimals", [(0, None), (1e-7, None), (1e-7, 6)])
def test_kernel_skips_exact_distances_for_most_duplicates_and_near_duplicates(
    monkeypatch, noise, decimals
):
    pair_counts, original_exact = [], Distances.exact
    monkeypatch.setattr(
        Distances,
        "exact",
        lambda self, *pairs: pair_counts.append(len(pairs[0]))
        or original_exact(self, *pairs),
    )
    rng = np.random.default_rng(5)
    query_vectors = rng.normal(size=(50, 40)) / 6
    duplicates = 0.16 + noise * rng.normal(size=(5000, 40))
    queries, corpus = tables(
        query_vectors.astype(np.float32), [3] * 50, duplicates.astype(np.float32)
    )
    hits = run_kernel(NearestKernel(["chunk_int_id"], decimals), queries, corpus, 5000)
    assert hits == sorted(
        (query_id, *hit)
        for query_id, _, *hit in brute_force_search(queries, corpus, decimals)
    )
    assert sum(pair_counts) == 150


def test_large_shortlists_flush_early_without_losing_top_k_hits(monkeypatch):
    monkeypatch.setattr(shortlist, "MOST_ROWS", 10)
    points = np.random.default_rng(0).normal(size=(203, 3)).astype(np.float32)
    queries, corpus = tables(points[:3], [4, 20, 1000], points[3:])
    emitted = run_kernel(NearestKernel(["chunk_int_id"]), queries, corpus, 30)
    assert len(set(emitted)) == len(emitted)
    assert set(emitted) >= {
        (query_id, *hit) for query_id, _, *hit in brute_force_search(queries, corpus)
    }


@pytest.fixture(scope="module")
def skewed() -> tuple[pa.Table, pa.Table]:
    """Return skewed query and corpus tables with many tied distances.

    A third of the corpus rows are duplicates of one row, and a third of the queries use that row's vector.
    """
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (700, 5)).astype(np.float32)
    points[::3] = points[0]
    ids = np.where(np.arange(100, 700) % 3 == 0, -1, rng.permutation(600) * 2 - 600)
    top_ks = rng.choice([1, 5, 250, 2**31 - 1], 100)
    return tables(
        points[:100], top_ks, points[100:], ids, source=(ids % 17).astype(str)
    )


@pytest.mark.parametrize("one_per", [None, "source"])
def test_both_plans_match_brute_force(spark, either_plan, skewed, one_per):
    queries, corpus = skewed
    hits_df = nearest(
        spark.createDataFrame(queries),
        spark.createDataFrame(corpus).repartition(3),
        one_per=one_per,
    )
    assert sorted_rows(hits_df.drop("source")) == brute_force_search(
        queries, corpus, one_per=one_per
    )


def test_routed_query_searches_only_its_assigned_cells(spark, either_plan, skewed):
    queries, corpus = skewed
    cells = np.minimum(corpus["chunk_int_id"].to_numpy() % 7, 3)
    routes = [
        [[3], [0, 3], [1, 99], [99], []][query_id % 5]
        for query_id in range(queries.num_rows)
    ]
    routed_df = spark.createDataFrame(queries.append_column("cells", pa.array(routes)))
    hits_df = nearest(
        routed_df, spark.createDataFrame(corpus.append_column("cell", [cells]))
    )
    allowed = np.array([np.isin(cells, route) for route in routes])
    assert sorted_rows(hits_df.drop("source")) == brute_force_search(
        queries, corpus, allowed=allowed
    )


def test_broadcast_plan_does_not_shuffle_corpus(spark, skewed):
    plan = physical_plan(nearest(*map(spark.createDataFrame, skewed)))
    assert "Exchange" not in plan.partition("MapInArrow")[2]
    assert "Join" not in plan and "Cartesian" not in plan


def test_tiled_plan_shuffles_only_tile_ids_and_shortlists(spark, skewed):
    with session_settings(
        spark, {limits.BROADCAST_BYTES.key: 0, limits.TILE_ROWS.key: 1000}
    ):
        plan = physical_plan(nearest(*map(spark.createDataFrame, skewed)))
    assert [part.count(" Exchange ") for part in plan.split("MapInArrow")] == [1, 1]
    assert (
        "embedding" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )


def test_hit_without_metadata_is_dropped_without_renumbering_ranks(spark):
    points = np.array([[0, 0], [1, 0], [1, 1], [2, 0], [0, 2], [3, 4]], np.float32)
    queries, corpus = map(
        spark.createDataFrame, tables(points[:1], [4], points, [10, -7, 20, 30, 40, 50])
    )
    metadata_df = corpus.filter("chunk_int_id <> 20").selectExpr(
        "chunk_int_id", "'text' as content", "'a.pdf' as source"
    )
    results_df = attach_metadata(nearest(queries, corpus), metadata_df)
    assert sorted_rows(results_df, "rank", "chunk_int_id", "score") == [
        (1, 10, 0),
        (2, -7, 1),
        (4, 30, 4),
    ]


def test_dimension_mismatch_raises(spark):
    queries, corpus = tables(
        np.zeros((1, 3), np.float32), [1], np.zeros((2, 2), np.float32)
    )
    with pytest.raises(PythonException, match="dimension 3, but the corpus has 2"):
        nearest(spark.createDataFrame(queries), spark.createDataFrame(corpus)).collect()
