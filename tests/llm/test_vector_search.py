import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagequarry.llm import queries
from pagequarry.llm.adaptive_scan import (
    ListScanner,
    build_rotated_index,
    iter_list_pages,
    nearest_neighbours,
)
from pagequarry.llm.va_file import VaPage, build_va_file, exact_top_k
from pagequarry.llm.vectors import TopKAccumulator, limit_duplicate_vectors
from tests.llm.samples import VECTORS_SCHEMA
from tests.support import LARGE_PLAN_CONF, data_folder, sorted_rows, settings

INVALID_VECTORS = [
    (None, [1.0] * 24),
    (2000, None),
    (2050, [1.0, None]),
    (2100, [math.nan] * 24),
    (2150, [-math.inf] * 24),
]


def random_vectors(count: int, dimension: int = 24) -> np.ndarray:
    """Generate random vectors in which every third vector is a duplicate of the first."""
    vectors = (
        np.random.default_rng(0).standard_normal((count, dimension)).astype(np.float32)
    )
    vectors[::3] = vectors[0]
    return vectors


def frame(spark, vectors: np.ndarray, *extra_rows: tuple):
    return spark.createDataFrame(
        [*enumerate(vectors.tolist()), *extra_rows], VECTORS_SCHEMA
    ).coalesce(3)


def as_queries(vectors_df):
    return vectors_df.withColumnRenamed("vec_id", "query_id")


def brute_force_search(
    vectors: np.ndarray, k: int = 5, every: int = 50, skip_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), every):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id or not skip_own
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)


def assert_high_recall(hits: list[tuple], vectors: np.ndarray) -> None:
    unit_vectors = l2_normalize(vectors)
    exact_hits = brute_force_search(unit_vectors)
    assert [row[:2] for row in hits] == [row[:2] for row in exact_hits]
    assert hits == sorted(hits, key=lambda row: (row[0], -row[3], row[2]))
    cosines = [
        unit_vectors[query_id] @ unit_vectors[vec_id] for query_id, _, vec_id, _ in hits
    ]
    assert [row[3] for row in hits] == pytest.approx(cosines, abs=1e-12)
    assert len(
        {row[::2] for row in hits} & {row[::2] for row in exact_hits}
    ) >= 0.9 * len(exact_hits)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("vectors")
    vectors = random_vectors(1500)
    df = frame(
        spark,
        vectors,
        *INVALID_VECTORS,
        (50, vectors[50].tolist()),
        (7, vectors[7].tolist()),
    )
    df = df.withColumns(
        {name: F.lit("x") for name in ("id", "vector", "score", "query_id")}
    )
    df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


def test_exact_search_matches_brute_force_with_ties_and_edge_case_rows(
    spark, odd_folder, either_plan
):
    fixed_point = np.floor(256 * random_vectors(1500).astype(np.float64)).astype(
        np.int64
    )
    assert sorted_rows(
        queries.top_inner_products(spark, odd_folder)
    ) == brute_force_search(fixed_point)


@pytest.mark.parametrize("bits", [1, 8])
def test_exact_float_search_matches_brute_force_regardless_of_quantization(spark, bits):
    vectors = random_vectors(400)
    hits = exact_top_k(
        as_queries(frame(spark, vectors)), build_va_file(frame(spark, vectors), bits), 3
    )
    assert sorted_rows(hits) == brute_force_search(
        vectors.astype(np.float64), 3, 1, skip_own=False
    )


def test_exact_search_reads_few_full_precision_vectors(spark):
    vectors = np.random.default_rng(1).standard_normal((9000, 24)).astype(np.float32)
    index = build_va_file(frame(spark, vectors))
    page = VaPage(index.rows.toArrow(), index.marks, 5, True)
    top_k = TopKAccumulator(np.arange(0, 9000, 500), 5, np.float64)
    page.search(vectors[::500].astype(np.float64), top_k)
    expected = brute_force_search(vectors.astype(np.float64), every=500)
    assert top_k.to_batch()["vec_id"].to_pylist() == [row[2] for row in expected]
    assert page.vectors_read < 0.01 * 18 * 9000


def test_approximate_search_handles_ties_and_edge_case_rows(spark, odd_folder):
    assert_high_recall(
        sorted_rows(queries.approximate_cosine_neighbours(spark, odd_folder)),
        random_vectors(1500),
    )


def test_approximate_search_meets_recall_target_on_sample_vectors(spark):
    vectors = (
        pq.read_table(f"{data_folder('sf0.1')}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    hits = queries.approximate_cosine_neighbours(spark, data_folder("sf0.1"))
    assert_high_recall(sorted_rows(hits), np.array(vectors))


def test_search_on_clustered_vectors_probes_few_lists_and_reads_few_dimensions(spark):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((30, 96))[np.arange(1800) % 30]
    vectors = (centroids + 0.4 * rng.standard_normal((1800, 96))).astype(np.float32)
    index = build_rotated_index(frame(spark, vectors))
    queries_df = as_queries(frame(spark, vectors)).filter("query_id % 50 = 0")
    hits = sorted_rows(nearest_neighbours(queries_df, index, 5, skip_own=True))
    assert_high_recall(hits, vectors)
    assert (
        sorted_rows(
            nearest_neighbours(
                queries_df.filter("query_id = 0"), index, 5, skip_own=True
            )
        )
        == hits[:5]
    )
    assert (
        index.sizes.sum() == 1800 and index.probes_for(0.98) <= len(index.centres) // 8
    )

    rows = index.rows.toArrow()
    probe_all_lists = {
        "query_id": rows["id"][:9],
        "least": [-(1 << 62)] * 9,
        "below": [1 << 62] * 9,
        "to_beat": [0.85] * 9,
    }
    scanner = ListScanner(
        pa.table(rows[:9].to_pydict() | probe_all_lists), index, 5, False, 16, 2.1
    )
    for list_id, page in iter_list_pages(rows, 96, 16):
        scanner.scan(list_id, page)
    assert scanner.pairs == 9 * 1800 and scanner.values_read < 0.3 * 96 * scanner.pairs


def test_approximate_hits_are_independent_of_plan_and_other_queries(spark):
    vectors = random_vectors(500, 48)
    index = build_rotated_index(frame(spark, vectors))
    queries_df = as_queries(frame(spark, vectors))
    # An epsilon this small prunes many true neighbours, and the pruning must be deterministic.
    hits = sorted_rows(nearest_neighbours(queries_df, index, 2, recall=1, epsilon=0.3))
    assert [row[2] for row in hits] != [
        row[2]
        for row in brute_force_search(l2_normalize(vectors), 2, 1, skip_own=False)
    ]
    with settings(spark, LARGE_PLAN_CONF):
        tiled_hits = nearest_neighbours(
            queries_df.filter("query_id < 100"), index, 2, recall=1, epsilon=0.3
        )
    assert sorted_rows(tiled_hits) == hits[:200]


def test_limit_duplicate_vectors_keeps_lowest_ids():
    table = pa.table(
        {
            "id": [9, 4, 7, 1, 8, 2],
            "vector": [[1.0], [1.0, 0.0], [2.0], [1.0], [], [1.0]],
        }
    )
    assert sorted(limit_duplicate_vectors(table, 2)["id"].to_pylist()) == [1, 2, 7, 8]


def test_handles_small_input_with_ragged_zero_and_large_magnitude_vectors(spark):
    df = spark.createDataFrame(
        [(0, [3.0, 4.0]), (1, [2.0]), (2, [0.0, 0.0]), (3, []), (4, [0.0, 2.0**120])],
        VECTORS_SCHEMA,
    )
    query_df = as_queries(df.filter("vec_id = 0"))
    expected = [(0, 1, 4, 2.0**122), (0, 2, 1, 6.0), (0, 3, 2, 0.0), (0, 4, 3, 0.0)]
    assert (
        sorted_rows(exact_top_k(query_df, build_va_file(df), 9, skip_own=True))
        == expected
    )
    cosine_hits = nearest_neighbours(
        query_df, build_rotated_index(df), 9, skip_own=True
    )
    assert sorted_rows(cosine_hits) == [(0, 1, 4, 0.8), (0, 2, 1, 0.6)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1e30]), (50, [math.nan])]])
def test_returns_no_rows_with_fewer_than_two_valid_vectors(spark, tmp_path, rows):
    spark.createDataFrame(rows, VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.top_inner_products(spark, str(tmp_path)).count() == 0
    assert queries.approximate_cosine_neighbours(spark, str(tmp_path)).count() == 0
