"""Check that a search's shuffle size and per-task memory stay bounded as the tables grow."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from pagequarry import limits
from pagequarry.operators import blocks, cells, distances
from pagequarry.operators.arrays import rebatch
from pagequarry.operators.knn import NearestKernel
from tests.support import pairwise_squared_distances, sorted_rows, settings
from tests.test_knn import brute_force_search, tables

LABEL_COLUMNS = ["chunk_int_id"]


def random_tables(
    top_ks: list[int], n_rows: int, dimension: int = 4
) -> tuple[pa.Table, pa.Table]:
    points = (
        np.random.default_rng(0)
        .normal(size=(len(top_ks) + n_rows, dimension))
        .astype(np.float32)
    )
    return tables(points[: len(top_ks)], top_ks, points[len(top_ks) :])


def measure_peak_memory(action) -> tuple:
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_candidate_count_does_not_grow_with_corpus_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    queries, corpus = random_tables([3] * 20, 100 * cores)
    queries_df = spark.createDataFrame(queries)
    corpus_df = spark.createDataFrame(corpus)
    with settings(spark, {limits.BROADCAST_BYTES.key: 0, limits.TILE_ROWS.key: 20}):
        scan = blocks.scan_blocks(
            queries_df,
            corpus_df,
            NearestKernel(LABEL_COLUMNS),
            blocks.shortlist_schema(queries_df, corpus_df, LABEL_COLUMNS),
        )
    assert scan.rows.count() <= 3 * 20 * cores
    assert sorted_rows(
        scan.best(LABEL_COLUMNS), "query_id", "rank", *LABEL_COLUMNS, "score"
    ) == brute_force_search(queries, corpus)


def test_nearest_cells_batches_queries_when_probe_count_is_high():
    queries, centroids = random_tables([100] * 2000, 120)
    cell_table = centroids.rename_columns({"chunk_int_id": "cell"}).append_column(
        "size", [np.ones(120, np.int64)]
    )
    batches = list(
        cells._nearest_cells(
            cell_table,
            queries["embedding"].combine_chunks(),
            queries["top_k"].to_numpy(),
        )
    )
    assert max(len(batch.flatten()) for batch in batches) < 100_000
    cell_ids = pa.concat_arrays(batches).flatten().field("cell").to_pylist()
    assert cell_ids == [
        cell for _, _, cell, _ in brute_force_search(queries, centroids)
    ]


def test_large_top_k_reduces_queries_per_task(spark):
    def task_stats_kernel(queries, corpus_blocks):
        yield pa.table(
            {
                "hits": [pc.sum(queries["top_k"])],
                "rows": [sum(block.num_rows for _, block in corpus_blocks)],
            }
        )

    queries_df, corpus_df = map(spark.createDataFrame, random_tables([50] * 400, 60))
    with settings(spark, {limits.LIST_ROWS.key: 5000}):
        task_stats = sorted_rows(
            blocks.scan_blocks(
                queries_df.coalesce(1),
                corpus_df,
                task_stats_kernel,
                "hits long, rows long",
            ).rows
        )
    assert max(hits for hits, _ in task_stats) <= 5000
    assert sum(hits * rows for hits, rows in task_stats) == 50 * 400 * 60


def test_corpus_partition_is_decoded_incrementally(tmp_path):
    _, corpus = random_tables([1], 20_000, 384)
    pq.write_table(corpus, tmp_path / "band.parquet")
    baseline_bytes = pa.total_allocated_bytes()
    batches = blocks._read_band(tmp_path.as_uri(), "band.parquet")
    row_counts, allocated_bytes = zip(
        *(
            (len(batch), pa.total_allocated_bytes() - baseline_bytes)
            for batch in batches
        )
    )
    assert max(allocated_bytes) < corpus.nbytes / 3
    assert sum(row_counts) == corpus.num_rows


def test_batched_row_distances_does_not_copy_input():
    left, right = (
        np.random.default_rng(0).normal(size=(2, 10_000, 384)).astype(np.float32)
    )
    scores, peak_bytes = measure_peak_memory(
        lambda: distances._batched_row_distances(left, right)
    )
    assert peak_bytes < left.nbytes / 10
    assert np.array_equal(scores, distances.row_distances(left, right))


def test_tight_cutoffs_skip_upper_bound_pruning(monkeypatch):
    points = np.random.default_rng(0).normal(size=(510, 384)).astype(np.float32)
    exact_distances = pairwise_squared_distances(points[:10], points[10:])
    cutoffs = np.r_[np.sort(exact_distances[0])[4], np.zeros(9)]
    monkeypatch.delattr(distances.Distances, "_upper")
    approx_distances = distances.Distances(
        distances.VectorMatrix(points[:10]), distances.VectorMatrix(points[10:])
    )
    candidates = set(
        zip(*approx_distances.contenders(np.ones(10, np.int64), cutoffs, None))
    )
    assert (
        candidates >= set(zip(*np.nonzero(exact_distances <= cutoffs[:, None])))
        and len(candidates) <= 10
    )


def test_scan_releases_arrow_memory_on_completion(monkeypatch):
    (queries, corpus), pool = random_tables([3] * 5, 50), Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert (
        sum(
            map(
                len,
                blocks._run_kernel(
                    NearestKernel(LABEL_COLUMNS), queries, [corpus.to_batches()]
                ),
            )
        )
        == 15
    )
    pool.release_unused.assert_called()


def test_long_texts_reduce_rows_per_block():
    texts = pa.table({"text": [f"{i:>20000}" for i in range(2000)]})
    output_blocks = list(
        blocks._run_kernel(
            lambda _, corpus_blocks: (block for _, block in corpus_blocks),
            texts[:1],
            [texts.to_batches(700)],
        )
    )
    assert max(block.nbytes for block in output_blocks) < texts.nbytes / 4
    assert pa.Table.from_batches(output_blocks).equals(texts)
    assert len(list(rebatch(texts.to_batches(700), 2000))) == 1
