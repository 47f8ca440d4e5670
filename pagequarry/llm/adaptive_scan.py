"""Approximate cosine nearest neighbour search: inverted lists with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the first few dimensions of a difference vector give an unbiased estimate of its squared norm.
Each list is scanned one column block at a time, and a candidate is pruned as soon as a hypothesis test shows that its
partial distance is too large to beat the query's kth best hit. Only candidates that pass every test are scored exactly.

A query can probe thousands of lists, so it carries centroid similarity bounds instead of list ids, and the task that
holds a list determines which queries probe it. Rotated values are quantized to integers so that every task computes
exactly the same similarities and partial distances.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from pagequarry.llm.frames import (
    add_columns,
    repartition_evenly,
    map_blocks,
    shard_count,
    materialize_to_storage,
)
from pagequarry.llm.parcels import iter_key_slices
from pagequarry.llm.texts import changes, lengths_to_offsets
from pagequarry.llm.vectors import (
    QUERIES_PER_BATCH,
    TopKAccumulator,
    limit_duplicate_vectors,
    inner_products,
    to_padded_matrix,
    select_top_k_hits,
    select_valid_vectors,
)
from pagequarry.operators.arrays import matrix_to_list_array, rebatch, to_list_array
from pagequarry.operators.blocks import BlockAssignments, scan_blocks

_KMEANS_ITERATIONS = 10
_SAMPLE_ROWS_PER_LIST = 8
_MAX_CELLS = 256
_CALIBRATION_DEPTH = 10
_PAIRS_PER_BATCH = 1 << 22
_SCAN_ROWS = 1024
# Rows sampled from the nearest list, per requested hit, to set a query's initial score threshold.
_SEEDS_PER_HIT = 8
# While more than this fraction of pairs remains, a dense matrix product is cheaper than gathering individual pairs.
_DENSE_SHARE = 1 / 16
# Norm of a rotated vector. Keeps squared distances below 2 ** 24, where float32 represents integers exactly.
_QUANTIZATION_SCALE = 1 << 10
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class RotatedIndex:
    """An inverted file (IVF) index over randomly rotated vectors.

    ``rows`` holds (id, vector, list, cell, rotated), sorted by list. ``cells[list]`` groups neighbouring lists.
    ``recall[n - 1]`` is the measured fraction of true neighbours that lie in the n nearest lists.
    """

    rows: DataFrame | None
    rotation: np.ndarray
    centres: np.ndarray
    cells: np.ndarray
    sizes: np.ndarray
    recall: np.ndarray

    def probes_for(self, recall: float) -> int:
        """Return the minimum number of lists to probe to reach the target recall."""
        return min(int(np.searchsorted(self.recall, recall)) + 1, len(self.centres))

    def closeness(self, rotated: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        """Return each query's similarity to the centroids of ``list_ids``, with ties broken by list id."""
        return (rotated @ self.centres[list_ids].T).astype(np.int64) * len(
            self.centres
        ) - list_ids


def build_rotated_index(
    vectors: DataFrame,
    sample_values: int = 1 << 22,
    calibration_rows: int = 500,
    shard_values: int = 1 << 23,
) -> RotatedIndex:
    """Rotate all (vec_id, embedding) rows and assign each to the list of the nearest of about sqrt(rows) centroids.

    The centroids are fitted on a sample of at most ``sample_values`` values. Up to ``calibration_rows`` vectors are
    held out from that sample for one brute-force search of the whole index, which measures recall per probe count.
    Lists are written contiguously, in files of about ``shard_values`` values.

    Rows are dropped if the id or vector is null, the vector is zero, or a component is null or non-finite. Duplicate
    ids keep the minimum vector, shorter vectors are zero-padded, and other columns are ignored.
    """
    rows = materialize_to_storage(_filter_nonzero_vectors(vectors, "vec_id"))
    sc = vectors.sparkSession.sparkContext
    n_rows, dimension = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimension, dimension))
    )[0]
    sample_size = max(sample_values // dimension, 2)
    sample = (
        rows.withColumn("draw", _uniform_hash_from_id())
        .filter(F.col("draw") * n_rows < sample_size)
        .toArrow()
        .sort_by("draw")[:sample_size]
    )
    n_holdout = min(calibration_rows, len(sample) // 2)
    points = _rotate(sample["vector"][n_holdout:], rotation)
    centroids = _kmeans(points, math.isqrt(n_rows))
    cells = np.unique(
        _nearest_centroids(centroids, _kmeans(centroids, _MAX_CELLS)),
        return_inverse=True,
    )[1]
    centroids, cells = centroids[np.argsort(cells, kind="stable")], np.sort(cells)
    quantizer_bc = sc.broadcast((rotation, centroids))

    def assign_lists(batch: pa.RecordBatch) -> list:
        return [
            _nearest_centroids(
                _rotate(batch["vector"], quantizer_bc.value[0]), quantizer_bc.value[1]
            )
        ]

    def assign_cells_and_rotate(batch: pa.RecordBatch) -> list:
        return [
            cells[batch["list"].to_numpy()],
            matrix_to_list_array(_rotate(batch["vector"], quantizer_bc.value[0])),
        ]

    # A list too large for one file, e.g. one with many duplicate vectors, is split across several.
    list_weights = (
        np.bincount(_nearest_centroids(points, centroids), minlength=len(centroids)) + 1
    )
    position = (
        F.lit(lengths_to_offsets(list_weights))[F.col("list")]
        + _uniform_hash_from_id() * F.lit(list_weights)[F.col("list")]
    ) / list_weights.sum()
    n_shards = shard_count(rows, n_rows * dimension, shard_values)
    assigned_df = add_columns(rows, assign_lists, "list int", "vector")
    sharded_df = repartition_evenly(
        assigned_df.withColumn("shard", F.floor(position * n_shards).cast("int")),
        "shard",
        n_shards,
    ).drop("shard")
    rows = materialize_to_storage(
        add_columns(
            sharded_df.sortWithinPartitions("list"),
            assign_cells_and_rotate,
            "cell int, rotated array<smallint>",
            "vector",
        )
    )
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in rows.groupBy("list").count().collect():
        sizes[list_id] = size
    return RotatedIndex(
        rows,
        rotation,
        centroids,
        cells,
        sizes,
        _estimate_recall_curve(rows, sample[:n_holdout], rotation, centroids),
    )


def nearest_neighbours(
    queries: DataFrame,
    index: RotatedIndex,
    k: int,
    recall: float = 0.98,
    skip_own: bool = False,
    block_dimensions: int = 16,
    epsilon: float = 2.1,
) -> DataFrame:
    """Return up to k hits (query_id, rank, vec_id, score) by cosine similarity for each (query_id, embedding) row.

    Scores are exact doubles, and ties go to the smaller vec_id. A query probes the number of lists that reached
    ``recall`` at index build time, or more if those hold too few rows. Its hits are independent of other queries and
    of partitioning. ``epsilon`` is the margin of the pruning tests. ``skip_own`` excludes the row with the query's own
    id. Queries are validated as in ``build_rotated_index``, and the result is empty if either input is empty.
    """
    spark = queries.sparkSession
    index_bc = spark.sparkContext.broadcast(replace(index, rows=None))
    n_probes = index.probes_for(recall)

    def route_batch(batch: pa.RecordBatch) -> Iterator[list]:
        step = max(1, _PAIRS_PER_BATCH // len(index_bc.value.centres))
        for start in range(0, batch.num_rows, step):
            yield _route_queries(
                batch.slice(start, step), index_bc.value, n_probes, k + skip_own
            )

    def search(
        query_table: pa.Table, assignments: BlockAssignments
    ) -> Iterator[pa.Table]:
        batches = rebatch(query_table.to_batches(), QUERIES_PER_BATCH)
        dimension = len(index_bc.value.rotation)
        scanners = [
            ListScanner(batch, index_bc.value, k, skip_own, block_dimensions, epsilon)
            for batch in batches
        ]
        for query_idx, rows in assignments:
            active_scanners = [
                scanners[batch_idx]
                for batch_idx in np.unique(query_idx // QUERIES_PER_BATCH)
            ]
            for list_id, page in iter_list_pages(
                limit_duplicate_vectors(rows, k + skip_own), dimension, block_dimensions
            ):
                for scanner in active_scanners:
                    scanner.scan(list_id, page)
        yield pa.Table.from_batches([scanner.best.to_batch() for scanner in scanners])

    schema = "query_id bigint, vector array<double>, rotated array<smallint>, near bigint, far bigint, "
    schema += "near_cells array<int>, far_cells array<int>"
    routed_df = materialize_to_storage(
        map_blocks(
            _filter_nonzero_vectors(queries, "query_id"), route_batch, schema, "vector"
        )
    )
    query_cols = ["query_id", "vector", "rotated"]
    near_probes_df = routed_df.selectExpr(
        *query_cols, "near as least", f"{1 << 62} as below", "near_cells as cells"
    )
    far_probes_df = routed_df.filter("far < near").selectExpr(
        *query_cols, "far as least", "near as below", "far_cells as cells"
    )
    is_seed = (
        _uniform_hash_from_id() * F.lit(index.sizes)[F.col("list")] < _SEEDS_PER_HIT * k
    )

    # Each pass prunes its candidates against the kth best score from the previous passes.
    hits_df = select_top_k_hits(spark.createDataFrame([], _HITS_SCHEMA).limit(0), k)
    for probes_df, row_filter in (
        (near_probes_df, is_seed),
        (near_probes_df, ~is_seed),
        (far_probes_df, F.lit(True)),
    ):
        thresholds_df = hits_df.filter(F.col("rank") == k).selectExpr(
            "query_id", "score as to_beat"
        )
        probes_df = probes_df.join(thresholds_df, "query_id", "left").fillna(
            {"to_beat": -math.inf}
        )
        new_hits_df = scan_blocks(
            probes_df, index.rows.filter(row_filter), search, _HITS_SCHEMA
        ).rows
        hits_df = materialize_to_storage(
            select_top_k_hits(new_hits_df.unionByName(hits_df.drop("rank")), k)
        )
    return hits_df


class ColumnBlocks:
    """Vectors laid out for scanning: rotated values split into column blocks, plus the originals for exact scoring."""

    def __init__(
        self, rows: pa.Table, id_column: str, dimension: int, block_dimensions: int
    ):
        self.ids = rows[id_column].to_numpy()
        self.rotated = to_padded_matrix(rows["rotated"], 0).astype(np.float32)
        self.vectors, self.lengths = _scaled_matrix_and_norms(rows["vector"], dimension)
        split_points = range(block_dimensions, dimension, block_dimensions)
        self.blocks = [
            np.ascontiguousarray(block)
            for block in np.split(self.rotated, split_points, axis=1)
        ]
        self.squares = [(block * block).sum(axis=1) for block in self.blocks]


def iter_list_pages(
    rows: pa.Table, dimension: int, block_dimensions: int
) -> Iterator[tuple[int, ColumnBlocks]]:
    """Yield (list id, page) pairs, where each page holds a bounded number of index rows from a single list."""
    rows = rows.sort_by("list")
    for list_id, row_slice in iter_key_slices(rows["list"].to_numpy()):
        for page in rebatch(rows[row_slice].to_batches(), _SCAN_ROWS):
            yield list_id, ColumnBlocks(page, "id", dimension, block_dimensions)


class ListScanner:
    """Accumulates the top-k hits of a query batch in ``best``, and tracks the scan metrics ``pairs`` and ``values_read``.

    A query probes the lists whose centroid similarity lies in the half-open range [``least``, ``below``).
    """

    def __init__(
        self,
        queries: pa.Table,
        index: RotatedIndex,
        k: int,
        skip_own: bool,
        block_dimensions: int,
        epsilon: float,
    ):
        self._index = index
        self._skip_own = skip_own
        dimension = len(index.rotation)
        self._queries = ColumnBlocks(queries, "query_id", dimension, block_dimensions)
        self._least, self._below, self._to_beat = (
            queries[name].to_numpy() for name in ("least", "below", "to_beat")
        )
        dims_scanned = np.cumsum([block.shape[1] for block in self._queries.blocks])
        bound_ratios = np.minimum(
            dims_scanned / dimension * (1 + epsilon / np.sqrt(dims_scanned)) ** 2, 1
        )
        self._allowed = self._squared_radii(self._to_beat)[:, None] * bound_ratios
        self.best = TopKAccumulator(self._queries.ids, k, np.float64)
        self.pairs = 0
        self.values_read = 0

    def scan(self, list_id: int, page: ColumnBlocks) -> None:
        """Scan one page of list ``list_id`` for the queries that probe that list."""
        queries = self._queries
        similarity = self._index.closeness(self._queries.rotated, list_id)
        query_idx, row_idx = self._survivors(
            np.flatnonzero((self._least <= similarity) & (similarity < self._below)),
            page,
        )
        if len(row_idx):
            products = inner_products(queries.vectors, query_idx, page.vectors, row_idx)
            ids = page.ids[row_idx]
            scores = products / (queries.lengths[query_idx] * page.lengths[row_idx])
            is_hit = (scores >= self._to_beat[query_idx]) & ~(
                self._skip_own & (ids == queries.ids[query_idx])
            )
            self.best.add(query_idx[is_hit], ids[is_hit], scores[is_hit])

    def _squared_radii(self, cosines: np.ndarray) -> np.ndarray:
        """Return the maximum squared distance between rotated vectors with these cosines, including rounding error."""
        return (
            _QUANTIZATION_SCALE * np.sqrt(np.maximum(2 - 2 * cosines, 0))
            + math.sqrt(len(self._index.rotation))
        ) ** 2

    def _survivors(
        self, active_queries: np.ndarray, page: ColumnBlocks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass the pruning test after every column block.

        This task's own hits are used only for lossless pruning, so results do not depend on which pages it has scanned.
        """
        lossless_bounds = self._squared_radii(self.best.kth_score[active_queries])[
            :, None
        ]
        bounds = (
            np.minimum(self._allowed[active_queries], lossless_bounds)
            .astype(np.float32)
            .T
        )
        steps = zip(
            self._queries.blocks,
            self._queries.squares,
            page.blocks,
            page.squares,
            bounds,
        )
        partial_dist = np.zeros((len(active_queries), len(page.ids)), np.float32)
        passed = np.ones(partial_dist.shape, bool)
        self.pairs += partial_dist.size
        for query_block, query_sq_norms, row_block, row_sq_norms, bound in steps:
            self.values_read += partial_dist.size * query_block.shape[1]
            partial_dist += (
                -2 * query_block[active_queries] @ row_block.T
                + query_sq_norms[active_queries, None]
                + row_sq_norms
            )
            passed &= partial_dist <= bound[:, None]
            if np.count_nonzero(passed) <= _DENSE_SHARE * passed.size:
                break
        (active_idx, row_idx), partial_dist = np.nonzero(passed), partial_dist[passed]
        for query_block, _, row_block, _, bound in steps:
            differences = query_block[active_queries[active_idx]] - row_block[row_idx]
            self.values_read += differences.size
            partial_dist += np.einsum("ij,ij->i", differences, differences)
            passed = partial_dist <= bound[active_idx]
            partial_dist = partial_dist[passed]
            active_idx = active_idx[passed]
            row_idx = row_idx[passed]
        return active_queries[active_idx], row_idx


def _uniform_hash_from_id() -> Column:
    """Hash the row's id to a deterministic uniform value in [0, 1)."""
    return F.pmod(F.xxhash64("id"), F.lit(1 << 50)) / (1 << 50)


def _filter_nonzero_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    element_type = (
        "float"
        if rows.schema["embedding"].dataType.elementType == FloatType()
        else "double"
    )
    valid_df = select_valid_vectors(rows, id_column).withColumn(
        "vector", F.col("vector").cast(f"array<{element_type}>")
    )
    return valid_df.filter(F.exists("vector", lambda value: value != 0))


def _scaled_matrix_and_norms(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``dimension`` components and the full-vector norms, scaled by a power of two to avoid overflow."""
    matrix = to_padded_matrix(vectors, dimension).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix[:, :dimension], np.sqrt((matrix * matrix).sum(axis=1))


def _rotate(vectors: pa.Array, rotation: np.ndarray) -> np.ndarray:
    matrix, norms = _scaled_matrix_and_norms(vectors, len(rotation))
    return np.rint(_QUANTIZATION_SCALE * matrix / norms[:, None] @ rotation).astype(
        np.float32
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _PAIRS_PER_BATCH + 1
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _kmeans(points: np.ndarray, max_clusters: int) -> np.ndarray:
    """Run spherical k-means on the distinct points. Centroids are scaled and quantized in the same way as the points."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    if not len(points):
        return _QUANTIZATION_SCALE * np.eye(1, points.shape[1], dtype=np.float32)
    centroids = points[
        : max(1, min(max_clusters, len(points) // _SAMPLE_ROWS_PER_LIST))
    ].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(labels, values, len(centroids)) for values in points.T]
        )
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = np.rint(
            _QUANTIZATION_SCALE * sums[norms > 0] / norms[norms > 0, None]
        )
    return centroids


def _estimate_recall_curve(
    index_df: DataFrame, holdout: pa.Table, rotation: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return, for every n, the fraction of the holdout vectors' true neighbours that lie in their n nearest lists."""
    if not len(holdout):
        return np.zeros(len(centroids))
    ids = holdout["id"].to_numpy()
    points = _rotate(holdout["vector"], rotation)
    unit_vectors = _normalize_vectors(holdout["vector"], len(rotation))

    def brute_force_search(batch: pa.RecordBatch) -> Iterator[list]:
        scores = (
            unit_vectors @ _normalize_vectors(batch["vector"], unit_vectors.shape[1]).T
        )
        scores[ids[:, None] == batch["id"].to_numpy()] = -np.inf
        top_k = min(_CALIBRATION_DEPTH, batch.num_rows)
        query_idx = np.repeat(np.arange(len(ids)), top_k)
        row_idx = np.argpartition(scores, -top_k)[:, -top_k:].ravel()
        yield [query_idx, batch["list"].take(row_idx), scores[query_idx, row_idx]]

    schema = "query_id int, vec_id int, score float"
    block_values = _PAIRS_PER_BATCH // len(ids) * len(rotation)
    hits = map_blocks(
        index_df.drop("rotated"), brute_force_search, schema, "vector", block_values
    ).filter("score > -2")
    hits = select_top_k_hits(hits, _CALIBRATION_DEPTH).toArrow()
    list_ranks = np.argsort(np.argsort(-(points @ centroids.T), kind="stable"))
    hit_list_ranks = list_ranks[hits["query_id"].to_numpy(), hits["vec_id"].to_numpy()]
    return np.cumsum(np.bincount(hit_list_ranks, minlength=len(centroids))) / len(
        hit_list_ranks
    )


def _normalize_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    matrix, norms = _scaled_matrix_and_norms(vectors, dimension)
    return (matrix / norms[:, None]).astype(np.float32)


def _route_queries(
    batch: pa.RecordBatch, index: RotatedIndex, n_probes: int, min_rows: int
) -> list:
    """Append each query's rotated vector, its similarity bounds for the nearest and all probed lists, and their cells."""
    rotated = _rotate(batch["vector"], index.rotation)
    similarity = index.closeness(rotated, np.arange(len(index.centres)))
    ranked_lists = np.argsort(-similarity)
    sizes = index.sizes[ranked_lists]
    query_idx = np.arange(batch.num_rows)
    n_nearest = (np.cumsum(sizes, axis=1) - sizes < min_rows).sum(axis=1)
    bounds = [
        similarity[query_idx, ranked_lists[query_idx, n_lists - 1]]
        for n_lists in (n_nearest, np.maximum(n_nearest, n_probes))
    ]
    cell_similarity = np.maximum.reduceat(
        similarity, np.flatnonzero(changes(index.cells)), axis=1
    )
    ranked_cells = np.argsort(-cell_similarity)
    cell_masks = (
        np.take_along_axis(cell_similarity, ranked_cells, axis=1) >= bound[:, None]
        for bound in bounds
    )
    return [
        *batch.columns,
        matrix_to_list_array(rotated),
        *bounds,
        *(to_list_array(ranked_cells[mask], mask.sum(axis=1)) for mask in cell_masks),
    ]
