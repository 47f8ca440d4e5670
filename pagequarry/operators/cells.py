"""K-means clustering (Lloyd, 1982) of an index into cells, which approximate search uses to prune its scan."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry import limits
from pagequarry.functions.lists import collect_ordered_list
from pagequarry.functions.vectors import fingerprint
from pagequarry.operators.arrays import to_list_array
from pagequarry.operators.distances import with_distance
from pagequarry.operators.joins import lookup_join
from pagequarry.operators.knn import NearestKernel, nearest
from pagequarry.operators.means import vector_means
from pagequarry.runtime import materialize, materialize_table, ship_package
from pagequarry.schemas import DIMENSION

# Convergence threshold: training stops once an iteration reduces the total distance by less than this fraction.
MIN_IMPROVEMENT = 0.01
_ENTRIES_PER_BATCH = 1 << 16


class CellCentroids:
    """A centroid table of (cell, size, mean) with at most ``count`` rows.

    Centroids that fit in ``limits.BROADCAST_BYTES`` are broadcast, so finding a vector's cells needs no shuffle.
    Otherwise they remain a distributed table and are searched like any other corpus.
    """

    def __init__(self, df: DataFrame, count: int, dimension: int):
        spark = df.sparkSession
        self.count = count
        self.dimension = dimension
        self._shared = None
        if 0 < count * dimension * 8 <= limits.BROADCAST_BYTES.of(df):
            table = df.toArrow().combine_chunks()
            self.frame = spark.createDataFrame(table, df.schema)
            self._shared = spark.sparkContext.broadcast(
                table.rename_columns({"mean": "embedding"})
            )
        else:
            self.frame = materialize_table(df)

    def with_nearest(self, points: DataFrame, key_col: str, k: Column) -> DataFrame:
        """Add ``near``: each point's ``k`` nearest cells as (cell, size, score), breaking ties by lowest cell id."""
        k = F.least(k, F.lit(self.count))
        if self._shared is None:
            queries = points.select(
                F.col(key_col).alias("query_id"), k.alias("top_k"), "embedding"
            )
            hits = nearest(
                queries,
                self.frame.selectExpr("cell as number", "size", "mean as embedding"),
            )
            ranked_cells = collect_ordered_list(
                F.struct(F.col("number").alias("cell"), "size", "score"), "rank"
            )
            return points.join(
                hits.groupBy(F.col("query_id").alias(key_col)).agg(
                    ranked_cells.alias("near")
                ),
                key_col,
            )

        ship_package(points.sparkSession)
        broadcast_centroids = self._shared

        @F.arrow_udf("array<struct<cell: int, size: bigint, score: double>>")
        def nearest_cells(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for vectors, k_values in batches:
                yield from _nearest_cells(
                    broadcast_centroids.value, vectors, k_values.to_numpy()
                )

        # Spark duplicates a deterministic UDF into the filter of a join on its result, with a Python worker per copy.
        return points.withColumn(
            "near", nearest_cells.asNondeterministic()("embedding", k)
        )


def _nearest_cells(
    centroids: pa.Table, vectors: pa.Array, k_values: np.ndarray
) -> Iterator[pa.Array]:
    """Yield each vector's nearest cells, in batches that shrink as k grows.

    Relies on the kernel returning each batch's results as a single table, in input order.
    """
    points = pa.table(
        {"query_id": np.arange(len(k_values)), "top_k": k_values, "embedding": vectors}
    )
    batch_size = max(1, _ENTRIES_PER_BATCH // int(k_values.max()))
    for start in range(0, points.num_rows, batch_size):
        batch = points.slice(start, batch_size)
        [hits] = NearestKernel(["cell", "size"])(
            batch, iter([(np.arange(batch.num_rows), centroids)])
        )
        entries = (
            hits.select(["cell", "size", "score"]).to_struct_array().combine_chunks()
        )
        yield to_list_array(entries, k_values[start : start + batch_size])


def train_cells(
    vectors: DataFrame, n_cells: int | None = None, dimension: int = DIMENSION
) -> tuple[DataFrame, CellCentroids]:
    """Cluster distinct (chunk_int_id, embedding) rows into non-empty cells, by default sqrt(row count) of them.

    Returns the vectors with their ``cell``, ``distance`` to its centroid and ``cell_size``, along with the centroids.
    Every iteration scans all vectors. Centroids are initialized from the first distinct vectors in id order, so
    training is deterministic.
    """
    points = materialize(vectors.select("chunk_int_id", "embedding"))
    target_cells = n_cells or math.ceil(math.sqrt(points.count()))
    seeds, n_centroids = _init_centroids(points, F.lit(0), range(target_cells))
    centroids = CellCentroids(seeds, n_centroids, dimension)
    previous_state = None
    while True:
        nearest_cell = F.col("near")[0]
        assigned = centroids.with_nearest(points, "chunk_int_id", F.lit(1))
        assigned = assigned.select(
            *points.columns,
            nearest_cell["cell"].alias("cell"),
            nearest_cell["score"].alias("distance"),
        )
        centroids = CellCentroids(
            vector_means(assigned, "cell", "distance"), n_centroids, dimension
        )
        cost_by_cell = dict(centroids.frame.select("cell", "distance").collect())
        total_cost = math.fsum(cost_by_cell.values())
        if previous_state and total_cost >= (1 - MIN_IMPROVEMENT) * previous_state[0]:
            break
        previous_state = (total_cost, assigned, centroids)
        if empty_cells := [
            cell for cell in range(n_centroids) if cell not in cost_by_cell
        ]:
            # Reseed empty cells with the vectors that are farthest from their centroids.
            reseeded = centroids.frame.drop("distance").unionByName(
                _init_centroids(assigned, -F.col("distance"), empty_cells)[0]
            )
            centroids = CellCentroids(reseeded, n_centroids, dimension)
            previous_state = None
    _, assigned, final_centroids = previous_state
    with_centroid = lookup_join(
        assigned,
        final_centroids.frame.selectExpr("cell", "size as cell_size", "mean"),
        "cell",
    )
    return (
        with_distance(with_centroid, "embedding", "mean", "distance").select(
            *assigned.columns, "cell_size"
        ),
        final_centroids,
    )


def _init_centroids(
    points: DataFrame, priority: Column, cell_ids: Iterable[int]
) -> tuple[DataFrame, int]:
    """Seed centroids from the first distinct vectors ordered by priority and id. Return the seeds and their count."""
    cell_ids = list(cell_ids)
    min_sort_key = F.min(F.struct(priority.alias("priority"), "chunk_int_id")).alias(
        "first"
    )
    selected = (
        points.groupBy(fingerprint("embedding"))
        .agg(min_sort_key)
        .orderBy("first")
        .limit(len(cell_ids))
    )
    seed_ids = [
        row.chunk_int_id for row in selected.select("first.chunk_int_id").collect()
    ]
    cell_mapping = pa.table(
        {
            "cell": pa.array(cell_ids[: len(seed_ids)], pa.int32()),
            "chunk_int_id": pa.array(seed_ids, pa.int64()),
        }
    )
    seeds = points.drop("cell").join(
        points.sparkSession.createDataFrame(cell_mapping), "chunk_int_id"
    )
    return seeds.selectExpr(
        "cell", "1L as size", "cast(embedding as array<double>) as mean"
    ), len(seed_ids)
