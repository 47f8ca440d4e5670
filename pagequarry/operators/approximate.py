"""Approximate search with an inverted file (IVF) index (Jegou et al., 2011): a query probes only its nearest cells."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry.operators.cells import CellCentroids
from pagequarry.operators.knn import nearest
from pagequarry.runtime import materialize

# A query probes factor * sqrt(number of cells) cells, so the fraction scanned shrinks as the index grows.
# An indexed vector is closer to its neighbours than a question is, so it needs fewer probes.
QUESTION_PROBE_FACTOR = 3.0
NEIGHBOUR_PROBE_FACTOR = 1.5


@dataclass(frozen=True)
class CellIndex:
    """IVF index of centroids and (chunk_int_id, embedding, cell) vectors. Queries are (query_id, top_k, embedding)."""

    cells: CellCentroids
    vectors: DataFrame

    def search(
        self, queries: DataFrame, n_probes: int, skip_self: bool = False
    ) -> DataFrame:
        """Return the nearest vectors within each query's ``n_probes`` nearest cells, with exact distances.

        A query probes additional cells if they are needed to return ``top_k`` results.
        """
        if n_probes < 1:
            raise ValueError("probes must be at least 1")
        required_rows = F.col("top_k").cast("bigint") + int(skip_self)
        min_cell_size = min(
            (row.size for row in self.cells.frame.select("size").collect()), default=1
        )
        ranked = self.cells.with_nearest(
            queries,
            "query_id",
            F.greatest(F.lit(n_probes), F.ceil(required_rows / min_cell_size)),
        )
        probe_count = F.greatest(
            F.lit(n_probes), _num_cells_to_probe(F.col("near.size"), required_rows)
        )
        routed_queries = materialize(
            ranked.withColumn("cells", F.slice("near.cell", 1, probe_count)).drop(
                "near"
            )
        )
        return nearest(routed_queries, self.vectors, skip_self=skip_self)

    def probes_for(self, probe_factor: float) -> int:
        """Return the number of cells to probe. It depends only on the index, so queries do not affect each other."""
        return max(1, math.ceil(probe_factor * math.sqrt(self.cells.count)))

    def recall_curve(self, queries: DataFrame) -> DataFrame:
        """Compute mean ``recall`` and the fraction of the index ``scanned`` for 1, 2, 4, ... probes up to all cells."""
        n_cells = self.cells.count
        probe_counts = [
            2**power for power in range(n_cells.bit_length()) if 2**power < n_cells
        ] + [n_cells]
        exact_hits = nearest(queries, self.vectors.withColumnRenamed("cell", "home"))
        hit_cells = exact_hits.groupBy("query_id").agg(
            F.collect_list("home").alias("homes")
        )
        ranked = self.cells.with_nearest(
            queries.join(hit_cells, "query_id"), "query_id", F.lit(n_cells)
        )

        def count_scanned_rows(n_probes: int) -> Column:
            return F.aggregate(
                F.slice("near.size", 1, n_probes),
                F.lit(0.0),
                lambda acc, size: acc + size,
            )

        def build_probe_metrics(n_probes: int) -> Column:
            recall = F.array_size(
                F.filter("places", lambda rank: rank <= n_probes)
            ) / F.array_size("places")
            return F.struct(
                F.lit(n_probes).alias("n_probes"),
                recall.alias("found"),
                count_scanned_rows(n_probes).alias("rows"),
            )

        cell_ranks = F.transform(
            "homes", lambda cell: F.array_position("near.cell", cell)
        )
        metrics = ranked.withColumns(
            {"places": cell_ranks, "all_rows": count_scanned_rows(n_cells)}
        )
        metrics = metrics.select(
            "all_rows", F.inline(F.array(*map(build_probe_metrics, probe_counts)))
        ).groupBy("n_probes")
        scanned_fraction = F.sum("rows") / F.sum("all_rows")
        return metrics.agg(
            F.round(F.avg("found"), 12).alias("recall"),
            F.round(scanned_fraction, 12).alias("scanned"),
        )


def _num_cells_to_probe(cell_sizes: Column, required_rows: Column) -> Column:
    """Return how many leading cells are needed for their cumulative size to reach ``required_rows``."""

    def add_cell(acc: Column, size: Column) -> Column:
        n_cells = acc["cells"] + (acc["rows"] < required_rows).cast("int")
        return F.struct((acc["rows"] + size).alias("rows"), n_cells.alias("cells"))

    initial = F.struct(F.lit(0).cast("bigint").alias("rows"), F.lit(0).alias("cells"))
    return F.aggregate(cell_sizes, initial, add_cell)["cells"]
