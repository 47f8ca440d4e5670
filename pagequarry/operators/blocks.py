"""The block scan that underlies every search.

Exact search has to score every query against every corpus row, but that cross join must never be materialized. Instead,
Spark pairs a bounded set of queries with bounded blocks of the corpus, and a kernel reduces each pairing to a few rows.
One of two strategies is chosen based on the size of the queries:

* Broadcast scan: if the queries fit in ``limits.BROADCAST_BYTES`` and their top-k results in ``limits.LIST_ROWS``, they
  are broadcast and the corpus is scanned in place, without a shuffle.
* Tiled scan: otherwise, each side is written once to shared storage as files of bounded size, called bands. A tile is
  one query band and a long range of corpus bands. Each task reads its tile's files directly and keeps a single top-k
  buffer across them. Only file names and top-k results are shuffled, and those results do not grow with the corpus.

A search can be routed by cell: if the queries have an array column ``cells`` and the corpus has a column ``cell``, each
query is scored only against rows in its cells. Bands are then sorted by cell, and pairs that share no cell are pruned.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pagequarry import limits
from pagequarry.functions.sizes import estimate_row_bytes
from pagequarry.operators.arrays import rebatch, run_starts
from pagequarry.operators.joins import lookup_join
from pagequarry.operators.ranking import rank_hits, top_k
from pagequarry.runtime import (
    estimated_bytes,
    materialize,
    materialize_table,
    materialize_if_needed,
    ship_package,
    new_table_location,
)
from pagequarry.sources.filesystem import resolve_arrow_filesystem

# A kernel takes the queries and an iterator of corpus blocks, each with the row indices of the queries to score.
BlockAssignments = Iterator[tuple[np.ndarray, pa.Table]]
Kernel = Callable[[pa.Table, BlockAssignments], Iterator[pa.Table]]

BLOCK_ROWS = 8192
BLOCK_BYTES = 8 << 20
# Each task emits its own top-k rows for every query, so cap the task count to keep it from growing with the corpus.
_MAX_SCAN_TASKS = 32_768
_MAX_TILE_TASKS = 200_000
# Limits how much work is lost when a task fails.
_MAX_TILE_BANDS = 4096
_BAND_BYTES = 16 << 20
_MIN_BAND_FRACTION = 1 / 8
_MAX_CELLS_IN_FILTER = 4096
_READ_ROWS, _READ_BYTES = 512, 1 << 20


@dataclass(frozen=True)
class ScanResult:
    """The kernel output (``rows``) and an upper bound on the number of candidate rows per query (``longest``)."""

    rows: DataFrame
    longest: int

    def best(
        self, label_cols: list[str], candidates: DataFrame | None = None
    ) -> DataFrame:
        """Merge partial results: add ``rank`` by score, then ``label_cols``, and keep ``top_k`` rows per query."""
        return top_k(
            rank_hits(
                self.rows if candidates is None else candidates,
                label_cols,
                self.longest,
            )
        )


def shortlist_schema(
    queries: DataFrame, corpus: DataFrame, label_cols: list[str]
) -> StructType:
    """Return the output schema of a ``TopKBuffer``."""
    base_fields = [
        queries.schema["query_id"],
        queries.schema["top_k"],
        StructField("score", DoubleType()),
    ]
    return StructType(
        base_fields + [corpus.schema[name] for name in label_cols]
    ).toNullable()


def scan_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    together: str | None = None,
) -> ScanResult:
    """Apply ``kernel`` to every (query, corpus row) pair exactly once.

    ``queries`` must have a unique ``query_id``. It is read more than once, so materialize it if it is expensive to
    compute. Corpus rows with the same value in the ``together`` column are kept contiguous, so only the first and last
    group in a block can continue in another block.
    """
    ship_package(queries.sparkSession)
    k = F.col("top_k") if "top_k" in queries.columns else F.lit(1)
    # Both strategies emit very large top-k results in parts, so each query counts for at most one block of rows.
    aggregates = (
        F.sum(estimate_row_bytes(queries.schema)),
        F.max(k),
        F.sum(F.least(k, F.lit(BLOCK_ROWS))),
    )
    n_queries, query_bytes, max_k, result_rows = queries.agg(
        F.count("*"), *aggregates
    ).collect()[0]
    if query_bytes is None:
        return ScanResult(queries.sparkSession.createDataFrame([], schema), 0)
    if query_bytes <= limits.BROADCAST_BYTES.of(
        queries
    ) and result_rows <= limits.LIST_ROWS.of(queries):
        candidates, calls_per_query = _broadcast_scan(
            queries, corpus, kernel, schema, together
        )
    else:
        band_estimates = (
            n_queries / limits.TILE_QUERIES.of(queries),
            query_bytes / _BAND_BYTES,
            result_rows / limits.LIST_ROWS.of(queries),
        )
        candidates, calls_per_query = _tiled_scan(
            queries, corpus, kernel, schema, together, max(band_estimates)
        )
    # A query cannot have more hits than the corpus has rows, and each row takes at least one byte.
    return ScanResult(candidates, min(max_k * calls_per_query, estimated_bytes(corpus)))


def _broadcast_scan(
    queries: DataFrame,
    corpus: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    together: str | None,
) -> tuple[DataFrame, int]:
    query_table = queries.toArrow().combine_chunks()
    if "cells" in queries.columns:
        probed_cells = pc.unique(pc.list_flatten(query_table["cells"]))
        if 0 < len(probed_cells) <= _MAX_CELLS_IN_FILTER:
            corpus = corpus.filter(
                f"cell in ({', '.join(map(str, probed_cells.to_pylist()))})"
            )
    sc = queries.sparkSession.sparkContext
    broadcast_queries = sc.broadcast(query_table)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _run_kernel(kernel, broadcast_queries.value, [batches])

    n_tasks = min(
        _MAX_SCAN_TASKS, sc.defaultParallelism + (estimated_bytes(corpus) >> 20)
    )
    corpus = (corpus.repartition(together) if together else corpus).coalesce(
        _MAX_SCAN_TASKS
    )
    corpus = corpus.sortWithinPartitions(together) if together else corpus
    return corpus.mapInArrow(scan_partition, schema), n_tasks


def _tiled_scan(
    queries: DataFrame,
    corpus: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    together: str | None,
    required_bands: float,
) -> tuple[DataFrame, int]:
    """Scan in tiles. ``required_bands`` is how many bands the queries fill by row count, bytes or requested hits."""
    is_routed = "cells" in queries.columns
    tile_queries = limits.TILE_QUERIES.of(queries)
    tile_rows = limits.TILE_ROWS.of(queries)
    if is_routed:
        # Salt with a hash to spread a large cell across many tasks.
        salt = F.xxhash64(*corpus.drop("embedding").columns)
        corpus = (
            materialize_if_needed(corpus)
            .repartitionByRange("cell", salt)
            .sortWithinPartitions("cell")
        )
    elif together:
        corpus = corpus.repartition(together).sortWithinPartitions(together)
    corpus_dir, corpus_bands = _write_bands(
        corpus, tile_rows, F.col("cell") if is_routed else F.lit(0)
    )
    n_corpus_bands = corpus_bands.select("band").distinct().count()

    # Use smaller query bands if cores would otherwise be idle.
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_query_bands = min(
        math.ceil(required_bands / n_cores) * n_cores,
        math.ceil(required_bands / _MIN_BAND_FRACTION),
    )
    queries = (
        queries.repartitionByRange(n_query_bands, F.get("cells", 0), "query_id")
        if is_routed
        else queries.repartition(n_query_bands)
    )
    query_dir, query_bands = _write_bands(
        queries, 2 * tile_queries, F.explode("cells") if is_routed else F.lit(0)
    )
    band_pairs = (
        lookup_join(corpus_bands, query_bands.toDF("asking", "cell"), "cell")
        .drop("cell")
        .distinct()
    )

    # Each corpus split emits its own top-k results, so use only as many splits as it takes to keep the cores busy.
    n_splits = max(
        min(n_cores // n_query_bands, n_corpus_bands),
        math.ceil(n_corpus_bands / _MAX_TILE_BANDS),
        1,
    )
    band_pairs = band_pairs.withColumn(
        "run", F.ntile(n_splits).over(Window.partitionBy("asking").orderBy("band"))
    )
    tiles = materialize(
        band_pairs.groupBy("asking", "run").agg(
            F.sort_array(F.collect_list("band")).alias("bands")
        )
    )

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            query_table = pa.Table.from_batches(
                _read_band(query_dir, tile["asking"])
            ).combine_chunks()
            yield from _run_kernel(
                kernel,
                query_table,
                (_read_band(corpus_dir, band) for band in tile["bands"]),
            )

    return (
        tiles.repartition(min(_MAX_TILE_TASKS, tiles.count() or 1)).mapInArrow(
            scan_tiles, schema
        ),
        n_splits,
    )


def _write_bands(
    df: DataFrame, max_rows_per_file: int, cell: Column
) -> tuple[str, DataFrame]:
    """Write ``df`` as Parquet bands. Return the directory and the distinct (band, cell) pairs in its files."""
    directory = new_table_location(df.sparkSession)
    df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(directory)
    written = df.sparkSession.read.schema(df.schema).parquet(directory)
    with_band = written.withColumn("band", F.col("_metadata.file_name"))
    return directory, materialize_table(
        with_band.select("band", cell.alias("cell")).distinct()
    )


def _read_band(directory: str, file_name: str) -> Iterator[pa.RecordBatch]:
    """Read a band in small batches, since decoding list columns takes several times their size in memory."""
    filesystem, root = resolve_arrow_filesystem(directory)
    with filesystem.open_input_file(f"{root}/{file_name}") as file:
        yield from pq.ParquetFile(file, buffer_size=_READ_BYTES).iter_batches(
            _READ_ROWS, use_threads=False
        )


def _run_kernel(
    kernel: Kernel, queries: pa.Table, partitions: Iterable[Iterable[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    """Run ``kernel`` on corpus blocks. No block spans two ``partitions``, as groups are contiguous only within one."""
    blocks = (
        block
        for partition in partitions
        for block in rebatch(partition, BLOCK_ROWS, BLOCK_BYTES)
    )
    query_indices = np.arange(queries.num_rows)
    assignments = (
        _split_blocks_by_cell(queries, blocks)
        if "cells" in queries.column_names
        else ((query_indices, block) for block in blocks)
    )
    for output in kernel(queries, assignments):
        yield from output.to_batches(max_chunksize=65_536)
    # Arrow pools freed memory and Spark keeps idle workers alive, so each worker would otherwise stay at peak memory.
    pa.default_memory_pool().release_unused()


def _split_blocks_by_cell(
    queries: pa.Table, blocks: Iterator[pa.Table]
) -> BlockAssignments:
    """Split each block by cell and pair each slice with the indices of the queries that probe that cell."""
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()[order]
    for block in blocks:
        block = block.sort_by("cell")
        cells = block["cell"].to_numpy()
        starts = run_starts(cells)
        for start, end in zip(starts, [*starts[1:], len(cells)]):
            matched_indices = query_indices[
                np.searchsorted(probed_cells, cells[start]) : np.searchsorted(
                    probed_cells, cells[start], "right"
                )
            ]
            if len(matched_indices):
                yield matched_indices, block.slice(start, end - start)
