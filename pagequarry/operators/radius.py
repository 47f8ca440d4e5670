"""Radius search with exact counts of the matching chunks and sources."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry import limits
from pagequarry.functions.lists import collect_ordered_list
from pagequarry.operators.arrays import to_matrix, value_codes
from pagequarry.operators.blocks import BlockAssignments, scan_blocks
from pagequarry.operators.distances import (
    DuplicateVectors,
    Distances,
    VectorMatrix,
    split_query_batches,
)
from pagequarry.operators.joins import lookup_join
from pagequarry.operators.requests import to_search_queries
from pagequarry.operators.results import with_collected_list
from pagequarry.operators.shortlist import TopKBuffer
from pagequarry.runtime import materialize
from pagequarry.sources.index import SearchIndex

DEFAULT_RADIUS = 0.8

# Each row is either a hit, which has a chunk id, or a partial count of the chunks within the radius.
_SCHEMA = "query_id long, top_k int, score double, chunk_int_id long, source string, n_chunks long, n_sources long"
_EMPTY_TABLE = pa.schema(
    {
        "query_id": pa.int64(),
        "top_k": pa.int32(),
        "score": pa.float64(),
        "chunk_int_id": pa.int64(),
    }
    | {"source": pa.string(), "n_chunks": pa.int64(), "n_sources": pa.int64()}
).empty_table()


def radius_search(
    questions: DataFrame, index: SearchIndex, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Return, per question, the counts of live chunks and sources within ``radius`` and the nearest ``top_k`` ids.

    Matching pairs are counted rather than emitted. The chunks of a source are co-located, so a task can count the
    source without emitting its name. Only sources that may span blocks are emitted by name and counted afterwards.
    """
    rows_per_bucket = max(1, limits.TILE_ROWS.of(questions) // 8)
    bucket_counts = index.metadata.groupBy("source").agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("pieces")
    )
    chunks = lookup_join(
        index.metadata.select("chunk_int_id", "source"),
        bucket_counts.filter("pieces > 1"),
        "source",
        "left",
    )
    bucket_id = F.xxhash64("source", F.pmod(F.xxhash64("chunk_int_id"), "pieces"))
    chunks = chunks.select(
        "chunk_int_id",
        "source",
        bucket_id.alias("piece"),
        F.col("pieces").isNotNull().alias("split"),
    )
    corpus = index.each_vector_once().join(chunks, "chunk_int_id")
    scan = scan_blocks(
        to_search_queries(questions),
        corpus,
        partial(_count_within_radius, radius),
        _SCHEMA,
        together="piece",
    )

    scan_df = materialize(scan.rows)
    is_hit = F.col("chunk_int_id").isNotNull()
    n_sources = (F.sum("n_sources") + F.count_distinct("source")).alias("n_sources")
    match_counts = (
        scan_df.filter(~is_hit)
        .groupBy("query_id")
        .agg(F.sum("n_chunks").alias("n_chunks"), n_sources)
    )
    question_counts = (
        questions.select("query_id").join(match_counts, "query_id", "left").fillna(0)
    )
    hits = scan.best(["chunk_int_id"], scan_df.filter(is_hit))
    return with_collected_list(
        question_counts,
        hits,
        "query_id",
        "chunk_int_ids",
        collect_ordered_list("chunk_int_id", "rank"),
    )


def _count_within_radius(
    radius: float, queries: pa.Table, visits: BlockAssignments
) -> Iterator[pa.Table]:
    query_vectors = VectorMatrix(to_matrix(queries["embedding"]))
    top_k_buffer = TopKBuffer(queries, cutoff=radius)
    for slots, block in visits:
        block_vectors = VectorMatrix(to_matrix(block["embedding"]))
        ids = block.select(["chunk_int_id"])
        source_codes = value_codes(block["source"])
        bucket_ids = block["piece"].to_numpy()
        source_first_row = np.unique(source_codes, return_index=True)[1][source_codes]
        # The first and last buckets may continue in an adjacent block.
        may_span_blocks = (
            block["split"].to_numpy()
            | (bucket_ids == bucket_ids[0])
            | (bucket_ids == bucket_ids[-1])
        )
        duplicates = DuplicateVectors.among(block_vectors, ids)
        for batch in split_query_batches(slots, block.num_rows):
            distances = Distances(query_vectors.take(batch), block_vectors)
            rows, columns = distances.within(radius)
            yield _count_by_source(
                queries["query_id"].take(batch),
                rows,
                source_first_row[columns],
                block["source"],
                may_span_blocks,
            )
            rows, columns = distances.contenders(
                top_k_buffer.depths[batch], top_k_buffer.cutoffs[batch], duplicates
            )
            top_k_buffer.offer(
                batch[rows], distances.exact(rows, columns), ids, columns
            )
            yield from map(_align_to_schema, top_k_buffer.overflow())
    yield from map(_align_to_schema, top_k_buffer.drain())


def _count_by_source(
    query_ids: pa.ChunkedArray,
    rows: np.ndarray,
    source_rows: np.ndarray,
    source_names: pa.ChunkedArray,
    may_span_blocks: np.ndarray,
) -> pa.Table:
    """Count matches per query: one row for each source that may span blocks, and one null-source row for the rest."""
    pairs, n_chunks = np.unique(
        rows * len(source_names) + source_rows, return_counts=True
    )
    rows, source_rows = np.divmod(pairs, len(source_names))
    is_block_local = ~may_span_blocks[source_rows]
    masked_names = source_names.take(pa.array(source_rows, mask=is_block_local))
    counts = {"n": n_chunks, "whole": is_block_local.astype(np.int64)}
    matches = pa.table(
        {"query_id": query_ids.take(rows), "source": masked_names, **counts}
    )
    totals = matches.group_by(["query_id", "source"], use_threads=False).aggregate(
        [("n", "sum"), ("whole", "sum")]
    )
    return _align_to_schema(
        totals.rename_columns({"n_sum": "n_chunks", "whole_sum": "n_sources"})
    )


def _align_to_schema(rows: pa.Table) -> pa.Table:
    return pa.concat_tables([_EMPTY_TABLE, rows], promote_options="default")
