"""Exact k-nearest-neighbour join."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.operators.arrays import ArrowColumn, run_starts, to_matrix, value_codes
from pagequarry.operators.blocks import BlockAssignments, scan_blocks, shortlist_schema
from pagequarry.operators.distances import (
    DuplicateVectors,
    Distances,
    VectorMatrix,
    RoundedScoreOrder,
    pair_distances,
    split_query_batches,
)
from pagequarry.operators.screens import CandidatePruner
from pagequarry.operators.shortlist import TopKBuffer, round_half_up

Decoder = Callable[[ArrowColumn], np.ndarray]
PairFilter = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class NearestKernel:
    """Reduces one task's blocks to each query's nearest rows. See ``nearest`` for a description of the fields."""

    labels: list[str]
    decimals: int | None = None
    one_per: str | None = None
    decode: Decoder = to_matrix
    eligible: PairFilter | None = None

    def __call__(
        self, queries: pa.Table, assignments: BlockAssignments
    ) -> Iterator[pa.Table]:
        query_vectors = VectorMatrix(to_matrix(queries["embedding"]))
        top_k_buffer = TopKBuffer(queries, one_per=self.one_per)
        pruner = CandidatePruner(query_vectors)
        for slots, block in assignments:
            block_vectors, labels, duplicates = self._prepare(
                block, top_k_buffer.depths[slots].max()
            )
            group_starts = (
                run_starts(value_codes(labels[self.one_per])) if self.one_per else None
            )
            rounding = (
                None
                if self.decimals is None
                else RoundedScoreOrder(self.decimals, labels)
            )
            if not self.eligible:
                slots, pair_slots, rows = pruner.sift(
                    slots,
                    block_vectors,
                    top_k_buffer.cutoffs + (rounding.step if rounding else 0),
                )
                if len(pair_slots):
                    scores = round_half_up(
                        pair_distances(query_vectors, pair_slots, block_vectors, rows),
                        self.decimals,
                    )
                    top_k_buffer.offer(pair_slots, scores, labels, rows)
                    yield from top_k_buffer.overflow()
            for batch in split_query_batches(slots, block.num_rows):
                distances = Distances(query_vectors.take(batch), block_vectors)
                if self.eligible:
                    distances.exclude(
                        ~self.eligible(
                            queries.drop_columns("embedding").take(batch), labels
                        )
                    )
                top_ks = top_k_buffer.depths[batch]
                cutoffs = top_k_buffer.cutoffs[batch]
                rows, columns = distances.contenders(
                    top_ks, cutoffs, duplicates, rounding, group_starts
                )
                top_k_buffer.offer(
                    batch[rows],
                    round_half_up(distances.exact(rows, columns), self.decimals),
                    labels,
                    columns,
                )
                yield from top_k_buffer.overflow()
        yield from top_k_buffer.drain()

    def _prepare(
        self, block: pa.Table, max_top_k: int
    ) -> tuple[VectorMatrix, pa.Table, DuplicateVectors | None]:
        """Return a block's vectors, labels and duplicates, dropping duplicates that cannot rank within ``max_top_k``."""
        block = block.sort_by(self.one_per) if self.one_per else block
        block_vectors = VectorMatrix(self.decode(block["embedding"]))
        labels = block.select(self.labels)
        if self.eligible:
            # With a filter, the eligible duplicates differ per query, so none can be dropped up front.
            return (
                block_vectors,
                labels,
                None if self.one_per else DuplicateVectors.among(block_vectors, labels),
            )
        if duplicates := DuplicateVectors.among(block_vectors, labels, self.one_per):
            rows = duplicates.leading(max_top_k)
            block_vectors = block_vectors.take(rows)
            labels = labels.take(rows)
            duplicates = DuplicateVectors.among(block_vectors, labels, self.one_per)
        return block_vectors, labels, duplicates


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    decimals: int | None = None,
    one_per: str | None = None,
    skip_self: bool = False,
    decode: Decoder = to_matrix,
    eligible: PairFilter | None = None,
) -> DataFrame:
    """Return each query's ``top_k`` nearest corpus rows as (query_id, rank, labels, score).

    ``queries`` has ``query_id``, ``top_k`` and ``embedding``, and ``corpus`` has ``embedding``; all vectors must be
    finite and of equal dimension. The other corpus columns are labels: they are returned and break ties in column
    order. ``score`` is the squared Euclidean distance, accumulated in double precision. A corpus with fewer than
    ``top_k`` rows yields fewer results. See ``blocks`` for the execution plans and for routing by cell.

    :param decimals: round scores half up to this many decimal places before ranking.
    :param one_per: label column to deduplicate on; only the nearest row for each value is ranked.
    :param skip_self: for self-joins; exclude the row whose first label equals the query id.
    :param decode: converts the corpus ``embedding`` column to a matrix, for columns that hold compressed codes.
    :param eligible: takes the queries and corpus labels and returns a boolean mask of the pairs to consider.
    """
    labels = [
        column for column in corpus.columns if column not in ("embedding", "cell")
    ]
    queries = queries.withColumn(
        "top_k", F.col("top_k").cast("bigint") + int(skip_self)
    )
    kernel = NearestKernel(labels, decimals, one_per, decode, eligible)
    scan = scan_blocks(
        queries, corpus, kernel, shortlist_schema(queries, corpus, labels)
    )
    candidates = scan.rows
    if skip_self:
        candidates = candidates.filter(
            F.col("query_id") != F.col(labels[0])
        ).withColumn("top_k", F.col("top_k") - 1)
    if one_per:
        best_per_group = candidates.groupBy("query_id", "top_k", one_per).agg(
            F.min(F.struct("score", *labels)).alias("best")
        )
        candidates = best_per_group.select("query_id", "top_k", "best.*")
    return scan.best(labels, candidates).select("query_id", "rank", *labels, "score")
