"""Map-side top-k aggregation: buffer the best rows for each query within one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pagequarry.operators.arrays import value_codes

MOST_ROWS = 2_000_000


def round_half_up(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    """Round non-negative scores half up, including values that floating-point error left just below a half."""
    return (
        scores
        if decimals is None
        else np.floor(scores * 10**decimals + (0.5 + 1e-8)) / 10**decimals
    )


class TopKBuffer:
    """Keeps each query's ``top_k`` lowest-scoring rows, breaking ties by the label columns in order.

    A query is identified by its slot, which is its row index in ``queries``. ``cutoffs`` holds the score above which
    a row cannot enter a query's top k. With ``one_per``, only the best row for each value of that label is kept.
    """

    def __init__(
        self, queries: pa.Table, cutoff: float = np.inf, one_per: str | None = None
    ):
        self._queries = queries.select(["query_id", "top_k"])
        self._one_per = one_per
        self._parts = []
        self._settled = 0
        self._offered = 0
        self.depths = queries["top_k"].to_numpy().astype(np.int64)
        self.cutoffs = np.full(queries.num_rows, cutoff, np.float64)

    def offer(
        self, slots: np.ndarray, scores: np.ndarray, labels: pa.Table, rows: np.ndarray
    ) -> None:
        """Add the given ``rows`` of ``labels`` as candidates for the queries in ``slots``."""
        within_cutoff = scores <= self.cutoffs[slots]
        entries = labels.take(rows[within_cutoff])
        self._parts.append(
            entries.add_column(0, "score", [scores[within_cutoff]]).add_column(
                0, "slot", [slots[within_cutoff]]
            )
        )
        self._offered += entries.num_rows
        if self._offered > self._settled // 2 or len(self._parts) > 256:
            self._settle()

    def overflow(self) -> Iterator[pa.Table]:
        """Flush early if the buffer exceeds ``MOST_ROWS``. The final ranking merges the partial results."""
        return self.drain() if self._settled > MOST_ROWS else iter(())

    def drain(self) -> Iterator[pa.Table]:
        """Flush the buffer, yielding (query_id, top_k, score, labels) sorted within each query."""
        if self._parts:
            self._settle()
            top_rows, self._settled = self._parts.pop(), 0
            queries = self._queries.take(top_rows["slot"])
            entries = top_rows.drop_columns("slot")
            yield pa.table(
                queries.columns + entries.columns,
                queries.column_names + entries.column_names,
            )

    def _settle(self) -> None:
        entries = pa.concat_tables(self._parts).combine_chunks()
        entries = entries.sort_by(
            [(name, "ascending") for name in entries.column_names]
        )
        if self._one_per:
            dedup_keys = entries["slot"].to_numpy() * entries.num_rows + value_codes(
                entries[self._one_per]
            )
            entries = entries.take(np.sort(np.unique(dedup_keys, return_index=True)[1]))
        slots = entries["slot"].to_numpy()
        remaining_capacity = self.depths[slots] - (
            np.arange(len(slots)) - np.searchsorted(slots, slots)
        )
        is_kth = remaining_capacity == 1
        self.cutoffs[slots[is_kth]] = entries["score"].to_numpy()[is_kth]
        self._parts = [entries.filter(remaining_capacity > 0)]
        self._settled, self._offered = self._parts[0].num_rows, 0
