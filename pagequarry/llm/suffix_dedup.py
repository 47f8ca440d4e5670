"""Exact substring deduplication (Lee et al., 2022) using a distributed merge sort of suffixes.

Each minimum-length window selects an anchor (a minimizer) based only on its content, so identical windows select the
same anchor. Sorting only the anchor suffixes, each with a few bytes of left context, therefore groups all identical
windows. Tasks sort their suffixes locally, shuffle them as front-coded runs, and merge the runs with loser trees;
duplicates are then detected from the merged LCP array. Hashes only select anchors and shards, and never decide a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.llm.frames import (
    add_columns,
    repartition_evenly,
    select_id_and_text,
    map_blocks,
    shard_count,
    materialize_to_storage,
    attach_spans,
)
from pagequarry.llm.parcels import splitmix64, pack, iter_key_slices, unpack_payloads
from pagequarry.llm.suffix_runs import (
    WORD_BYTES,
    Suffixes,
    compute_lcp_array,
    decode_runs,
    prefix_mask,
    front_encode,
    merge_runs,
    argsort_byte_strings,
)
from pagequarry.llm.texts import (
    to_utf8_bytes,
    changes,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
    sliding_minima,
)
from pagequarry.operators.arrays import to_list_array
from pagequarry.runtime import materialize_if_needed, ensure_parallelism

_ANCHOR_BYTES = 2 * WORD_BYTES
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_SUFFIXES_PER_RUN = 150_000
_ANCHOR_SAMPLE_INTERVAL = 32
_MAX_HOT_ANCHORS = 1_000_000
_RUNS_SCHEMA = "task int, run binary, spans binary"
_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, **tuning_options: int
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller offset in the same text. Matches are computed on the original input
    and never cross documents. Every row is returned with all its columns plus ``removed``, the maximal removed spans
    as (start, end) byte offsets into the UTF-8 ``text``, and ``kept``, the remaining bytes, which may not be valid
    UTF-8. Existing columns with these names are overwritten. Null text is treated as empty. Rows with a null id are
    excluded from matching and keep all their bytes. Rows that share an id are treated as one document and have the
    same offsets removed. Empty input returns no rows.
    """
    spans = materialize_to_storage(
        find_repeated_spans(docs, min_bytes, **tuning_options)
    )
    schema = "removed array<struct<start: bigint, end: bigint>>, kept binary"
    return add_columns(attach_spans(docs, spans, "removed"), _remove_spans, schema)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 8 << 20,
    fan_in: int = 512,
    crowd: int = 4096,
) -> DataFrame:
    """Return possibly overlapping (doc_id, start, end) spans covering exactly what ``remove_repeated_bytes`` removes.

    Each shard holds the suffixes of about ``shard_bytes`` of text. With more than ``fan_in`` shards, the shuffle uses
    multiple levels to keep runs long. To mitigate skew, a hot anchor (one with more than about ``crowd`` distinct
    contexts) is expanded into individual windows, which are distributed across all shards. These three parameters
    do not affect the result.
    """
    if not _ANCHOR_BYTES <= min_bytes <= _WINDOWS_PER_BATCH:
        raise ValueError(
            f"min_bytes must be between {_ANCHOR_BYTES} and {_WINDOWS_PER_BATCH}"
        )
    # Materialized rows have a deterministic order, so a retried task produces the same blocks.
    texts = materialize_if_needed(
        ensure_parallelism(select_id_and_text(docs).filter("doc_id is not null"))
    )
    hot_anchors, total_windows = _estimate_anchor_stats(texts, min_bytes, crowd)
    num_shards, num_levels = shard_count(docs, total_windows, shard_bytes), 1
    while fan_in**num_levels < num_shards:
        num_levels += 1
    fan_out = next(
        candidate
        for candidate in range(1, fan_in + 1)
        if candidate**num_levels >= num_shards
    )
    sorter, hot_anchors = _SuffixSorter(
        min_bytes, num_shards
    ), docs.sparkSession.sparkContext.broadcast(hot_anchors)

    def shuffle_and_merge(
        runs: DataFrame, group_size: int, next_group_size: int
    ) -> DataFrame:
        runs_by_task = repartition_evenly(
            runs, "task", -(-num_shards // group_size) * group_size
        ).groupBy("task")
        return runs_by_task.applyInArrow(
            lambda table: sorter.merge(table, next_group_size),
            _RUNS_SCHEMA if next_group_size else _SPANS_SCHEMA,
        )

    def sort_block(block: pa.RecordBatch) -> Iterator[list]:
        return sorter.first_runs(
            block, hot_anchors.value, TaskContext.get().partitionId(), group_sizes[0]
        )

    group_sizes = [fan_out**level for level in reversed(range(num_levels))]
    runs = map_blocks(texts, sort_block, _RUNS_SCHEMA)
    for group_size, next_group_size in zip(group_sizes, [*group_sizes[1:], 0]):
        runs = shuffle_and_merge(runs, group_size, next_group_size)
    return runs


def _estimate_anchor_stats(
    texts: DataFrame, window_size: int, crowd: int
) -> tuple[np.ndarray, int]:
    """Estimate the hot anchor hashes and the total window count from a sample, for load balancing the sort."""

    def sample_anchors(block: pa.RecordBatch) -> Iterator[list]:
        data, offsets = to_utf8_bytes(block["text"])
        window_starts, window_counts, anchors = _find_anchors(
            data, offsets, window_size
        )
        if len(window_starts):
            words = _words(data)
            context_hashes = splitmix64(
                splitmix64(words[window_starts])
                + words[
                    window_starts + window_counts + window_size - 1 - WORD_BYTES
                ].view(np.int64)
            )
            is_sampled = context_hashes % _ANCHOR_SAMPLE_INTERVAL == 0
            yield [
                _anchor_hashes(data, anchors[is_sampled]),
                context_hashes[is_sampled],
                window_counts[is_sampled] * _ANCHOR_SAMPLE_INTERVAL,
            ]

    anchor_stats = map_blocks(
        texts, sample_anchors, "anchor bigint, surroundings bigint, windows bigint"
    ).groupBy("anchor")
    anchor_stats = materialize_to_storage(
        anchor_stats.agg(
            F.count_distinct("surroundings").alias("kinds"),
            F.sum("windows").alias("windows"),
        )
    )
    hot_anchors = (
        anchor_stats.filter(F.col("kinds") * _ANCHOR_SAMPLE_INTERVAL > crowd)
        .orderBy(F.desc("kinds"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return (
        hot_anchors.toArrow()["anchor"].to_numpy(),
        anchor_stats.agg(F.sum("windows")).first()[0],
    )


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian 64-bit word starting at each byte offset."""
    return np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1)


def _anchor_hashes(data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    words = _words(data)
    return splitmix64(
        splitmix64(words[anchors]) + words[anchors + WORD_BYTES].view(np.int64)
    )


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (first window offset, window count, anchor offset) for each range of windows in a text sharing an anchor.

    A window's anchor is its 16-byte substring with the minimum hash. Ties go to the leftmost substring.
    """
    n_windows = len(data) - window_size + 1
    n_candidates = window_size - _ANCHOR_BYTES + 1
    if n_windows <= 0:
        return tuple(np.empty((3, 0), np.int64))
    range_starts = []
    anchors = []
    positions = np.arange(_WINDOWS_PER_BATCH + n_candidates, dtype=np.uint64)
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        words = _words(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1]
        ).copy()
        hashes = (
            words[:-WORD_BYTES] * _HASH_MULTIPLIERS[0] + words[WORD_BYTES:]
        ) * _HASH_MULTIPLIERS[1]
        minimizers = sliding_minima(
            hashes & ~_POSITION_MASK | positions[: len(hashes)], n_candidates
        )
        change_points = np.r_[0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
        range_starts.append(batch_start + change_points)
        anchors.append(
            batch_start + (minimizers[change_points] & _POSITION_MASK).astype(np.int64)
        )
    range_starts = np.concatenate(range_starts)
    anchors = np.concatenate(anchors)
    range_starts = range_starts[changes(anchors)]
    anchors = anchors[changes(anchors)]
    text_indices = np.searchsorted(offsets, anchors, "right") - 1
    start = np.maximum(range_starts, offsets[text_indices])
    end = np.minimum(
        np.r_[range_starts[1:], n_windows], offsets[text_indices + 1] - window_size + 1
    )
    return start[start < end], (end - start)[start < end], anchors[start < end]


@dataclass(frozen=True)
class _SuffixSorter:
    """Sort and merge stages of the distributed suffix sort.

    At each level, a group of ``group_size`` adjacent shards shares that many tasks. The final group size is 1.
    """

    size: int
    shards: int

    @property
    def _widths(self) -> tuple[int, int]:
        width = self.size // WORD_BYTES * WORD_BYTES + WORD_BYTES
        return width, width - _ANCHOR_BYTES

    def first_runs(
        self,
        block: pa.RecordBatch,
        hot_anchors: np.ndarray,
        source_id: int,
        group_size: int,
    ) -> Iterator[list]:
        """Sort a block's suffixes into initial runs, partitioned by shard group."""
        data, offsets = to_utf8_bytes(block["text"])
        window_ranges, (width, context_width) = (
            _find_anchors(data, offsets, self.size),
            self._widths,
        )
        forward = sliding_window_view(np.r_[data, np.zeros(width, np.uint8)], width)
        backward = sliding_window_view(
            np.r_[data[::-1], np.zeros(width, np.uint8)], context_width
        )
        for batch_start in range(0, len(window_ranges[0]), _SUFFIXES_PER_RUN):
            window_starts, window_counts, anchors = (
                values[batch_start : batch_start + _SUFFIXES_PER_RUN]
                for values in window_ranges
            )
            rows = np.searchsorted(offsets, anchors, "right") - 1
            hashes = _anchor_hashes(data, anchors)
            doc_id = block["doc_id"].to_numpy()[rows]
            doc_offset = anchors - offsets[rows]
            length = window_starts + window_counts - 1 + self.size - anchors
            context_length = anchors - window_starts
            text = forward[anchors] * prefix_mask(length, width).view(np.uint8)
            context = backward[len(data) - anchors] * prefix_mask(
                context_length, context_width
            ).view(np.uint8)
            suffixes = Suffixes(
                hashes % self.shards,
                doc_id,
                doc_offset,
                length,
                context_length,
                np.zeros_like(context_length),
                text,
                context,
            )
            spans, is_hot = [], np.isin(hashes, hot_anchors)
            if is_hot.any():
                deduped, duplicate_spans = self._settle(
                    self._sorted(suffixes[is_hot], group_size)
                )
                suffixes = suffixes[~is_hot]
                spans = [duplicate_spans]
                for start, end in split_by_weight(
                    deduped.length + deduped.lead - self.size + 1, _SUFFIXES_PER_RUN
                ):
                    windows, duplicate_spans = self._settle(
                        self._sorted(
                            self._single_windows(deduped[start:end]), group_size
                        )
                    )
                    yield _partition_run(
                        windows, [duplicate_spans], source_id, group_size
                    )
            deduped, duplicate_spans = self._settle(self._sorted(suffixes, group_size))
            yield _partition_run(
                deduped, [*spans, duplicate_spans], source_id, group_size
            )

    def merge(self, table: pa.Table, next_group_size: int) -> pa.Table:
        """Merge a task's runs and partition them for the next level. At the final level, return all duplicate spans."""
        runs = table["run"].drop_null().to_pylist()
        deduped = None
        spans = [unpack_payloads(table["spans"].drop_null().to_pylist(), 4)]
        if runs:
            deduped, duplicate_spans = self._settle(
                merge_runs(*decode_runs(runs, *self._widths))
            )
            spans.append(duplicate_spans)
        if not next_group_size:
            return pa.table(
                list(np.concatenate(spans, axis=1)[1:]),
                names=["doc_id", "start", "end"],
            )
        return pa.table(
            _partition_run(deduped, spans, table["task"][0].as_py(), next_group_size),
            names=table.column_names,
        )

    def _sorted(self, suffixes: Suffixes, group_size: int) -> Suffixes:
        suffixes = suffixes[
            argsort_byte_strings(
                suffixes.text, suffixes.length, suffixes.shard // group_size
            )
        ]
        return replace(suffixes, lcp=compute_lcp_array(suffixes.text, suffixes.length))

    def _single_windows(self, suffixes: Suffixes) -> Suffixes:
        """Expand suffixes into one row per window, sharded by a hash of the window's full content."""
        (width, context_width), window_counts = (
            self._widths,
            suffixes.length + suffixes.lead - self.size + 1,
        )
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        shift = concat_ranges(-suffixes.lead, window_counts)
        text_with_context = np.hstack([suffixes.before[:, ::-1], suffixes.text])
        text = sliding_window_view(text_with_context, width, axis=1)[
            rows, context_width + shift
        ]
        text[:, self.size :] = 0
        hashes = splitmix64(
            (
                text.view(np.int64)
                * (splitmix64(np.arange(1, width // WORD_BYTES + 1)) | 1)
            ).sum(axis=1)
        )
        zeros = np.zeros_like(rows)
        start = suffixes.start[rows] + shift
        context = np.zeros((len(rows), context_width), np.uint8)
        return Suffixes(
            hashes % self.shards,
            suffixes.doc_id[rows],
            start,
            zeros + self.size,
            zeros,
            zeros,
            text,
            context,
        )

    def _settle(self, run: Suffixes) -> tuple[Suffixes, np.ndarray]:
        """Deduplicate a sorted run. Return the suffixes that may hold a first occurrence, and the duplicate spans.

        Windows starting ``shift`` bytes before two suffixes match if both the suffixes and their left contexts have
        long enough common prefixes. All windows of a suffix overlap, so its duplicate windows form a single span.
        """
        candidate_rows = np.flatnonzero(
            np.maximum(run.lcp, np.roll(run.lcp, -1)) + run.lead >= self.size
        )
        candidates = run.thinned(candidate_rows)
        window_size = self.size
        context_order = argsort_byte_strings(
            candidates.before,
            candidates.lead,
            np.cumsum(candidates.lcp < _ANCHOR_BYTES),
        )
        context_lcp = compute_lcp_array(
            candidates.before[context_order], candidates.lead[context_order]
        )
        context_rank = np.argsort(context_order)
        corpus_order = np.lexsort((candidates.start, candidates.doc_id))

        def find_duplicates(
            indices: np.ndarray, is_new_text: np.ndarray, is_new_context: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Given indices in corpus order, return all duplicates and those strictly after their first occurrence."""
            group_keys = (
                np.cumsum(is_new_text)[indices] << 32
                | np.cumsum(is_new_context)[context_rank[indices]]
            )
            _, first_indices, inverse = np.unique(
                group_keys, return_index=True, return_inverse=True
            )
            first_indices = indices[first_indices[inverse]]
            is_later = (
                candidates.doc_id[indices] != candidates.doc_id[first_indices]
            ) | (candidates.start[indices] != candidates.start[first_indices])
            return indices[indices != first_indices], indices[is_later]

        min_shift = np.full(len(candidates), window_size)
        max_shift = np.full(len(candidates), -1)
        keep_mask = np.ones(len(run), bool)
        duplicates, later_rows = find_duplicates(
            corpus_order,
            candidates.lcp < candidates.length,
            context_lcp < candidates.lead[context_order],
        )
        (
            min_shift[later_rows],
            max_shift[later_rows],
            keep_mask[candidate_rows[duplicates]],
        ) = (
            window_size - candidates.length[later_rows],
            candidates.lead[later_rows],
            False,
        )

        remaining = corpus_order[keep_mask[candidate_rows[corpus_order]]]
        anchor_ids = np.cumsum(candidates.lcp < _ANCHOR_BYTES)[remaining]
        remaining = remaining[np.bincount(anchor_ids)[anchor_ids] > 1]
        first_shift = window_size - candidates.length[remaining]
        last_shift = candidates.lead[remaining]
        for shift in range(last_shift.max(initial=-1) + 1):
            indices = remaining[(first_shift <= shift) & (shift <= last_shift)]
            _, later_rows = find_duplicates(
                indices, candidates.lcp < window_size - shift, context_lcp < shift
            )
            min_shift[later_rows], max_shift[later_rows] = (
                np.minimum(min_shift[later_rows], shift),
                shift,
            )
        spans = np.array(
            [
                candidates.shard,
                candidates.doc_id,
                candidates.start - max_shift,
                candidates.start - min_shift + window_size,
            ]
        )[:, max_shift >= 0]
        return run.thinned(np.flatnonzero(keep_mask)), spans


def _partition_run(
    run: Suffixes | None, spans: list[np.ndarray], source_id: int, group_size: int
) -> list[pa.Array]:
    """Partition a run and the accumulated (shard, doc_id, start, end) spans by shard group for the shuffle.

    A span is routed to the same task as its suffix, so each task receives equivalent input if the sender is retried.
    """
    spans, run_payloads = np.concatenate(spans, axis=1), {}
    if run:
        order = np.argsort(run.shard // group_size, kind="stable")
        run_payloads = {
            group_id: front_encode(run.thinned(order[group_slice]))
            for group_id, group_slice in iter_key_slices(run.shard[order] // group_size)
        }
    spans = spans[:, np.argsort(spans[0])]
    span_payloads = {
        group_id: pack(spans[:, group_slice])
        for group_id, group_slice in iter_key_slices(spans[0] // group_size)
    }
    group_ids = sorted(run_payloads.keys() | span_payloads.keys())
    payload_columns = [
        pa.array(map(payloads.get, group_ids), pa.binary())
        for payloads in (run_payloads, span_payloads)
    ]
    return [
        pa.array(
            [group_id * group_size + source_id % group_size for group_id in group_ids],
            pa.int32(),
        ),
        *payload_columns,
    ]


def _remove_spans(block: pa.RecordBatch) -> list:
    """Merge each text's sorted spans where they overlap or touch. Return the merged spans and the remaining bytes."""
    (data, offsets), spans = to_utf8_bytes(block["text"]), block["removed"].flatten()
    rows = np.repeat(
        np.arange(block.num_rows), block["removed"].value_lengths().to_numpy()
    )
    start, end = (
        np.minimum(offsets[rows] + bound.to_numpy(), offsets[rows + 1])
        for bound in spans.flatten()
    )
    rows, start, end = (
        rows[start < end],
        start[start < end],
        np.maximum.accumulate(end[start < end]),
    )
    is_new_span = changes(rows) | (start > np.roll(end, 1))
    rows, start, end = (
        rows[is_new_span],
        start[is_new_span],
        end[np.roll(is_new_span, -1)],
    )

    boundaries = np.r_[0, np.column_stack([start, end]).ravel(), len(data)]
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    removed_lengths = np.bincount(rows, end - start, block.num_rows).astype(np.int64)
    merged_spans = pa.StructArray.from_arrays(
        [start - offsets[rows], end - offsets[rows]], ["start", "end"]
    )
    return [
        to_list_array(merged_spans, np.bincount(rows, minlength=block.num_rows)),
        from_bytes(kept_bytes, offsets - lengths_to_offsets(removed_lengths)),
    ]
