"""Task-local operations on suffix runs: sorting, front coding, and k-way merging with LCP-aware loser trees.

LCP is the length of the longest common prefix of a suffix and its predecessor (Bingmann, Eberle and Sanders, 2017).
"""

import struct
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from pagequarry.llm.parcels import pack, unpack
from pagequarry.llm.texts import changes, from_bytes, lengths_to_offsets

WORD_BYTES = 8

_HEADER = struct.Struct("<I")


@dataclass(frozen=True)
class Suffixes:
    """Suffixes truncated to ``length`` bytes, each with ``lead`` bytes of left context stored reversed in ``before``.

    ``text`` and ``before`` are zero-padded matrices; the other fields have one value per row.
    """

    shard: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray
    lcp: np.ndarray
    text: np.ndarray
    before: np.ndarray

    def __len__(self) -> int:
        return len(self.shard)

    def __getitem__(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(getattr(self, field.name)[rows] for field in fields(self)))

    def thinned(self, rows: np.ndarray) -> "Suffixes":
        """Select rows of a sorted run by ascending index, deriving their LCPs from the existing LCP array."""
        lcp = np.zeros(len(rows), np.int64)
        if len(rows) > 1:
            lcp[1:] = np.minimum.reduceat(self.lcp[: rows[-1] + 1], rows[:-1] + 1)
        return replace(self[rows], lcp=lcp)


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``lengths[i]`` columns of row ``i``."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def argsort_byte_strings(
    matrix: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return the indices that sort padded byte strings by group, then lexicographically."""
    strings = from_bytes(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )
    prefix_keys = groups << 32 | np.ascontiguousarray(matrix[:, :4]).view(">u4")[:, 0]
    sort_keys = pa.table({"head": prefix_keys, "string": strings, "length": lengths})
    return (
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        .to_numpy()
        .view(np.int64)
    )


def compute_lcp_array(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the LCP of each row of a padded matrix with the previous row. The last column must be padding."""
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(matrix), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcp


def front_encode(run: Suffixes) -> bytes:
    """Serialize and compress a sorted run, omitting the prefix that each suffix shares with its predecessor."""
    lcp = np.r_[0, run.lcp[1:]]
    width = run.text.shape[1]
    tails = run.text[prefix_mask(run.length, width) > prefix_mask(lcp, width)]
    metadata = pack([run.shard, run.doc_id, run.start, run.length, run.lead, lcp])
    payload = (
        tails.tobytes()
        + run.before[prefix_mask(run.lead, run.before.shape[1])].tobytes()[::-1]
    )
    return _HEADER.pack(len(metadata)) + metadata + zstandard.compress(payload, 1)


def decode_runs(
    runs: list[bytes], width: int, context_width: int
) -> tuple[Suffixes, np.ndarray]:
    """Decode front-coded runs, returning the concatenated suffixes and the run offsets."""
    metadata, tails, contexts = [], [], []
    for run in runs:
        metadata_end = _HEADER.size + _HEADER.unpack_from(run)[0]
        metadata.append(unpack(run[_HEADER.size : metadata_end]))
        payload = zstandard.decompress(run[metadata_end:])
        context_start = len(payload) - metadata[-1][4].sum()
        tails.append(payload[:context_start])
        contexts.append(payload[context_start:][::-1])
    shard, doc_id, start, length, context_length, lcp = np.concatenate(metadata, axis=1)
    text = np.zeros((len(lcp), width), np.uint8)
    context = np.zeros((len(lcp), context_width), np.uint8)
    text[prefix_mask(length, width) > prefix_mask(lcp, width)] = np.frombuffer(
        b"".join(tails), np.uint8
    )
    context[prefix_mask(context_length, context_width)] = np.frombuffer(
        b"".join(contexts), np.uint8
    )
    rows = np.arange(len(lcp))
    for column in range(lcp.max(initial=0)):
        rows = rows[lcp[rows] > column]
        is_range_start = changes(rows - np.arange(len(rows)))
        text[rows, column] = text[rows[is_range_start] - 1, column][
            np.cumsum(is_range_start) - 1
        ]
    run_offsets = lengths_to_offsets(np.array([run.shape[1] for run in metadata]))
    return (
        Suffixes(shard, doc_id, start, length, context_length, lcp, text, context),
        run_offsets,
    )


def merge_runs(runs: Suffixes, run_offsets: np.ndarray) -> Suffixes:
    """Merge the sorted runs delimited by ``run_offsets`` into a single run with its LCP array.

    The key space is range-partitioned, with one loser tree per range, and all trees advance in lockstep using
    vectorized operations. Each node stores the loser of its last comparison and that loser's LCP with the winner.
    When two LCPs differ, they alone decide the comparison; otherwise bytes are compared starting at that LCP.
    """
    next_row, end_row = _key_ranges(runs, run_offsets)
    (n_trees, n_leaves), sizes = next_row.shape, (end_row - next_row).sum(axis=1)
    largest_first = np.argsort(-sizes, kind="stable")
    output_offsets = lengths_to_offsets(sizes)[largest_first]
    sizes = sizes[largest_first]
    next_row, end_row = next_row[largest_first], end_row[largest_first]
    comparator = _SuffixComparator(runs)
    sentinel = len(runs)

    losers, loser_lcps = np.empty((2, n_trees, n_leaves), np.int64)
    winners, lcps = np.where(next_row < end_row, next_row, sentinel), np.where(
        next_row < end_row, 0, -1
    )
    while (half := winners.shape[1] // 2) > 0:
        operands = [
            values[:, side::2].ravel() for side in (0, 1) for values in (winners, lcps)
        ]
        winners, lcps, *loser_state = (
            values.reshape(n_trees, half) for values in comparator.play(*operands)
        )
        losers[:, half : 2 * half], loser_lcps[:, half : 2 * half] = loser_state

    winners, lcps, losers, loser_lcps, end_row = (
        a.ravel() for a in (winners, lcps, losers, loser_lcps, end_row)
    )
    run_ids = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    run_lcps = np.r_[runs.lcp, -1]
    order, merged_lcps = np.empty((2, len(runs)), np.int64)
    for step, n_active in enumerate(
        np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()
    ):
        winners, tree_offsets, positions = (
            winners[:n_active],
            np.arange(n_active) * n_leaves,
            output_offsets[:n_active] + step,
        )
        order[positions], merged_lcps[positions] = winners, lcps[:n_active]
        leaf = run_ids[winners]
        winners = np.where(
            winners + 1 < end_row[tree_offsets + leaf], winners + 1, sentinel
        )
        lcps = run_lcps[winners]
        for level in range(1, n_leaves.bit_length()):
            nodes = tree_offsets + ((leaf + n_leaves) >> level)
            result = comparator.play(winners, lcps, losers[nodes], loser_lcps[nodes])
            winners, lcps, losers[nodes], loser_lcps[nodes] = result
    boundaries = output_offsets[output_offsets > 0]
    merged_lcps[boundaries] = comparator.compare(
        order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
    )[1]
    return replace(runs[order], lcp=merged_lcps)


def _key_ranges(
    runs: Suffixes, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end row of each run within each tree's key range, indexed by (tree, leaf)."""
    prefix_keys = (
        np.ascontiguousarray(runs.text[:, :WORD_BYTES])
        .view(">u8")[:, 0]
        .astype(np.uint64)
    )
    n_leaves = 1
    while n_leaves < len(run_offsets) - 1:
        n_leaves *= 2
    splitters = np.unique(np.sort(prefix_keys)[:: max(n_leaves // 2, 32)])
    boundaries = np.zeros((len(splitters) + 1, n_leaves), np.int64)
    for leaf, (start, end) in enumerate(zip(run_offsets, run_offsets[1:])):
        boundaries[:-1, leaf], boundaries[-1, leaf] = (
            start + np.searchsorted(prefix_keys[start:end], splitters),
            end,
        )
    return boundaries[:-1], boundaries[1:]


class _SuffixComparator:
    """Compares suffixes using their known LCPs with a common smaller suffix. An LCP of -1 marks an exhausted run."""

    def __init__(self, runs: Suffixes):
        self._width = runs.text.shape[1]
        self._lengths = runs.length
        self._bytes = np.r_[runs.text.ravel(), np.zeros(self._width, np.uint8)]
        self._words = np.ndarray(
            len(self._bytes) - WORD_BYTES + 1, "<u8", self._bytes, strides=1
        )
        self._rests = sliding_window_view(self._bytes, self._width)

    def play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ) -> tuple:
        """Return the winners (smaller suffixes), their unchanged LCPs, the losers, and their LCPs with the winners."""
        right_wins = right_lcp > left_lcp
        pair_lcp = np.minimum(left_lcp, right_lcp)
        tied = ((left_lcp == right_lcp) & (pair_lcp >= 0)).nonzero()[0]
        if len(tied):
            right_wins[tied], pair_lcp[tied] = self.compare(
                left[tied], right[tied], pair_lcp[tied]
            )
        winners = np.where(right_wins, right, left)
        return (
            winners,
            np.maximum(left_lcp, right_lcp),
            left + right - winners,
            pair_lcp,
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each right suffix is smaller and each pair's LCP, skipping the first ``known_lcp`` bytes."""
        left_offset = left * self._width + known_lcp
        right_offset = right * self._width + known_lcp
        diff_bits = self._words[left_offset] ^ self._words[right_offset]
        match_length = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.int64)
        long_matches = (match_length == WORD_BYTES).nonzero()[0]
        if len(long_matches):
            mismatches = (
                self._rests[left_offset[long_matches]]
                != self._rests[right_offset[long_matches]]
            )
            mismatches[:, -1] = True
            match_length[long_matches] = mismatches.argmax(axis=1)
        left_length = self._lengths[left]
        right_length = self._lengths[right]
        remaining_length = np.minimum(left_length, right_length) - known_lcp
        right_is_smaller = (
            self._bytes[right_offset + match_length]
            < self._bytes[left_offset + match_length]
        )
        return np.where(
            match_length < remaining_length,
            right_is_smaller,
            right_length < left_length,
        ), known_lcp + np.minimum(match_length, remaining_length)
