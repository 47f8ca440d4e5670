"""Whole blocks of texts as flat arrays, inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], name: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into non-empty blocks with about ``size`` bytes or list items in one column. Rows stay whole."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[name].type)
            else pc.binary_length
        )
        for start, end in split_by_weight(
            measure(batch[name]).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, size
        ):
            yield batch.slice(start, end - start)


def split_by_weight(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive non-empty ranges of about equal weight, none heavier than ``size`` plus its last item."""
    before = lengths_to_offsets(weights)
    parts = max(1, -(-int(before[-1]) // size))
    cuts = np.unique(
        np.r_[
            np.searchsorted(before[:-1], np.arange(parts) * before[-1] // parts),
            len(weights),
        ]
    )
    return zip(cuts[:-1].tolist(), cuts[1:].tolist())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in some column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return changed


def sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    covered = 1
    while step := min(covered, size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def decode_utf8(texts: pa.Array) -> list[str]:
    """The texts as strings. A null is empty, and bytes that are not UTF-8 become replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all texts, with a line break before and after each, and where each text starts and ends."""
    strings = decode_utf8(texts)
    bounds = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
    return (
        np.frombuffer("\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32),
        bounds[:-1] + 1,
        bounds[1:],
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets that part them. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class SegmentEncoder:
    """Tokenizes texts in segments that no token crosses, so that a segment which recurs is encoded only once.

    ``encode`` turns a list of segments into their ids as little-endian 32-bit integers. Up to ``capacity`` short
    segments are remembered from block to block.
    """

    _LONGEST_REMEMBERED = 32

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], capacity: int = 650_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._known = {}

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray, may_cut: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offsets that part them. ``may_cut[a, b]`` allows a cut between two bytes."""
        cuts = np.ones(len(data) + 1, bool)
        if len(data) > 1:
            cuts[1:-1] = may_cut.ravel().take(
                np.ndarray(len(data) - 1, ">u2", data, strides=1)
            )
        cuts[offsets] = True
        cuts = np.flatnonzero(cuts)
        segments = from_bytes(data, cuts).dictionary_encode()
        ids, bounds = to_utf8_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return ids.view("<i4"), bounds[np.searchsorted(cuts, offsets)] // 4

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        segments = distinct.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, segments))
        missing = [place for place, ids in enumerate(found) if ids is None]
        for place, ids in zip(
            missing, self._encode([segments[place] for place in missing]), strict=True
        ):
            found[place] = ids
        short = (
            place
            for place in missing
            if len(segments[place]) <= self._LONGEST_REMEMBERED
        )
        for place in islice(short, self._capacity - len(self._known)):
            self._known[segments[place]] = found[place]
        return pa.array(found, pa.large_binary())
