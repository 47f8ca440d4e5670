"""In-memory n-gram tables used within tasks: int64 matrices with one column per record and mostly small values."""

import struct
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard

from pagequarry.llm.texts import changes, lengths_to_offsets

_HEADER = struct.Struct("<BIII?")
_SMALL_VALUE_BOUND = 1 << 30


def deduplicate_columns(
    table: np.ndarray, leading_key: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one representative per group of equal columns, and the group ID of every column.

    Groups are sorted by ``leading_key`` (small integers) and then lexicographically, so columns that share a prefix
    are adjacent. The relative order of any two columns is independent of the rest of the table.
    """
    rows = [*([] if leading_key is None else [leading_key]), *_encode_32bit(table)[0]]
    indices = np.arange(table.shape[1])
    index_bits = table.shape[1].bit_length()
    keys, free_bits = [], -1
    for row in rows:
        bits = int(row.max(initial=0)).bit_length()
        if bits > free_bits:
            keys.append(row.astype(np.int64))
            free_bits = 63 - index_bits - bits
        else:
            keys[-1] <<= bits
            keys[-1] |= row
            free_bits -= bits
    # Packing each key's index into its low bits gives a stable sort that is several times faster than argsort.
    order, sorted_keys = None, []
    while keys:
        key = keys.pop() if order is None else keys.pop().take(order)
        key <<= index_bits
        key |= indices
        key.sort()
        perm = key & ((1 << index_bits) - 1)
        key >>= index_bits
        order, sorted_keys = perm if order is None else order.take(perm), [
            key,
            *(k.take(perm) for k in sorted_keys),
        ]
    is_group_start = changes(*sorted_keys)
    group_ids = indices
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order.compress(is_group_start), group_ids


class PrefixIndex:
    """A trie over the column prefixes of a table that is sorted in ``deduplicate_columns`` order.

    ``starts[n]`` holds the index of the first column for each prefix of length ``n + 1``. Most nodes have only one
    child, so the first child is stored inline and only the remaining children go in a hash index.
    """

    def __init__(self, table: np.ndarray):
        encoded, self._bound, large_values = _encode_32bit(table)
        is_start = changes(encoded[0])
        self._large = pd.Index(large_values)
        self._ways = []
        self.starts = [np.flatnonzero(is_start)]
        self._shortest = np.full(self._bound + len(large_values) + 1, -1)
        self._shortest[encoded[0].take(self.starts[0])] = np.arange(len(self.starts[0]))
        for row in encoded[1:]:
            starts = np.flatnonzero(is_start | changes(row))
            is_first_child = is_start.take(starts)
            values = row.take(starts)
            first_ids = np.flatnonzero(is_first_child)
            sibling_ids = np.flatnonzero(~is_first_child)
            keys = (
                sibling_ids - np.arange(1, len(sibling_ids) + 1)
            ) << 32 | values.take(sibling_ids)
            first_children = np.full((len(first_ids) + 1, 2), -1, np.int32)
            first_children[:-1, 0], first_children[:-1, 1] = (
                values.take(first_ids),
                first_ids,
            )
            self._ways.append((first_children, pd.Index(keys), np.r_[sibling_ids, -1]))
            self.starts.append(starts)
            is_start[starts] = True

    def find(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each prefix length, return the prefix ID of every column in ``queries``, or -1 if it is not found."""
        encoded = queries.copy()
        large_idx = np.flatnonzero(encoded.view(np.uint64) >= self._bound)
        large_ids = self._large.get_indexer(encoded.take(large_idx))
        encoded.put(large_idx, np.where(large_ids < 0, -1, self._bound + large_ids))
        prefix_ids = [self._shortest.take(encoded[0])]
        for row, (first_children, keys, sibling_ids) in zip(encoded[1:], self._ways):
            values, child_ids = first_children.take(prefix_ids[-1], axis=0).T
            misses = np.flatnonzero((values != row) & (child_ids >= 0))
            child_ids = child_ids.astype(np.int64)
            child_ids[misses] = sibling_ids.take(
                keys.get_indexer(prefix_ids[-1].take(misses) << 32 | row.take(misses))
            )
            prefix_ids.append(child_ids)
        return prefix_ids


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` from each start up to the next. Faster than ``reduceat`` for short segments."""
    prefix_sums = lengths_to_offsets(values)
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1])


def expand_run_sums(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each value, the sum of its run. ``is_run_start`` marks the first value of each run."""
    starts = np.flatnonzero(is_run_start)
    return np.repeat(segment_sums(values, starts), np.diff(starts, append=len(values)))


def pack(rows: Sequence[np.ndarray], in_order: bool = False) -> bytes:
    """Compress a table losslessly. Set ``in_order`` for a sorted table to delta-encode its first two rows."""
    encoded, bound, large_values = _encode_32bit(np.asarray(rows, np.int64))
    if in_order:
        encoded[0, 1:] -= encoded[0, :-1]
        encoded[1:2, 1:] -= encoded[1:2, :-1] * (encoded[0, 1:] == 0)
    byte_widths = bytes(
        (int(row_max).bit_length() + 7) // 8
        for row_max in encoded.view(np.uint32).max(axis=1, initial=0)
    )
    stream = zstandard.ZstdCompressor(1).compressobj(
        sum(byte_widths) * encoded.shape[1]
    )
    parts = [
        _HEADER.pack(*encoded.shape, bound, len(large_values), in_order),
        byte_widths,
        large_values.astype("<i8").tobytes(),
    ]
    for row, byte_width in zip(encoded, byte_widths):
        for _ in range(byte_width):
            # Bytes within one byte plane of a row are similar, so each plane gets its own block and entropy code.
            parts += [
                stream.compress(row.astype(np.uint8)),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
            row >>= 8
    return b"".join([*parts, stream.flush()])


def unpack(parcel: bytes) -> np.ndarray:
    """Decompress a table serialized by ``pack``."""
    width, length, bound, n_large, in_order = _HEADER.unpack_from(parcel)
    body = memoryview(parcel)[_HEADER.size :]
    byte_widths = body[:width]
    large_values = np.frombuffer(body, "<i8", n_large, width).copy()
    planes = np.frombuffer(
        zstandard.decompress(body[width + large_values.nbytes :]), np.uint8
    ).reshape(sum(byte_widths), length)
    encoded = np.zeros((width, length), np.int32)
    for row, byte_width, end in zip(encoded, byte_widths, accumulate(byte_widths)):
        for plane in planes[end - byte_width : end][::-1]:
            row <<= 8
            row |= plane
    if in_order:
        starts = np.flatnonzero(
            changes(np.cumsum(encoded[0], dtype=np.int32, out=encoded[0]))
        )
        for row in encoded[1:2]:
            row[starts[1:]] -= np.add.reduceat(row, starts, dtype=np.int32)[:-1]
            np.cumsum(row, dtype=np.int32, out=row)
    table = encoded.astype(np.int64)
    if n_large:
        large_idx = np.flatnonzero(encoded >= bound)
        table.put(large_idx, large_values.take(encoded.take(large_idx) - bound))
    return table


def unpack_tables(payloads: Sequence[bytes], width: int) -> np.ndarray:
    """Unpack zero or more tables of ``width`` rows and concatenate their columns."""
    return np.concatenate(
        [np.empty((width, 0), np.int64), *map(unpack, payloads)], axis=1
    )


def _encode_32bit(table: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Dictionary-encode large values. Return the int32 table, the bound where their codes start, and the dictionary."""
    values = table.ravel()
    large_idx = np.flatnonzero(values.view(np.uint64) >= _SMALL_VALUE_BOUND)
    encoded = values.astype(np.int32)
    large_ids, large_values = pd.factorize(values.take(large_idx), size_hint=1024)
    encoded[large_idx] = 0
    bound = int(encoded.max(initial=0)) + 1
    order = np.argsort(large_values)
    codes = np.empty(len(large_values), np.int32)
    codes[order] = np.arange(bound, bound + len(large_values))
    encoded[large_idx] = codes.take(large_ids)
    return encoded.reshape(table.shape), bound, large_values.take(order)
