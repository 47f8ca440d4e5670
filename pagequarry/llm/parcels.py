"""Serialise many small records into one binary payload, for shuffles where per-row overhead would dominate."""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

from pagequarry.llm.texts import changes

_SHAPE_HEADER = struct.Struct("<BI")


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress int64 columns into a payload. Bytes are grouped by significance so that small values compress well."""
    matrix = np.ascontiguousarray(columns, "<i8")
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return _SHAPE_HEADER.pack(*matrix.shape) + zstandard.compress(
        byte_planes.tobytes(), 1
    )


def unpack(parcel: bytes) -> np.ndarray:
    """Decompress a payload into a matrix with one row per packed column."""
    n_columns, n_records = _SHAPE_HEADER.unpack_from(parcel)
    byte_planes = np.frombuffer(
        zstandard.decompress(parcel[_SHAPE_HEADER.size :]), np.uint8
    ).reshape(n_columns, 8, n_records)
    matrix = np.empty((n_columns, n_records, 8), np.uint8)
    for byte_index in range(8):
        matrix[:, :, byte_index] = byte_planes[:, byte_index]
    return matrix.view("<i8").reshape(n_columns, n_records)


def unpack_payloads(payloads: Sequence[bytes], n_columns: int) -> np.ndarray:
    """Unpack zero or more payloads of ``n_columns`` columns each and concatenate their records."""
    return np.concatenate(
        [np.empty((n_columns, 0), np.int64), *map(unpack, payloads)], axis=1
    )


def iter_key_slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over the distinct keys of a sorted array, each with the slice it occupies."""
    bounds = [*np.flatnonzero(changes(keys)).tolist(), len(keys)]
    return zip(keys[bounds[:-1]].tolist(), map(slice, bounds, bounds[1:]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)
