"""Helpers for converting between Arrow columns and NumPy arrays inside tasks."""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a list column to a matrix with one row per vector. Raises ``ValueError`` if the dimensions differ."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) != 1 or not lengths[0]:
        raise ValueError(
            f"vectors must all have the same dimension, but have {lengths}"
        )
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), lengths[0])
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def value_codes(column: ArrowColumn) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.index_in(column, pc.unique(column)).to_numpy().astype(np.int64)


def run_starts(codes: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])


def rebatch(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int = sys.maxsize
) -> Iterator[pa.Table]:
    """Regroup batches of any size into non-empty tables of ``max_rows`` rows, flushing early at ``max_bytes``."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        row_bytes = max(batch.nbytes, 1) / max(batch.num_rows, 1)
        while batch.num_rows:
            n_rows = min(
                max_rows - buffered_rows,
                math.ceil((max_bytes - buffered_bytes) / row_bytes),
                batch.num_rows,
            )
            head = batch.slice(0, n_rows)
            batch = batch.slice(n_rows)
            buffer.append(head)
            buffered_rows = buffered_rows + n_rows
            buffered_bytes = buffered_bytes + head.nbytes
            if buffered_rows == max_rows or buffered_bytes >= max_bytes:
                block = pa.Table.from_batches(buffer).combine_chunks()
                buffer = []
                buffered_rows = 0
                buffered_bytes = 0
                yield block
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
