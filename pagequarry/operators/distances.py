"""Task-local squared Euclidean distances: a fast all-pairs prefilter per block, then exact scoring of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.operators.arrays import to_matrix, value_codes
from pagequarry.operators.shortlist import round_half_up
from pagequarry.runtime import ship_package

_MAX_PAIRS_PER_BATCH = 1 << 21
_EXACT_DISTANCE_BATCH_SIZE = 64
_DUPLICATE_THRESHOLD = 64


def row_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sum of squared differences along the last axis, computed in float64."""
    differences = np.subtract(left, right, dtype=np.float64)
    return np.square(differences, out=differences).sum(axis=-1)


def with_distance(
    pairs: DataFrame, left: str, right: str, name: str = "score"
) -> DataFrame:
    """Add the distance between two vector columns: a batched ``functions.vectors.squared_l2`` for long vectors."""
    ship_package(pairs.sparkSession)

    @F.arrow_udf("double")
    def squared_distance(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_batched_row_distances(to_matrix(a), to_matrix(b)))

    return pairs.withColumn(name, squared_distance(left, right))


def _batched_row_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``row_distances`` in small batches to avoid holding either full matrix in float64."""
    batches = (
        slice(start, start + _EXACT_DISTANCE_BATCH_SIZE)
        for start in range(0, len(left), _EXACT_DISTANCE_BATCH_SIZE)
    )
    return np.concatenate(
        [row_distances(left[batch], right[batch]) for batch in batches]
    )


def split_query_batches(slots: np.ndarray, block_rows: int) -> Iterator[np.ndarray]:
    """Split the queries into batches whose distance matrix against one block takes a few megabytes."""
    batch_size = max(1, min(4096, _MAX_PAIRS_PER_BATCH // block_rows))
    return (
        slots[start : start + batch_size] for start in range(0, len(slots), batch_size)
    )


class VectorMatrix:
    """A matrix of vectors with precomputed squared norms for distance calculations."""

    def __init__(self, values: np.ndarray, norms: np.ndarray | None = None):
        self.values = values
        self.norms = (
            np.einsum("ij,ij->i", values, values, dtype=np.float64)
            if norms is None
            else norms
        )

    def take(self, rows: np.ndarray | slice) -> VectorMatrix:
        return VectorMatrix(self.values[rows], self.norms[rows])

    def slack(self, kind: type) -> np.ndarray:
        """Return each vector's contribution to the rounding error bound of a distance computed in dtype ``kind``."""
        return (self.values.shape[1] + 8) * float(np.finfo(kind).eps) * self.norms

    def factors(self, kind: type) -> np.ndarray:
        """Return the augmented rows (vector, squared norm - slack, 1).

        A row's dot product with (-2 * query, 1, query's squared norm - slack) is a lower bound on their distance.
        """
        return _append_columns(self.values, self.norms - self.slack(kind), 1, kind)

    @cached_property
    def single(self) -> np.ndarray:
        return self.factors(np.float32)


def pair_distances(
    left: VectorMatrix, rows: np.ndarray, right: VectorMatrix, columns: np.ndarray
) -> np.ndarray:
    """Return the distances between the given rows of two matrices, computed in float64."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _EXACT_DISTANCE_BATCH_SIZE):
        batch = slice(start, start + _EXACT_DISTANCE_BATCH_SIZE)
        scores[batch] = row_distances(
            left.values[rows[batch]], right.values[columns[batch]]
        )
    return scores


class DuplicateVectors:
    """The rows of a block grouped by identical vector, in tie-break order.

    Duplicates are equidistant from any query, so only the first k of each group can appear in its top k.
    """

    def __init__(self, order: np.ndarray, vectors: np.ndarray):
        self._order, self._vectors = order, vectors

    @classmethod
    def among(
        cls, block: VectorMatrix, labels: pa.Table, one_per: str | None = None
    ) -> DuplicateVectors | None:
        """Group a block's duplicate vectors, or return None if none occurs more than ``_DUPLICATE_THRESHOLD`` times."""
        if np.unique(block.norms, return_counts=True)[1].max() <= _DUPLICATE_THRESHOLD:
            return None
        # Distinct unit vectors often have the same norm, but rarely the same projection onto an arbitrary direction.
        direction = (
            np.sin(np.arange(1, block.values.shape[1] + 1, dtype=np.float32))
            / block.values.shape[1]
        )
        if (
            np.unique(np.vecdot(block.values, direction), return_counts=True)[1].max()
            <= _DUPLICATE_THRESHOLD
        ):
            return None
        buffers = [None, pa.py_buffer(np.ascontiguousarray(block.values))]
        vector_codes = value_codes(
            pa.Array.from_buffers(
                pa.binary(block.values[0].nbytes), labels.num_rows, buffers
            )
        )
        if np.bincount(vector_codes).max() <= _DUPLICATE_THRESHOLD:
            return None
        order = _argsort_by_label(labels)
        order = order[np.argsort(vector_codes[order], kind="stable")]
        if one_per:
            dedup_keys = vector_codes * labels.num_rows + value_codes(labels[one_per])
            order = order[np.sort(np.unique(dedup_keys[order], return_index=True)[1])]
        return cls(order, vector_codes[order])

    def leading(self, depth: int) -> np.ndarray:
        """Return the indices of the first ``depth`` rows for each distinct vector, in block order."""
        return np.sort(self._order[_first_n_per_run_mask(self._vectors, depth)])

    def first(
        self, mask: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) indices set in ``mask``, keeping at most ``depths[row]`` per distinct vector."""
        rows, positions = _mask_to_indices(mask.take(self._order, axis=1))
        keep = _first_n_per_run_mask(
            rows * mask.shape[1] + self._vectors[positions], depths[rows]
        )
        return rows[keep], self._order[positions[keep]]


class RoundedScoreOrder:
    """Sort order for a block's rows when scores are rounded before ranking: by rounded score, then by label."""

    def __init__(self, decimals: int, labels: pa.Table):
        self._decimals, self._labels = decimals, labels
        self.step = 10.0**-decimals

    def sort_keys(self, scores: np.ndarray) -> np.ndarray:
        """Return ascending sort keys for a score matrix with one column per row of the block."""
        return round_half_up(np.maximum(scores, 0), self._decimals) + self._nudges

    @cached_property
    def _nudges(self) -> np.ndarray:
        return np.argsort(_argsort_by_label(self._labels)) * (
            self.step / 2 / self._labels.num_rows
        )


class Distances:
    """Pairwise distances between a batch of queries (rows) and a block of the corpus (columns).

    A single float32 matrix product computes all pairs, with a rounding error bounded by a known multiple of the two
    squared norms. The product is therefore used only for bounds, never for final scores or tie-breaking.
    """

    def __init__(self, left: VectorMatrix, right: VectorMatrix, double: bool = False):
        dimension = left.values.shape[1]
        if dimension != right.values.shape[1]:
            raise ValueError(
                f"the queries have dimension {dimension}, but the corpus has {right.values.shape[1]}"
            )
        self._left, self._right = left, right
        self._kind = dtype = (
            np.float64
            if double or max(left.norms.max(), right.norms.max()) > 1e30
            else np.float32
        )
        self._row_slack = left.slack(dtype) + 1e-30
        self._column_slack = right.slack(dtype)
        query_factors = _append_columns(
            left.values, 1, left.norms - self._row_slack, dtype
        )
        query_factors[:, :dimension] *= -2
        self._lower = (
            query_factors
            @ (right.single if dtype is np.float32 else right.factors(dtype)).T
        )

    def exclude(self, mask: np.ndarray) -> None:
        """Exclude the pairs set in ``mask`` from the candidates."""
        np.putmask(self._lower, mask, np.inf)

    def contenders(
        self,
        depths: np.ndarray,
        cutoffs: np.ndarray,
        duplicates: DuplicateVectors | None,
        rounding: RoundedScoreOrder | None = None,
        group_starts: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that may be within a row's cutoff and among its ``depths[row]`` nearest.

        ``group_starts`` holds the offsets of contiguous column groups. If given, only each group's nearest counts.
        """
        tolerance = rounding.step if rounding else 0.0
        thresholds = np.minimum(cutoffs + tolerance, np.finfo(self._kind).max).astype(
            self._kind
        )
        mask = self._lower <= thresholds[:, None]
        # Once the top-k lists are full, so few pairs pass the cutoffs that exact scoring is cheaper than more pruning.
        if np.count_nonzero(mask) <= len(depths):
            return _mask_to_indices(mask)
        for depth, rows in _group_by_depth(
            depths, np.fromiter(map(np.count_nonzero, mask), np.int64) > 2 * depths
        ):
            mask[rows] &= _candidate_mask(
                self._lower[rows], self._upper(rows, tolerance), depth, group_starts
            )
        pairs = duplicates.first(mask, depths) if duplicates else _mask_to_indices(mask)

        # A model can return slightly different vectors for the same text, which float32 cannot distinguish. If many
        # such near-duplicates remain, a second product in float64 is far cheaper than scoring them all exactly.
        needs_refinement = (
            np.bincount(pairs[0], minlength=len(depths))
            > 2 * depths + mask.shape[1] // 32
        )
        if not needs_refinement.any():
            return pairs
        for depth, rows in _group_by_depth(depths, needs_refinement):
            refined = Distances(self._left.take(rows), self._right, double=True)
            refined.exclude(~mask[rows])
            bounds = refined._lower, refined._upper(np.arange(len(rows)), 0.0)
            mask[rows] &= _candidate_mask(
                *(map(rounding.sort_keys, bounds) if rounding else bounds),
                depth,
                group_starts,
            )
        return duplicates.first(mask, depths) if duplicates else _mask_to_indices(mask)

    def possibly_within(self, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs within ``radius``, possibly with false positives due to rounding error."""
        return _mask_to_indices(self._lower <= radius)

    def within(self, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return exactly the pairs whose distance is at most ``radius``."""
        rows, columns = self.possibly_within(radius)
        in_radius = (
            self._lower[rows, columns]
            + 2 * (self._row_slack[rows] + self._column_slack[columns])
            <= radius
        )
        borderline = np.flatnonzero(~in_radius)
        in_radius[borderline] = (
            self.exact(rows[borderline], columns[borderline]) <= radius
        )
        return rows[in_radius], columns[in_radius]

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the distances of the given pairs, computed in float64."""
        return pair_distances(self._left, rows, self._right, columns)

    def _upper(self, rows: np.ndarray, tolerance: float) -> np.ndarray:
        upper = self._lower[rows]
        upper += (2 * self._column_slack).astype(self._kind)
        upper += (2 * self._row_slack[rows, None] + tolerance).astype(self._kind)
        return upper


def _append_columns(
    values: np.ndarray, first: np.ndarray | int, second: np.ndarray | int, kind: type
) -> np.ndarray:
    augmented = np.empty((len(values), values.shape[1] + 2), kind)
    augmented[:, :-2], augmented[:, -2], augmented[:, -1] = values, first, second
    return augmented


def _argsort_by_label(labels: pa.Table) -> np.ndarray:
    return (
        pc.sort_indices(labels, [(name, "ascending") for name in labels.column_names])
        .to_numpy()
        .astype(np.int64)
    )


def _group_by_depth(
    depths: np.ndarray, row_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (depth, np.flatnonzero(row_mask & (depths == depth)))
        for depth in np.unique(depths[row_mask])
    )


def _candidate_mask(
    lower: np.ndarray, upper: np.ndarray, depth: int, group_starts: np.ndarray | None
) -> np.ndarray | bool:
    """Return a mask of the pairs that may be in their row's top ``depth`` and the nearest in their group."""
    may_be_group_nearest = True
    if group_starts is not None:
        upper = np.minimum.reduceat(upper, group_starts, axis=1)
        may_be_group_nearest = lower <= np.repeat(
            upper, np.diff(group_starts, append=lower.shape[1]), axis=1
        )
    if depth > upper.shape[1]:
        return may_be_group_nearest
    upper.partition(depth - 1, axis=1)
    return may_be_group_nearest & (lower <= upper[:, depth - 1, None])


def _first_n_per_run_mask(
    sorted_keys: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    """Return a mask selecting the first ``length`` elements of each run of equal keys."""
    lag_indices = np.arange(len(sorted_keys)) - length
    return (lag_indices < 0) | (sorted_keys[np.maximum(lag_indices, 0)] != sorted_keys)


def _mask_to_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
