"""Cheap lower bounds on distances, which let most pairs in a long scan skip the full matrix product.

A pair is pruned only if its distance is guaranteed to exceed the query's cutoff, so pruning never changes a result. As
a scan progresses, cutoffs tighten and fewer pairs survive. A bound therefore has levels, from coarse and cheap to fine,
and each query moves to the level with the lowest total cost. Queries that benefit from no level skip pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from pagequarry.operators.distances import VectorMatrix

# Minimum query count for preprocessing a block to pay off, and minimum vector dimension for a bound to pay off.
_LEAST_QUERIES, _LEAST_DIMENSION = 512, 64
# Approximate costs of checking a single pair and of computing its exact distance, in pairs of a full matrix product.
_CHECK_COST, _MEASURE_COST = 20, 48
_CHECK_BATCH_SIZE = 128
# Approximate factor by which the number of surviving pairs grows at the next coarser level.
_LEVEL_GROWTH_FACTOR = 5.0
# Within this range of squared norms, single precision neither overflows nor underflows entire vectors to zero.
_LEAST_NORM, _GREATEST_NORM = 1e-20, 1e30

Pairs = tuple[np.ndarray, np.ndarray]


class PcaBound:
    """Lower bound from the distance along the queries' leading principal axes and the difference in residual norms.

    Each level uses a larger fraction of the axes. ``costs`` are relative to the full matrix product.
    """

    _STRIP, _MOST_FITTED = 256, 8192
    costs = np.array([1 / 12, 1 / 8, 1 / 6, 1 / 4, 1 / 3, 5 / 12])

    def __init__(self, query_vectors: VectorMatrix):
        # Any orthonormal axes give a valid bound, so fitting them on a sample of the queries is enough.
        sample = query_vectors.take(
            slice(None, None, len(query_vectors.norms) // self._MOST_FITTED + 1)
        )
        unit_vectors = (
            sample.values
            / np.sqrt(sample.norms + _LEAST_NORM).astype(np.float32)[:, None]
        )
        axes = np.linalg.eigh(
            (unit_vectors.T @ unit_vectors).astype(np.float64)
        ).eigenvectors[:, ::-1]
        self._widths = np.rint(self.costs * len(axes)).astype(np.int64)
        self._axes = axes[:, : self._widths[-1]].astype(np.float32)
        self._asking, self._asking_rests = self._factors(query_vectors)
        self._asking[:, :2] = self._asking[:, 1::-1]
        self._asking[:, 2:] *= -2
        self._asking_rests *= -2
        self.covers = np.ones(len(query_vectors.norms), bool)

    def load(self, block_vectors: VectorMatrix, cutoffs: np.ndarray) -> None:
        """Prepare the bound for the next block."""
        (self._stored, self._stored_rests), self._reach = self._factors(
            block_vectors
        ), cutoffs.astype(np.float32)

    def candidates(
        self, slots: np.ndarray, level: int
    ) -> Iterator[tuple[np.ndarray, Pairs]]:
        """Yield query batches, each with the (batch position, block row) pairs that survive this level."""
        block_factors = self._stored[:, : 3 + self._widths[level]].copy()
        block_factors[:, 2] = self._stored_rests[level]
        lower_bounds = np.empty((self._STRIP, len(block_factors)), np.float32)
        for batch in _parts(slots, self._STRIP):
            query_factors = self._asking[batch, : block_factors.shape[1]]
            query_factors[:, 2] = self._asking_rests[level, batch]
            yield batch, _places(
                np.matmul(
                    query_factors, block_factors.T, out=lower_bounds[: len(batch)]
                )
                <= self._reach[batch, None]
            )

    def possible(self, slots: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the given pairs that survive the finest level."""
        return (
            _pair_dot_products(self._asking, slots, self._stored, rows)
            <= self._reach[slots]
        )

    def _factors(self, vectors: VectorMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return [squared norm, 1, finest residual norm, *projection] per vector, and the residual norms per level.

        All norms include a margin for rounding errors.
        """
        projected = vectors.values.astype(np.float32, copy=False) @ self._axes
        margin = 2 * np.sqrt(projected.shape[1]) * vectors.slack(np.float32) + 1e-30
        projected_sq_norms = np.array(
            [
                np.vecdot(projected[:, :width], projected[:, :width])
                for width in self._widths
            ]
        )
        residual_norms = np.sqrt(
            np.maximum(vectors.norms - projected_sq_norms, 0) + margin
        )
        return (
            np.hstack(
                [
                    np.c_[
                        vectors.norms - margin,
                        np.ones(len(projected)),
                        residual_norms[-1],
                    ],
                    projected,
                ],
                dtype=np.float32,
            ),
            residual_norms,
        )


class QuantizedBound:
    """Single-level bound for sparse queries made of small signed counts times one scale factor, such as hashed words.

    The inner product is bounded by summing one byte per count. Block values are rounded up when quantized, so the sum
    never underestimates it. The accumulator starts at the highest offset that cannot overflow 255. If it underflows
    and wraps around, the only effect is to keep an unnecessary pair.
    """

    _STRIP, _SUMMED, _LONGEST, _STEPS = 256, 32, 5, 40
    costs = np.array([1 / 10])

    def __init__(self, query_vectors: VectorMatrix):
        self._norms = query_vectors.norms
        dimension = query_vectors.values.shape[1]
        self.covers = np.count_nonzero(query_vectors.values, axis=1) <= self._LONGEST**2
        query_indices, dim_indices = np.nonzero(
            (query_vectors.values != 0) & self.covers[:, None]
        )
        weights = query_vectors.values[query_indices, dim_indices].astype(np.float64)

        def sum_per_query(values: np.ndarray) -> np.ndarray:
            return np.bincount(query_indices, values, len(self._norms))

        self._units = np.sqrt(self._norms + _LEAST_NORM)
        np.minimum.at(
            self._units, query_indices, np.maximum(np.abs(weights), _LEAST_NORM)
        )
        counts = np.rint(np.abs(weights) / self._units[query_indices])
        self._remainders = np.sqrt(
            sum_per_query((np.abs(weights) - counts * self._units[query_indices]) ** 2)
        )
        self.covers &= sum_per_query(counts**2) <= self._LONGEST**2
        counts = (counts * self.covers[query_indices]).astype(np.int64)
        self._lengths = sum_per_query(counts).astype(np.int64)
        self._floors = (
            254
            - np.ceil(self._STEPS * np.sqrt(sum_per_query(counts**2)))
            - self._lengths
        ).astype(np.uint8)
        self._terms = np.full((len(self._norms), self._LONGEST**2), 2 * dimension)
        term_mask = np.arange(self._LONGEST**2) < self._lengths[:, None]
        self._terms[term_mask] = np.repeat(
            dim_indices + dimension * (weights < 0), counts
        )

    def load(self, block_vectors: VectorMatrix, cutoffs: np.ndarray) -> None:
        """Prepare the bound for the next block."""
        max_norm, (n_rows, dimension) = (
            np.sqrt(block_vectors.norms.max()),
            block_vectors.values.shape,
        )
        # Transposing is the bottleneck, so each value's floor and ceiling are packed into their sum and transposed once.
        floor_plus_ceil = np.empty((dimension, n_rows), np.int8)
        for start in range(0, n_rows, _CHECK_BATCH_SIZE):
            batch = slice(start, start + _CHECK_BATCH_SIZE)
            scaled = block_vectors.values[batch] * np.float32(self._STEPS / max_norm)
            floor_plus_ceil[:, batch] = (
                (np.floor(scaled) + np.ceil(scaled)).astype(np.int8).T
            )
        self._steps = np.vstack(
            [
                (floor_plus_ceil + 1) >> 1,
                -(floor_plus_ceil >> 1),
                np.zeros(n_rows, np.int8),
            ]
        ).view(np.uint8)
        # Low-norm vectors can be near without a large inner product, so always keep them and omit them from the threshold.
        self._short = np.flatnonzero(
            block_vectors.norms < 0.99 * np.median(block_vectors.norms)
        )
        min_doubled_dot = (
            self._norms + np.delete(block_vectors.norms, self._short).min()
        ) * (1 - 1e-9) - cutoffs
        thresholds = (
            (min_doubled_dot / 2 - self._remainders * max_norm)
            / self._units
            * (self._STEPS / max_norm)
        )
        self._needed = np.clip(
            np.ceil(thresholds - 0.01) + self._floors, 0, 255
        ).astype(np.uint8)

    def candidates(
        self, slots: np.ndarray, level: int
    ) -> Iterator[tuple[np.ndarray, Pairs]]:
        """Yield query batches, each with the (batch position, block row) pairs that survive the bound."""
        for batch in _parts(slots[np.argsort(self._lengths[slots])], self._STRIP):
            has_candidates, sums = map(
                np.concatenate,
                zip(*map(self._hopeful_sums, _parts(batch, self._SUMMED))),
            )
            positions, rows = _places(sums >= self._needed[batch[has_candidates], None])
            yield batch, (np.flatnonzero(has_candidates)[positions], rows)

    def _hopeful_sums(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the queries with any sum reaching their threshold, and their sums. Few do late in a scan."""
        sums = np.full((len(slots), self._steps.shape[1]), self._floors[slots, None])
        for terms in self._terms[slots, : self._lengths[slots].max()].T:
            sums += self._steps.take(terms, axis=0)
        sums[:, self._short] = 255
        has_candidates = sums.max(axis=1) >= self._needed[slots]
        return has_candidates, sums[has_candidates]


class CandidatePruner:
    """Prunes candidate pairs for one task's queries, block by block, using the bound best suited to those queries."""

    def __init__(self, query_vectors: VectorMatrix):
        self._asked, self._rows_seen = query_vectors, 0
        self._due = np.zeros(len(query_vectors.norms), np.int64)
        self._checking = np.zeros(len(query_vectors.norms))

    def sift(
        self, slots: np.ndarray, block_vectors: VectorMatrix, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``slots`` that need the full matrix product, and the candidate (slots, rows) pairs for the rest.

        ``slots`` are indices into the task's queries. ``cutoffs`` holds a maximum squared distance for every query.
        """
        n_rows = len(block_vectors.norms)
        empty = np.empty(0, np.int64)
        self._rows_seen += n_rows
        active_slots = slots[
            (cutoffs[slots] < _GREATEST_NORM) & (self._due[slots] <= self._rows_seen)
        ]
        if len(active_slots) < _LEAST_QUERIES or not self._suits(block_vectors):
            return slots, empty, empty
        bound = self._bound
        cutoffs = np.minimum(cutoffs, _GREATEST_NORM)
        active_slots = active_slots[bound.covers[active_slots]]
        pass_rate = np.zeros(len(cutoffs))
        is_pruned = np.zeros(len(cutoffs), bool)
        candidate_pairs = [(empty, empty)]
        bound.load(block_vectors, cutoffs)
        finest_level = len(bound.costs) - 1
        for level in np.unique(self._levels[active_slots]):
            for batch, (positions, rows) in bound.candidates(
                active_slots[self._levels[active_slots] == level], level
            ):
                pass_rate[batch] = np.bincount(positions, minlength=len(batch)) / n_rows
                is_selective = pass_rate[batch] * _CHECK_COST <= 1
                pair_indices = np.flatnonzero(is_selective[positions])
                if level < finest_level:
                    pair_indices = pair_indices[
                        bound.possible(
                            batch[positions[pair_indices]], rows[pair_indices]
                        )
                    ]
                is_selective &= (
                    np.bincount(positions[pair_indices], minlength=len(batch))
                    * _MEASURE_COST
                    <= n_rows
                )
                is_pruned[batch], pair_indices = (
                    is_selective,
                    pair_indices[is_selective[positions[pair_indices]]],
                )
                candidate_pairs.append(
                    (batch[positions[pair_indices]], rows[pair_indices])
                )
        # Back off on queries with too many candidates at the finest level: retry once twice as many rows are scanned.
        self._due[
            active_slots[
                ~is_pruned[active_slots] & (self._levels[active_slots] == finest_level)
            ]
        ] = (2 * self._rows_seen)
        pair_slots, rows = self._checked(
            *map(np.concatenate, zip(*candidate_pairs)), block_vectors, cutoffs
        )
        # Pairs that really are within the cutoff survive every level, so only false positives affect the level choice.
        false_positive_rate = (
            pass_rate - np.bincount(pair_slots, minlength=len(cutoffs)) / n_rows
        )
        self._move(active_slots, false_positive_rate[active_slots] * _CHECK_COST)
        return slots[~is_pruned[slots]], pair_slots, rows

    def _move(self, slots: np.ndarray, check_cost: np.ndarray) -> None:
        """Move each query one level finer or coarser if that lowers the combined cost of the bound and the checks."""
        levels = self._levels[slots]
        cost_deltas = np.diff(self._bound.costs)
        # Topics vary between blocks, so use a moving average to keep a single cheap block from changing the level.
        check_cost = self._checking[slots] + (check_cost - self._checking[slots]) / 3
        go_finer = (
            check_cost * (1 - 1 / _LEVEL_GROWTH_FACTOR)
            > np.r_[cost_deltas, np.inf][levels]
        )
        go_coarser = (
            check_cost * (_LEVEL_GROWTH_FACTOR - 1) < np.r_[0, cost_deltas][levels]
        )
        self._levels[slots] = levels + go_finer - go_coarser
        self._checking[slots] = check_cost * _LEVEL_GROWTH_FACTOR ** (
            levels - self._levels[slots]
        )

    @cached_property
    def _levels(self) -> np.ndarray:
        return np.full(len(self._due), len(self._bound.costs) - 1)

    @cached_property
    def _bound(self) -> PcaBound | QuantizedBound:
        quantized_bound = QuantizedBound(self._asked)
        return (
            quantized_bound
            if quantized_bound.covers.mean() > 0.5
            else PcaBound(self._asked)
        )

    def _suits(self, block_vectors: VectorMatrix) -> bool:
        norms_in_range = all(
            _LEAST_NORM < vectors.norms.max() < _GREATEST_NORM
            for vectors in (self._asked, block_vectors)
        )
        return (
            norms_in_range
            and self._asked.values.shape[1]
            == block_vectors.values.shape[1]
            >= _LEAST_DIMENSION
        )

    def _checked(
        self,
        slots: np.ndarray,
        rows: np.ndarray,
        block_vectors: VectorMatrix,
        cutoffs: np.ndarray,
    ) -> tuple:
        """Return the pairs that also survive a check using their full single-precision inner product."""
        query_vectors = self._asked
        products = _pair_dot_products(
            query_vectors.values, slots, block_vectors.values, rows
        )
        min_norm_sums = (query_vectors.norms - query_vectors.slack(np.float32))[
            slots
        ] + (block_vectors.norms - block_vectors.slack(np.float32))[rows]
        is_candidate = min_norm_sums - 2 * products - 1e-30 <= cutoffs[slots]
        return slots[is_candidate], rows[is_candidate]


def _pair_dot_products(
    left: np.ndarray, slots: np.ndarray, right: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(slots))
    for start in range(0, len(slots), _CHECK_BATCH_SIZE):
        batch = slice(start, start + _CHECK_BATCH_SIZE)
        products[batch] = np.vecdot(
            left.take(slots[batch], axis=0), right.take(rows[batch], axis=0)
        )
    return products


def _places(marked: np.ndarray) -> Pairs:
    """Return the same indices as ``np.nonzero`` for a boolean matrix, but faster when the matrix is sparse."""
    packed = np.packbits(marked)
    nonzero_bytes = np.flatnonzero(packed != 0)
    set_bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return np.divmod(nonzero_bytes[set_bits >> 3] << 3 | set_bits & 7, marked.shape[1])


def _parts(slots: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (slots[start : start + size] for start in range(0, len(slots), size))
