"""Bin packing on a length histogram, so the problem size depends on the capacity rather than the corpus size.

The configuration linear program (Gilmore and Gomory, 1961) determines how often to use each way of filling a sequence.
It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): every length has a price, a knapsack finds
the highest-value configurations, and using one lowers the prices of its lengths. The solution is then rounded.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The piece lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

# Long pieces are the hardest to place, so initial prices are slightly superlinear in length.
_PRICE_EXPONENT = 1.02
# Total decrease in a length's log price by the time it is fully covered.
_PRICE_DECAY = 0.01
# Maximum fraction of any length's pieces that a single step may cover.
_STEP_SIZE = 0.5
# A configuration is only used while its value is at least this fraction of the best value.
_NEAR_OPTIMAL_RATIO = 0.995
# The LP solution is approximate, so also try roundings that leave more pieces for the best-fit pass.
_ROUNDING_FRACTIONS = (1.0, 0.9, 0.6)


def plan_packing(
    histogram: dict[int, int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that pack exactly ``histogram[length]`` pieces of each length."""
    lp_solution = solve_configuration_lp(histogram, capacity)
    candidate_plans = (
        _round_lp_solution(lp_solution, fraction, histogram, capacity)
        for fraction in _ROUNDING_FRACTIONS
    )
    return sorted(min(candidate_plans, key=Counter.total).items(), reverse=True)


def solve_configuration_lp(
    histogram: dict[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration that cover the histogram with a near-minimal total."""
    uncovered = {length: float(count) for length, count in histogram.items() if count}
    prices = [
        (length / capacity) ** _PRICE_EXPONENT * (length in uncovered)
        for length in range(capacity + 1)
    ]
    solution = defaultdict(float)
    while uncovered:
        best_values, last_item = _solve_knapsack(np.array(prices))
        min_value = _NEAR_OPTIMAL_RATIO * best_values[capacity]
        # One knapsack table gives the best configuration containing each length, so reuse it for many steps.
        for anchor_length in sorted(uncovered, reverse=True):
            if (
                prices[anchor_length] + best_values[capacity - anchor_length]
                < min_value
            ):
                continue
            lengths, free_space = [anchor_length], capacity - anchor_length
            while last_item[free_space]:
                lengths.append(last_item[free_space])
                free_space -= last_item[free_space]
            if (
                not all(map(uncovered.get, lengths))
                or sum(prices[length] for length in lengths) < min_value
            ):
                continue
            length_counts = Counter(lengths).items()
            step = min(
                min(math.ceil(_STEP_SIZE * histogram[length]), uncovered[length])
                / count
                for length, count in length_counts
            )
            solution[tuple(sorted(lengths, reverse=True))] += step
            for length, count in length_counts:
                prices[length] *= math.exp(
                    -_PRICE_DECAY * step * count / histogram[length]
                )
                uncovered[length] -= step * count
                if uncovered[length] <= 1e-12 * histogram[length]:
                    del uncovered[length]
                    prices[length] = 0.0
    return solution


def best_fit_decreasing(
    plan: dict[Configuration, int], histogram: dict[int, int], capacity: int
) -> Counter:
    """Add pieces to a plan, longest first, placing each in the fullest sequence it fits, or else in a new one."""
    bins_by_free_space = defaultdict(list)
    for configuration, count in plan.items():
        bins_by_free_space[capacity - sum(configuration)].append((configuration, count))
    bins_by_free_space[capacity].append(((), sum(histogram.values())))
    free_spaces = sorted(bins_by_free_space)

    def add_bins(free_space: int, configuration: Configuration, count: int) -> None:
        if count:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((configuration, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = free_spaces[index := bisect_left(free_spaces, length)]
            configuration, count = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
            pieces_per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // pieces_per_bin)
            add_bins(free_space, configuration, count - n_filled)
            add_bins(
                free_space - pieces_per_bin * length,
                configuration + (length,) * pieces_per_bin,
                n_filled,
            )
            remaining -= n_filled * pieces_per_bin

    packed = Counter()
    for free_space in free_spaces:
        for configuration, count in bins_by_free_space[free_space]:
            packed[tuple(sorted(configuration, reverse=True))] += count
    del packed[()]
    return packed


def _round_lp_solution(
    solution: dict[Configuration, float],
    fraction: float,
    histogram: dict[int, int],
    capacity: int,
) -> Counter:
    """Scale each LP count by ``fraction`` and round it, capped by the available pieces, then best-fit the rest."""
    remaining, plan = Counter(histogram), {}
    for configuration in sorted(solution, key=sum, reverse=True):
        length_counts = Counter(configuration)
        max_count = min(
            remaining[length] // pieces_per_bin
            for length, pieces_per_bin in length_counts.items()
        )
        if count := min(round(fraction * solution[configuration]), max_count):
            plan[configuration] = count
            remaining.subtract(
                {
                    length: pieces_per_bin * count
                    for length, pieces_per_bin in length_counts.items()
                }
            )
    return best_fit_decreasing(plan, +remaining, capacity)


def _solve_knapsack(prices: np.ndarray) -> tuple[list[float], list[int]]:
    """Solve the unbounded knapsack, returning each capacity's best value and one length it uses (0 if none fits)."""
    size = len(prices)
    best_values = np.zeros(size)
    last_item = [0] * size
    reversed_prices = prices[::-1].copy()
    for capacity in range(int(np.flatnonzero(prices)[0]), size):
        candidates = (
            best_values[:capacity] + reversed_prices[size - 1 - capacity : size - 1]
        )
        remainder = int(candidates.argmax())
        best_values[capacity] = candidates[remainder]
        last_item[capacity] = (
            capacity - remainder
            if prices[capacity - remainder]
            else last_item[remainder]
        )
    return best_values.tolist(), last_item
