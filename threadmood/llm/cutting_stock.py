"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A *pattern* is a multiset of lengths that fits in a bin. The LP of Gilmore and Gomory (1961) chooses
how often to use each pattern to cover all items with the fewest bins. Its size and the running time
depend only on the bin capacity, not on the number of items.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# The (length, item count) pairs in one bin, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

PRICING_PASSES = 40
UPDATES_PER_PASS = 60
# Step size for the multiplicative updates, decayed from the first pass to the last.
FIRST_STEP, LAST_STEP = 0.01, 0.0001
# Fraction of each update carried into the next, to speed up convergence of slow-moving prices.
MOMENTUM = 0.9
# Rounding down suits large demands and rounding up suits small ones, so try several biases.
ROUNDINGS = (0.0, 0.5, 0.8, 0.98)


def plan_bins(demand: np.ndarray) -> Counter[Pattern]:
    """Return the number of bins to fill with each pattern to meet the demand exactly.

    Args:
        demand: item counts indexed by length, from 0 to the bin capacity. ``demand[0]`` must be 0.
    """
    if not demand.any():
        return Counter()
    solution = solve_relaxation(demand)
    rounded_plans = (round_solution(solution, demand, bias) for bias in ROUNDINGS)
    # Rounding an empty solution is plain best-fit decreasing, so the plan is never worse than that.
    return min(*rounded_plans, round_solution({}, demand), key=Counter.total)


def solve_relaxation(demand: np.ndarray) -> dict[Pattern, float]:
    """Approximate the fractional usage of each pattern using multiplicative weights.

    Each length has a dual price. A pattern's usage grows exponentially as its total price exceeds
    the cost of one bin. Prices are scaled up for under-covered lengths and down for over-covered
    ones. Between rounds of updates, a knapsack pricing step generates the highest-value patterns.
    """
    has_demand = demand > 0
    prices = np.arange(len(demand)) / (len(demand) - 1) * has_demand
    rng = np.random.default_rng(0)
    pattern_ids: dict[Pattern, int] = {}
    entries = np.zeros((0, 3), np.int64)
    for step in np.geomspace(FIRST_STEP, LAST_STEP, PRICING_PASSES):
        # Many patterns have nearly equal value; perturb prices so each pass finds different ones.
        candidates = best_patterns(prices * rng.lognormal(0, step, len(prices)))
        new_patterns = [
            pattern
            for pattern in dict.fromkeys(candidates)
            if pattern not in pattern_ids
        ]
        pattern_ids |= {
            pattern: index
            for index, pattern in enumerate(new_patterns, len(pattern_ids))
        }
        new_entries = [
            (pattern_ids[pattern], *entry)
            for pattern in new_patterns
            for entry in pattern
        ]
        entries = np.vstack([entries, np.array(new_entries, np.int64).reshape(-1, 3)])
        pattern_id, length, count = np.ascontiguousarray(entries.T)
        velocity = 0
        for _ in range(UPDATES_PER_PASS):
            values = np.bincount(pattern_id, prices[length] * count)
            usage = np.exp(np.clip(np.log(values) / step, -200, 200)) * (
                demand.sum() / len(demand)
            )
            coverage = np.bincount(length, usage[pattern_id] * count, len(demand))
            velocity = np.clip(MOMENTUM * velocity, -0.5, 0.5) + np.log(
                demand[has_demand] / coverage[has_demand]
            )
            prices[has_demand] *= np.exp(step * velocity)
    return dict(zip(pattern_ids, usage.tolist()))


def best_patterns(prices: np.ndarray) -> Iterator[Pattern]:
    """For each length with a nonzero price, yield the highest-value pattern containing it."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity)
    packings = [Counter()]
    for space in range(1, capacity):
        candidate_values = best_values[:space] + prices[space:0:-1]
        remainder = int(candidate_values.argmax())
        best_values[space] = candidate_values[remainder]
        packings.append(
            packings[remainder]
            + Counter([space - remainder] if prices[space - remainder] else [])
        )
    for length in np.flatnonzero(prices).tolist():
        yield _add_to_pattern(packings[capacity - length], length, 1)


def round_solution(
    solution: Mapping[Pattern, float], demand: np.ndarray, bias: float = 0.5
) -> Counter[Pattern]:
    """Allocate up to ``int(usage + bias)`` bins per pattern and pack the remainder by best fit."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    bins_by_space: defaultdict[int, Counter[Pattern]] = defaultdict(Counter)
    for pattern, usage in sorted(solution.items(), key=lambda item: -item[1]):
        if n_bins := min(
            int(usage + bias),
            *(remaining[length] // count for length, count in pattern),
        ):
            bins_by_space[capacity - sum(length * count for length, count in pattern)][
                pattern
            ] = n_bins
            for length, count in pattern:
                remaining[length] -= n_bins * count

    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                (space for space in range(length, capacity) if bins_by_space[space]),
                capacity,
            )
            pattern, n_available = (
                bins_by_space[space].popitem()
                if space < capacity
                else ((), remaining[length])
            )
            items_per_bin = min(space // length, remaining[length])
            n_bins = min(n_available, remaining[length] // items_per_bin)
            if pattern and n_bins < n_available:
                bins_by_space[space][pattern] = n_available - n_bins
            bins_by_space[space - items_per_bin * length][
                _add_to_pattern(dict(pattern), length, items_per_bin)
            ] += n_bins
            remaining[length] -= n_bins * items_per_bin
    return Counter(
        {pattern: n for group in bins_by_space.values() for pattern, n in group.items()}
    )


def _add_to_pattern(items: Mapping[int, int], length: int, count: int) -> Pattern:
    return tuple(
        sorted({**items, length: items.get(length, 0) + count}.items(), reverse=True)
    )
