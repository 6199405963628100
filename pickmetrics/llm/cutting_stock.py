"""Plan sequence packing as a cutting stock problem, using only the histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program (LP) picks
how often to use each one to cover all pieces with the fewest sequences (Gilmore and Gomory, 1961).
It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a dual
price, which rises while the length is under-covered and falls while it is over-covered, and
configurations with a higher total price are used more. New configurations are generated by solving
a knapsack problem over the prices.

Runtime depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Collection
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pickmetrics.llm.arrays import sizes_to_offsets, offsets_to_parent_indices

Configuration = tuple[int, ...]

# Per step, how far a configuration's value may fall below the cost of a sequence and still be used.
_TOLERANCES = np.geomspace(0.03, 0.0002, 32)
_UPDATES_PER_STEP, _FINAL_UPDATES = 10, 100
# Pieces shorter than this fraction of the capacity are excluded from the LP and used to fill gaps.
_FILLER_SHARE = 1 / 32


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, packing every piece exactly once.

    The LP solution is rounded down. Leftover and filler pieces are then packed with best-fit
    decreasing (as in Karmarkar and Karp, 1982).
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    remaining, plan = +Counter(histogram), Counter()
    lp_demand = {
        length: n
        for length, n in remaining.items()
        if length >= capacity * _FILLER_SHARE
    }
    for configuration, amount in (
        solve_lp_relaxation(lp_demand, capacity) if lp_demand else []
    ):
        length_counts = Counter(configuration)
        available = min(
            remaining[length] // copies for length, copies in length_counts.items()
        )
        if count := min(int(round(amount, 1)), available):
            plan[configuration] = count
            remaining.subtract(
                {length: count * copies for length, copies in length_counts.items()}
            )
    return _fit_remainder(plan, remaining, capacity)


def solve_lp_relaxation(
    histogram: dict[int, int], capacity: int
) -> list[tuple[Configuration, float]]:
    """Approximately solve the LP; return configurations and fractional amounts, most used first."""
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths.tolist()], float)
    prices = lengths / capacity
    rng = np.random.default_rng(0)
    pool: dict[Configuration, None] = {}
    for tolerance in _TOLERANCES:
        # Discount rare lengths slightly, or too many configurations would depend on them.
        adjusted_prices = prices + tolerance * np.log(demand / demand.sum())
        pool |= dict.fromkeys(
            _best_configurations(lengths, adjusted_prices, capacity, tolerance, rng)
        )
        prices, _ = _update_weights(pool, demand, prices, tolerance, _UPDATES_PER_STEP)
    _, amounts = _update_weights(pool, demand, prices, _TOLERANCES[-1], _FINAL_UPDATES)
    configurations = [
        tuple(lengths[list(length_indices)].tolist()) for length_indices in pool
    ]
    return [
        (configurations[i], amounts[i]) for i in np.argsort(-amounts, kind="stable")
    ]


def knapsack_values(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the optimal unbounded knapsack value for every size from 0 to ``capacity``."""
    best_values = np.zeros(capacity + 1)
    for size, num_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right")
    ):
        best_values[size] = (
            prices[:num_fitting] + best_values[size - lengths[:num_fitting]]
        ).max(initial=0)
    return best_values


def _update_weights(
    pool: Collection[Configuration],
    demand: np.ndarray,
    prices: np.ndarray,
    tolerance: float,
    num_updates: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run multiplicative weight updates and return the new prices and configuration amounts.

    The weight of a length is ``exp(price / tolerance)``, and a configuration is used in proportion
    to the product of its weights. Each correction is split across the configuration's lengths.
    """
    sizes = np.fromiter(map(len, pool), np.int64)
    length_indices = np.fromiter(chain.from_iterable(pool), np.int64)
    offsets = sizes_to_offsets(sizes)
    config_indices = offsets_to_parent_indices(offsets)
    min_demand = np.minimum.reduceat(demand[length_indices], offsets[:-1])
    for _ in range(num_updates):
        gain = (np.bincount(config_indices, prices[length_indices]) - 1) / tolerance
        amounts = min_demand * np.exp(np.clip(gain, -200, 1))
        coverage = np.bincount(length_indices, amounts[config_indices])
        mean_sizes = (
            np.bincount(length_indices, (amounts * sizes)[config_indices]) / coverage
        )
        prices = (
            prices + tolerance * np.clip(np.log(demand / coverage), -2, 2) / mean_sizes
        )
    return prices, amounts


def _best_configurations(
    lengths: np.ndarray,
    prices: np.ndarray,
    capacity: int,
    tolerance: float,
    rng: np.random.Generator,
) -> list[Configuration]:
    """Return a near-optimal configuration containing each length, as indices into ``lengths``.

    Ties within the tolerance are broken randomly. Otherwise all configurations would compete for
    the same few lengths.
    """
    best_values = knapsack_values(lengths, prices, capacity)
    best_values = np.concatenate([best_values, np.full(capacity, -np.inf)])
    noise = sliding_window_view(
        rng.gumbel(0, tolerance, 64 * len(lengths)), len(lengths)
    )

    configurations = [[i] for i in range(len(lengths))]
    free_space = capacity - lengths
    for active in np.array_split(np.arange(len(lengths)), len(lengths) // 64 + 1):
        while len(active := active[free_space[active] >= lengths[0]]):
            num_fitting = np.searchsorted(lengths, free_space[active].max(), "right")
            scores = (
                best_values[free_space[active, None] - lengths[:num_fitting]]
                + prices[:num_fitting]
            )
            scores += noise[rng.integers(len(noise), size=len(active)), :num_fitting]
            can_improve = scores.max(axis=1) > 0
            active = active[can_improve]
            choices = scores.argmax(axis=1)[can_improve]
            free_space[active] -= lengths[choices]
            for i, choice in zip(active.tolist(), choices.tolist()):
                configurations[i].append(choice)
    return [
        tuple(sorted(length_indices, reverse=True)) for length_indices in configurations
    ]


def _fit_remainder(
    plan: Counter[Configuration], remaining: dict[int, int], capacity: int
) -> Counter[Configuration]:
    """Pack remaining pieces with best-fit decreasing, batching identical pieces and sequences."""
    groups_by_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_sequences(configuration: Configuration, count: int) -> None:
        if count:
            free_space = capacity - sum(configuration)
            groups_by_space[free_space].append((configuration, count))
            insort(free_spaces, free_space)

    for configuration, count in plan.items():
        add_sequences(configuration, count)
    for length, num_pieces in sorted(remaining.items(), reverse=True):
        while num_pieces:
            i = bisect_left(free_spaces, length)
            configuration, count = (
                groups_by_space[free_spaces.pop(i)].pop()
                if i < len(free_spaces)
                else ((), num_pieces)
            )
            copies = min((capacity - sum(configuration)) // length, num_pieces)
            num_filled = min(count, num_pieces // copies)
            add_sequences(configuration + (length,) * copies, num_filled)
            if configuration:
                add_sequences(configuration, count - num_filled)
            num_pieces -= num_filled * copies

    final_plan: Counter[Configuration] = Counter()
    for configuration, count in chain.from_iterable(groups_by_space.values()):
        final_plan[tuple(sorted(configuration, reverse=True))] += count
    return final_plan
