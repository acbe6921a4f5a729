"""Plan sequence packing from the length histogram alone, so planning cost is independent of corpus size.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from dataclasses import dataclass

import numpy as np

# Maximum fraction of a sequence that a packing pattern may leave unused.
_MAX_SLACK = 1 / 256


@dataclass(frozen=True)
class PackingPlan:
    """Each length class's upper bound (``sizes``) and packing patterns (``recipes``) as (repeats, pieces per class)."""

    sizes: np.ndarray
    recipes: list[tuple[int, dict[int, int]]]


def plan_packing(histogram: np.ndarray, max_classes: int) -> PackingPlan:
    """Choose packing patterns for ``histogram[length]`` pieces, never allocating more pieces than are available.

    The histogram's last index is the maximum sequence length. Repeat counts are solved by non-negative least squares
    and rounded. Leftover pieces are then assigned greedily to any feasible patterns, longest pieces first.
    """
    sizes = _length_classes(histogram, max_classes)
    remaining = np.diff(histogram.cumsum()[sizes], prepend=0)
    classes, copies = _combinations(sizes, len(histogram) - 1)
    weights = np.sqrt(sizes)
    solution = non_negative_least_squares(
        classes, copies * weights[classes], remaining * weights
    )

    def get_max_repeats(pattern_idx: np.ndarray) -> np.ndarray:
        required = copies[pattern_idx]
        return np.where(
            required > 0,
            remaining[classes[pattern_idx]] // np.maximum(required, 1),
            remaining.sum(),
        ).min(axis=-1)

    def allocate(pattern_idx: int, repeats: int) -> None:
        if repeats > 0:
            np.subtract.at(
                remaining, classes[pattern_idx], repeats * copies[pattern_idx]
            )
            patterns.append(
                (
                    repeats,
                    {
                        int(c): int(n)
                        for c, n in zip(classes[pattern_idx], copies[pattern_idx])
                        if n
                    },
                )
            )

    patterns = []
    for pattern_idx, repeats in solution.items():
        allocate(pattern_idx, min(int(repeats), int(get_max_repeats(pattern_idx))))
    for pattern_idx, repeats in solution.items():
        allocate(
            pattern_idx, min(round(repeats % 1), int(get_max_repeats(pattern_idx)))
        )
    candidates = np.lexsort((copies.sum(axis=1), -classes.max(axis=1, initial=0)))
    while len(candidates := candidates[get_max_repeats(candidates) > 0]):
        allocate(candidates[0], int(get_max_repeats(candidates[0])))
    return PackingPlan(sizes, patterns)


def non_negative_least_squares(
    rows: np.ndarray, values: np.ndarray, target: np.ndarray
) -> dict[int, float]:
    """Minimize ``|Ax - target|`` for x >= 0 with the Lawson-Hanson active set method and return x's positive entries.

    A is sparse: column j holds ``values[j]`` at row indices ``rows[j]``. The number of positive entries is at most
    the number of rows in A.
    """
    norms = np.linalg.norm(values, axis=1)
    tolerance = 1e-7 * np.linalg.norm(target)
    active = np.zeros(0, int)
    x = np.zeros(0)
    basis = np.zeros((0, len(target)))
    for _ in range(5 * len(target) * bool(len(rows))):
        gains = np.einsum("ij,ij->i", (target - x @ basis)[rows], values) / norms
        gains[active] = 0
        if gains[best := gains.argmax()] <= tolerance:
            break
        active = np.append(active, best)
        x = np.append(x, 0)
        basis = np.vstack([basis, np.bincount(rows[best], values[best], len(target))])
        while (
            (unconstrained := np.linalg.solve(basis @ basis.T, basis @ target)) < 0
        ).any():
            steps = np.divide(
                x,
                x - unconstrained,
                out=np.full(len(x), np.inf),
                where=unconstrained < 0,
            )
            keep_mask = np.arange(len(x)) != steps.argmin()
            active = active[keep_mask]
            x = (x + steps.min() * (unconstrained - x))[keep_mask]
            basis = basis[keep_mask]
        x = unconstrained
    return dict(zip(active.tolist(), x.tolist()))


def _length_classes(histogram: np.ndarray, max_classes: int) -> np.ndarray:
    """Return class upper bounds, denser at frequent lengths. Square-root spacing minimizes waste from rounding up."""
    lengths = np.flatnonzero(histogram)
    if len(lengths) <= max_classes:
        return lengths
    cum_weights = np.sqrt(histogram[lengths]).cumsum()
    return np.unique(
        lengths[
            np.searchsorted(
                cum_weights, np.linspace(0, cum_weights[-1], max_classes + 1)[1:]
            )
        ]
    )


def _combinations(sizes: np.ndarray, max_seq_len: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the classes and piece counts of every packing pattern that fills a sequence.

    A pattern uses up to three length classes, and only the shortest may repeat.
    """
    patterns = [np.zeros((0, 6), int)]
    slack = max_seq_len * _MAX_SLACK
    for shortest, size in enumerate(sizes):
        # Index 0 of the longer classes is a sentinel for "no piece".
        longer = np.append(0, sizes[shortest + 1 :])
        repeats, second = (
            grid.ravel()
            for grid in np.mgrid[1 : max_seq_len // size + 1, : len(longer)]
        )
        remaining = max_seq_len - repeats * size - longer[second]
        third = np.searchsorted(longer, remaining, side="right") - 1
        is_valid = (
            (remaining >= 0)
            & (remaining - longer[third] <= slack)
            & ((third > second) | (second == 0))
        )
        columns = [
            np.full_like(remaining, shortest),
            shortest + second,
            shortest + third,
            repeats,
            second > 0,
            third > 0,
        ]
        patterns.append(np.column_stack([column[is_valid] for column in columns]))
    table = np.concatenate(patterns)
    return np.ascontiguousarray(table[:, :3]), np.ascontiguousarray(table[:, 3:])
