"""Cutting stock by column generation: few bins of one capacity for many pieces of few sizes.

A pattern says how many pieces of each size share a bin.  The linear program
asks for the fewest bins that take all pieces; it starts from patterns of a
single size, and a knapsack over the program's prices names the pattern that
would help most, until none would.  Rounding down leaves a bounded number of
pieces, which are placed largest first.
"""

from __future__ import annotations

import numpy as np

#: Stop when the program's value is proven within this share of the best.
GAP = 1e-4


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of the highest total price that fits (an unbounded knapsack)."""
    price_of = np.full(capacity + 1, -np.inf)
    price_of[sizes] = np.where(prices > 1e-12, prices, -np.inf)
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = value[room - 1 :: -1] + price_of[1 : room + 1]
        size = int(totals.argmax())
        if totals[size] > value[room - 1] + 1e-15:
            value[room], taken[room] = totals[size], size + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room]:
            pattern[np.searchsorted(sizes, taken[room])] += 1
        room -= max(taken[room], 1)
    return pattern


def fewest_bins(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The program's optimum: patterns (one per row) and how many bins of each, fractional.

    `sizes` ascend and none exceeds `capacity`; `counts` are positive.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)  # columns are patterns
    inverse, amounts = np.diag(1 / np.diag(basis)), counts / np.diag(basis)
    cost = np.ones(n)
    for _ in range(50 * n):
        prices = cost @ inverse
        if prices.min() < -1e-9:  # a piece too many costs nothing
            column, value = np.zeros(n), 0.0
            column[prices.argmin()] = -1
        else:
            column, value = best_pattern(sizes, prices, capacity).astype(float), 1.0
            # The value divided by the best pattern's price is a lower bound.
            if column @ prices <= 1 + GAP:
                break
        change = inverse @ column
        usable = change > 1e-10
        ratios = np.where(usable, amounts / np.where(usable, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        pivot = inverse[out] / change[out]
        inverse = inverse - np.outer(change, pivot)
        inverse[out] = pivot
        basis[:, out], cost[out] = column, value
    used = cost > 0
    return basis.T[used].astype(np.int64), amounts[used]


def largest_first(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns that take the largest pieces that still fit, each with its number of bins."""
    left, plan = counts.copy(), []
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        bins = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, bins))
        left = left - pattern * bins
    return plan


def cutting_plan(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of bins that together take every piece."""
    if not len(sizes):
        return []
    patterns, amounts = fewest_bins(sizes, counts, capacity)
    whole = np.floor(amounts + 1e-9).astype(np.int64)
    plan, left = [], counts.astype(np.int64)
    for pattern, bins in zip(patterns, whole):
        if bins:
            plan.append((pattern, int(bins)))
            left = left - pattern * bins
    return plan + largest_first(sizes, np.maximum(left, 0), capacity)
