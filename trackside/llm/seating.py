"""How many tables the customers of a word take in a restaurant, drawn given all other seatings.

Customers of one word can sit at t tables in as many ways as a generalised Stirling
number says, and every further table is opened at the weight that the restaurant then
gives to new ones.  Both together are the distribution that removing and reseating the
customers one at a time settles to, so one draw stands for any number of such moves.

The numbers are tabled for up to `TABLED` customers.  More customers are drawn from a
Poisson or normal distribution around the likeliest number of tables, found by a
saddle point.
"""

from __future__ import annotations

from functools import cache

import numpy as np

TABLED = 200
STRENGTH = 1.0


@cache
def ways_to_sit(discount: float) -> np.ndarray:
    """Logarithms of the weights of all seatings, by customers and tables."""
    ways = np.full((TABLED + 1, TABLED + 1), -np.inf)
    ways[1, 1] = 0
    for customers in range(1, TABLED):
        tables = np.arange(1, customers + 1)
        ways[customers + 1, 1 : customers + 1] = ways[customers, 1 : customers + 1] + np.log(customers - discount * tables)
        ways[customers + 1, 1:] = np.logaddexp(ways[customers + 1, 1:], ways[customers, :-1])
    return ways


def _tabled(customers: int, others: np.ndarray, chance: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    opening = chance[:, None] * (STRENGTH + discount * (others[:, None] + np.arange(customers)))
    weight = ways_to_sit(discount)[customers, 1 : customers + 1] + np.cumsum(np.log(opening), axis=1)
    up_to = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
    return 1 + (random.random((len(others), 1)) * up_to[:, -1:] >= up_to).sum(axis=1)


def _many(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    def at(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tables at a place of the saddle point, and the log odds of one table more there."""
        rest = np.exp(place)
        shared = -np.expm1(discount * place) / discount
        tables = customers * rest ** (1 - discount) * shared / -np.expm1(place)
        return tables, np.log(chance * (STRENGTH + discount * (others + tables)) * shared / tables)

    low, high = np.full(len(customers), -80.0), np.full(len(customers), -1e-9)
    for _ in range(50):
        middle = (low + high) / 2
        more = at(middle)[1] > 0
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    likeliest = at(low)[0]
    (fewer, up), (more, down) = at(low * 1.001), at(low * 0.999)
    spread = np.sqrt(np.maximum((more - fewer) / np.maximum(up - down, 1e-12), 0))
    further = np.where(likeliest < 10, random.poisson(np.minimum(likeliest, 10)), np.rint(random.normal(likeliest, spread)))
    return np.clip(1 + further, 1, customers).astype(np.int64)


def draw_tables(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables for each word's `customers`.

    `others` counts the tables of other words in the same restaurant, and `chance` is the
    word's probability in the parent.
    """
    taken = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, starts[1:])):
        if 1 < size <= TABLED:
            taken[rows] = _tabled(size, others[rows], chance[rows], discount, random)
    rows = np.flatnonzero(customers > TABLED)
    if len(rows):
        taken[rows] = _many(customers[rows], others[rows], chance[rows], discount, random)
    return taken
