import numpy as np
import pytest

from trackside.llm import seating


def one_by_one(customers, others, chance, discount, rounds, random):
    """Mean tables when single customers get up and sit down again, over and over."""
    tables, total = [customers], 0
    for _ in range(rounds):
        for _ in range(customers):
            left = random.choice(len(tables), p=np.array(tables) / customers)
            tables[left] -= 1
            tables = [size for size in tables if size]
            opening = chance * (seating.STRENGTH + discount * (others + len(tables)))
            weights = np.array([*[size - discount for size in tables], opening]) if tables else np.ones(1)
            taken = random.choice(len(weights), p=weights / weights.sum())
            tables = [*tables, 0] if taken == len(tables) else tables
            tables[taken] += 1
        total += len(tables)
    return total / rounds


@pytest.mark.parametrize("customers, others, chance, discount", [(2, 0, 0.3, 0.7), (6, 40, 0.02, 0.8), (20, 3, 0.2, 0.8), (12, 500, 0.05, 0.3)])
def test_tables_are_as_many_as_when_customers_move_one_by_one(customers, others, chance, discount):
    random = np.random.default_rng(5)
    rows = 20_000
    drawn = seating.draw_tables(np.full(rows, customers), np.full(rows, float(others)), np.full(rows, chance), discount, random)
    assert abs(drawn.mean() - one_by_one(customers, others, chance, discount, 1500, random)) < 0.06 * drawn.mean()
    assert drawn.min() >= 1 and drawn.max() <= customers


@pytest.mark.parametrize("others, chance", [(50.0, 0.02), (1000.0, 0.01), (1e5, 1e-3), (0.0, 1e-6)])
def test_large_groups_go_on_where_the_table_of_seatings_ends(others, chance):
    rows, random = 20_000, np.random.default_rng(5)
    given = np.full(rows, others), np.full(rows, chance), 0.74, random
    below, above = (seating.draw_tables(np.full(rows, seating.TABLED + more), *given) for more in (0, 1))
    assert abs(above.mean() - below.mean()) < 0.05 * below.mean() and abs(above.std() - below.std()) < 0.1 * below.std() + 0.02


def test_few_or_no_customers():
    random = np.random.default_rng(5)
    assert seating.draw_tables(np.array([0, 1, 1]), np.zeros(3), np.full(3, 0.5), 0.5, random).tolist() == [0, 1, 1]
    assert not len(seating.draw_tables(np.array([], int), np.array([]), np.array([]), 0.5, random))
