"""Gap-free numbering against a global row_number, on small made-up keys."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from trackside.operators.keys import number_in_order


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = set()
    # One hot first-level key holds about a third of the rows.
    while len(rows) < 300:
        a = 1 if rng.random() < 0.33 else rng.randint(2, 9)
        rows.add((a, f"d{rng.randint(0, 6)}", f"{rng.randint(0, 23):02d}:{rng.choice(['00', '30'])}"))
    return sorted(rows)


def _check(spark, group_cols, order_cols, seed):
    df = spark.createDataFrame(_rows(seed), ["a", "b", "t"]).repartition(5)
    got = number_in_order(df, group_cols, order_cols, "n")
    brute = df.withColumn("n", F.row_number().over(Window.orderBy(*group_cols, *order_cols)))
    assert got.orderBy("n").collect() == brute.orderBy("n").select(*got.columns).collect()


def test_two_level_groups_match_global_row_number(spark):
    for seed in range(3):
        _check(spark, ["a", "b"], ["t"], seed)


def test_one_level_group_matches_global_row_number(spark):
    _check(spark, ["a"], ["b", "t"], 7)


def test_three_level_groups_match_global_row_number(spark):
    rows = [(1, "x", "01:00", 2), (1, "x", "01:00", 1), (1, "y", "00:00", 5), (2, "x", "00:00", 0)]
    df = spark.createDataFrame(rows, ["a", "b", "t", "k"])
    got = number_in_order(df, ["a", "b", "t"], ["k"], "n").orderBy("n")
    assert [tuple(r) for r in got.collect()] == [
        (1, "x", "01:00", 1, 1),
        (1, "x", "01:00", 2, 2),
        (1, "y", "00:00", 5, 3),
        (2, "x", "00:00", 0, 4),
    ]
