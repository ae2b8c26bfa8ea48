"""Gap-free ordered surrogate keys.

``number_in_order`` assigns 1..n in the order of (group columns, order
columns) without sorting everything in one task, which is what a plain
``row_number()`` over an unpartitioned window would do.  It counts rows per
group and turns the counts into running offsets one group column at a time:
the offset of a first-level value comes from one ordered pass over the
distinct first-level values only (for trips: the routes), and each deeper
level is a running sum partitioned by the levels above it (the dates of one
route).  Rows are then numbered inside each group with a window partitioned
by the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def number_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Add ``id_col`` = 1..n in ascending order of ``group_cols + order_cols``.

    The key columns must be non-null and unique together.  Deterministic and
    gap-free; equal to ``row_number() over (order by group_cols, order_cols)``.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(*group_cols)
    parts = []
    for level, col in enumerate(group_cols):
        keys = group_cols[: level + 1]
        sized = counts.groupBy(*keys).agg(F.sum("_rows").alias("_n"))
        above = Window.partitionBy(*group_cols[:level]) if level else Window
        before = above.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
        name = f"_offset{level}"
        offsets = offsets.join(
            sized.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(name)), on=keys
        )
        parts.append(F.col(name))
    offsets = offsets.select(*group_cols, sum(parts[1:], parts[0]).cast("bigint").alias("_offset"))
    within = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        df.join(offsets, on=group_cols, how="inner")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_offset")
    )
