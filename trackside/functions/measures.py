"""Reusable aggregate measures: rates, shares, right-closed bands, top-k.

``rate`` counts a null predicate as false and keeps it in the denominator,
the way a per-group "fraction of rows where ..." is meant.  ``share`` turns
per-group counts into percentages of the grand total after the aggregation,
so the single-partition step only ever sees one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_if(pred: Column) -> Column:
    return F.count_if(pred)


def rate(pred: Column) -> Column:
    """Percentage of rows where ``pred`` holds; null predicate counts as false."""
    return count_if(pred) * F.lit(100.0) / F.count(F.lit(1))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * n / d as double; null when d is 0 or null."""
    return numerator.cast("double") * F.lit(100.0) / F.nullif(denominator.cast("double"), F.lit(0.0))


def money_sum(c) -> Column:
    """Exact decimal sum, typed decimal(38,4)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("decimal(38,4)")


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Ratio of two money sums as double (exact sums, one rounding at the end)."""
    return numerator.cast("double") / F.nullif(denominator.cast("double"), F.lit(0.0))


def share(count_col: str = "sales", within: Sequence[str] = (), name: str = "share") -> Column:
    """Percentage of ``count_col`` in its total over ``within`` (all rows when empty).

    Apply to an aggregated frame: the window then holds one row per group.
    """
    w = Window.partitionBy(*within)
    return (F.col(count_col) * F.lit(100.0) / F.sum(count_col).over(w)).alias(name)


def band_label(lo: float, hi: float) -> str:
    return f"({_num(lo)}, {_num(hi)}]"


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def band_of(c: Column, edges: Sequence[float]) -> Column:
    """Right-closed band label ``(lo, hi]`` of ``c``; null outside every band."""
    out = F.lit(None).cast("string")
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        out = F.when((c > F.lit(lo)) & (c <= F.lit(hi)), F.lit(band_label(lo, hi))).otherwise(out)
    return out


def band_frame(spark: SparkSession, edges: Sequence[float], **constants: str) -> DataFrame:
    """All bands of ``edges`` as a tiny dimension (band, band_order, constants...).

    Left-joining an aggregate to it lists empty bands as well; its size is
    fixed by the edge list, never by the data.
    """
    names = list(constants)
    schema = T.StructType(
        [T.StructField(n, T.StringType(), False) for n in names]
        + [T.StructField("band", T.StringType(), False), T.StructField("band_order", T.IntegerType(), False)]
    )
    rows = [
        tuple(constants[n] for n in names) + (band_label(lo, hi), i)
        for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))
    ]
    return spark.createDataFrame(rows, schema)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy(...).limit(k)`` is planned as TakeOrderedAndProject: every
    partition keeps its own k best rows and only those reach the final
    merge.  The rank is attached to those k rows afterwards.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))
