"""Current record per sale, and validation of that record.

A feed may deliver a sale several times: exact re-sends, and corrected
re-sends with a later ``Loaded_At``.  The current record of a sale is its
row with the greatest ``Loaded_At``; exact copies count once, and two
differing rows tied on that greatest ``Loaded_At`` make the sale a conflict.

Most sales are delivered once, and such a row is the current record as it
stands.  So the keys are counted first, and only rows whose key may be repeated
are shuffled.  For these the work is two aggregations, both with map-side partial
aggregation, so a sale re-sent very many times never lands whole in one task:

1. ``distinct()`` over whole rows collapses exact copies before the shuffle;
2. ``groupBy(Transaction_ID)`` keeps, per sale, the greatest and the smallest
   row content among the rows at the greatest ``Loaded_At`` (as max/min of
   structs ordered by load time first).  The two differ exactly when the
   latest delivery conflicts.  The same pass counts the distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import rules
from trackside.operators.screen import may_match, repeated_slots, surely_apart
from trackside.sources.feed import SALES_SCHEMA

KEY = "Transaction_ID"
LOADED = "Loaded_At"
CONTENT_COLS = [f.name for f in SALES_SCHEMA.fields if f.name not in (KEY, LOADED)]

INVALID_REASONS = (
    "conflict",
    "bad_journey_date",
    "bad_purchase_date",
    "bad_departure_time",
    "bad_arrival_time",
    "missing_station",
)


def record_aggregates(with_row_count: bool = True) -> list[Column]:
    """Aggregates over the rows of one Transaction_ID (see ``summarise``)."""
    content = F.struct(*[F.col(c) for c in CONTENT_COLS])
    newest_first = F.struct((-F.unix_micros(F.col(LOADED))).alias("order"), content.alias("row"))
    newest_last = F.struct(F.col(LOADED).alias("order"), content.alias("row"))
    aggs = [F.max(newest_last).alias("hi"), F.min(newest_first).alias("lo")]
    if with_row_count:
        aggs.append(F.count(F.lit(1)).alias("row_count"))
    return aggs


def summarise(grouped: DataFrame) -> DataFrame:
    """Turn ``record_aggregates`` output into the current record and its conflict flag."""
    extra = [F.col("row_count")] if "row_count" in grouped.columns else []
    return grouped.select(
        KEY,
        F.col("hi.order").alias(LOADED),
        (~F.col("hi.row").eqNullSafe(F.col("lo.row"))).alias("conflict"),
        *extra,
        *[F.col(f"hi.row.{c}").alias(c) for c in CONTENT_COLS],
    )


def merged_records(rows: DataFrame) -> DataFrame:
    """One row per Transaction_ID: its current content, Loaded_At, conflict flag and row_count."""
    distinct_rows = rows.select(KEY, LOADED, *CONTENT_COLS).distinct()
    return summarise(distinct_rows.groupBy(KEY).agg(*record_aggregates()))


def latest_records(feed: DataFrame) -> DataFrame:
    """The same as ``merged_records``, for a feed that can be read several times and repeats few of its sales."""
    repeated = repeated_slots(feed, KEY)
    once = surely_apart(feed, repeated, KEY).select(
        KEY, LOADED, F.lit(False).alias("conflict"), F.lit(1).cast("long").alias("row_count"), *CONTENT_COLS
    )
    return once.unionByName(merged_records(may_match(feed, repeated, KEY)))


def invalid_reason(conflict: Column | None = None) -> Column:
    """First failed check of a current record, or null when it is valid."""
    checks = [
        (~rules.is_real_date("Date_of_Journey"), "bad_journey_date"),
        (~rules.is_real_date("Date_of_Purchase"), "bad_purchase_date"),
        (~rules.is_real_time("Departure_Time"), "bad_departure_time"),
        (~rules.is_real_time("Arrival_Time"), "bad_arrival_time"),
        (F.col("Departure_Station").isNull() | F.col("Arrival_Destination").isNull(), "missing_station"),
    ]
    if conflict is not None:
        checks.insert(0, (conflict, "conflict"))
    out = F.lit(None).cast("string")
    for pred, name in reversed(checks):
        out = F.when(pred, F.lit(name)).otherwise(out)
    return out


def checked_records(feed: DataFrame) -> DataFrame:
    """Current records with ``reason`` (null when valid)."""
    return latest_records(feed).withColumn("reason", invalid_reason(F.col("conflict")))
