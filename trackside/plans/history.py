"""What was known of each sale at any moment, and what the feed delivered each day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.operators.current import CONTENT_COLS, KEY, LOADED
from trackside.operators.written import written
from trackside.plans.amendments import AMENDABLE_FIELDS
from trackside.plans.model import load_model
from trackside.sources.feed import read_amendments, read_sales


def sale_histories(feed: DataFrame, amendments: DataFrame) -> DataFrame:
    """Per sale, the times in which its four correctable fields stayed the same: valid_from, valid_to.

    Deliveries and corrections are put in order of time.  A delivery sets all four fields,
    a correction one, and at one moment a delivery has the last word.  Two deliveries
    of the same moment that differ leave no way to tell, so such sales have no history.
    """
    deliveries = (
        feed.select(KEY, LOADED, *CONTENT_COLS).distinct()
        .groupBy(KEY, F.col(LOADED).alias("at"))
        .agg(F.count(F.lit(1)).alias("versions"), F.max(F.struct(*AMENDABLE_FIELDS)).alias("row"))
    )
    set_by_delivery = [F.struct(F.col(f"row.{field}").alias("value")).alias(field) for field in AMENDABLE_FIELDS]
    corrections = (
        amendments.filter(F.col("Field").isin(*AMENDABLE_FIELDS))
        .groupBy(KEY, F.col("Amended_At").alias("at"), "Field")
        .agg(F.max(F.struct("amendment_id", "New_Value")).alias("win"))
    )
    set_by_correction = [
        F.when(F.col("Field") == field, F.struct(F.col("win.New_Value").alias("value"))).alias(field) for field in AMENDABLE_FIELDS
    ]
    events = deliveries.select(KEY, "at", F.lit(1).alias("delivery"), "versions", *set_by_delivery).unionByName(
        corrections.select(KEY, "at", F.lit(0).alias("delivery"), F.lit(0).cast("long").alias("versions"), *set_by_correction)
    )

    sale = Window.partitionBy(KEY)
    so_far = sale.orderBy("at", "delivery").rowsBetween(Window.unboundedPreceding, 0)
    in_order = sale.orderBy("at", "delivery")
    state = F.struct(*[F.last(field, ignorenulls=True).over(so_far).getField("value").alias(field) for field in AMENDABLE_FIELDS])
    moments = events.select(
        KEY, "at", "delivery", state.alias("state"), F.max("delivery").over(so_far).alias("delivered"),
        F.max("versions").over(sale).alias("versions"), F.lead("at").over(in_order).alias("next"),
    )
    # The last event of a moment has its state; nothing is known of a sale before its first delivery.
    moments = moments.filter("delivered = 1 and versions = 1 and not (next <=> at)")
    by_time = sale.orderBy("at")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(by_time)) | F.lag("at").over(by_time).isNull()
    changes = moments.withColumn("changed", changed).filter("changed")
    return changes.select(KEY, F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"), "state.*")


def known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The state of each sale as it was known at ``moment``."""
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def sale_history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written history of every sale; see ``known_at`` for the state at one moment."""
    return written(sale_histories(read_sales(spark, tables_dir), read_amendments(spark, tables_dir)), "sale-history")


def feed_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of delivery: rows delivered, how many were new, copies or corrections, and sales quarantined since.

    Copies are counted before the shuffle; what each part adds to a day is summed up at the end.
    """
    day = F.to_date(LOADED).alias("day")
    rows = read_sales(spark, tables_dir).groupBy(KEY, LOADED, *CONTENT_COLS).agg(F.count(F.lit(1)).alias("n"))
    sales = rows.groupBy(KEY, day).agg(F.sum("n").alias("delivered"), F.count(F.lit(1)).alias("different"))
    first_day = F.min("day").over(Window.partitionBy(KEY))
    counts = {
        "delivered": sales.groupBy("day").agg(F.sum("delivered").alias("delivered"), F.sum("different").alias("different")),
        "new_sales": sales.withColumn("first", first_day).filter("day = first").groupBy("day").agg(F.count(F.lit(1)).alias("new_sales")),
        "quarantined": load_model(spark, tables_dir).quarantine.groupBy(day).agg(F.count(F.lit(1)).alias("quarantined")),
    }
    found = reduce(lambda left, right: left.join(right, on="day", how="left"), counts.values()).fillna(0)
    return found.select(
        "day", "delivered", "new_sales", (F.col("delivered") - F.col("different")).alias("copies"),
        (F.col("different") - F.col("new_sales")).alias("corrections"), "quarantined",
    )
