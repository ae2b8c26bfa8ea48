"""Cleaning and enrichment of valid current sale records.

Both steps are narrow (no shuffle): column expressions over each row.
Order matters: the Delayed/On Time repair runs before delays are derived,
so a repaired sale gets delay 0, and the refund uses the repaired status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions import rules

TRANSACTION_COLUMNS = [
    "Transaction_ID",
    "Date_of_Purchase",
    "Time_of_Purchase",
    "Purchase_Type",
    "Payment_Method",
    "Railcard",
    "Ticket_Class",
    "Ticket_Type",
    "Original_Price",
    "Discount",
    "Discount_Amount",
    "Price",
    "Departure_Station",
    "Arrival_Station",
    "Date_of_Journey",
    "Departure_Time",
    "Arrival_Time",
    "Actual_Arrival_Time",
    "Journey_Status",
    "Reason_for_Delay",
    "Refund_Request",
    "Journey_Duration_Minutes",
    "Delay_Minutes",
    "Peak_Category",
    "Refunded_Amount",
    "Profit",
]


def clean_sales(df: DataFrame) -> DataFrame:
    """Fill, canonicalise and repair a sale record.

    Null railcard -> 'None'; null reason -> 'No Delay'; canonical reason
    spellings; a 'Delayed' sale whose actual arrival text equals the
    scheduled one becomes 'On Time' with reason 'No Delay'.
    """
    repaired = (F.col("Journey_Status") == rules.DELAYED) & (
        F.col("Actual_Arrival_Time") == F.col("Arrival_Time")
    )
    repaired = F.coalesce(repaired, F.lit(False))
    return (
        df.withColumn("Railcard", rules.railcard_or_none("Railcard"))
        .withColumn("Reason_for_Delay", rules.canonical_reason("Reason_for_Delay"))
        .withColumn("_repaired", repaired)
        .withColumn(
            "Journey_Status",
            F.when(F.col("_repaired"), F.lit(rules.ON_TIME)).otherwise(F.col("Journey_Status")),
        )
        .withColumn(
            "Reason_for_Delay",
            F.when(F.col("_repaired"), F.lit(rules.NO_DELAY)).otherwise(F.col("Reason_for_Delay")),
        )
        .drop("_repaired")
    )


def enrich_sales(df: DataFrame) -> DataFrame:
    """Add journey duration, delay, peak category, refund and profit.

    Expects validated dates and departure/arrival times; an actual arrival
    that is not a real time counts as unknown.

    Each step only names columns of the step before.  So every clock time is
    parsed once per sale, and the code that Spark generates stays short enough
    for the JVM to compile.
    """
    departs, status = F.col("_departs"), F.col("Journey_Status")
    return (
        df.withColumns(
            {
                "_departs": rules.seconds_of_day("Departure_Time"),
                "_arrives": rules.seconds_of_day("Arrival_Time"),
                "_arrived": rules.seconds_of_day("Actual_Arrival_Time"),
            }
        )
        .withColumn("_scheduled", rules.rollover(F.col("_arrives"), departs))
        .withColumns(
            {
                "Arrival_Station": F.col("Arrival_Destination"),
                "Date_of_Purchase": F.to_date("Date_of_Purchase", "yyyy-MM-dd"),
                "Date_of_Journey": F.to_date("Date_of_Journey", "yyyy-MM-dd"),
                "Journey_Duration_Minutes": ((F.col("_scheduled") - departs) / F.lit(60.0)).cast("double"),
                "Delay_Minutes": rules.delay_minutes(status, departs, F.col("_scheduled"), F.col("_arrived")).cast("double"),
                "Peak_Category": rules.peak_category(departs),
            }
        )
        .withColumn(
            "Refunded_Amount",
            rules.refunded_amount(
                status, F.col("Refund_Request"), F.col("Ticket_Type"), F.col("Delay_Minutes"), F.col("Price")
            ),
        )
        .withColumn("Profit", (F.col("Price") - F.col("Refunded_Amount")).cast("decimal(15,4)"))
        .drop("_departs", "_arrives", "_arrived", "_scheduled")
    )


def prepare_sales(valid_current: DataFrame) -> DataFrame:
    """Valid current records -> cleaned, enriched sales without keys."""
    return enrich_sales(clean_sales(valid_current)).select(*TRANSACTION_COLUMNS, "Loaded_At")
