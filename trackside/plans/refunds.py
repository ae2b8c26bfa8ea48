"""Refund reports: requests, refunded amounts, and what drives them.

Sale-grain delay bands use each sale's own delay; the refund-driver report
classifies a sale by its trip (joined on Trip_ID).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.plans.model import load_model
from trackside.plans.model_sql import band_case_sql, band_values_sql, with_model
from trackside.plans.routes import sales_per_trip

SALE_DELAY_BANDS = (0, 30, 60, 999)
REFUND_DELAY_BANDS = (-1, 0, 15, 30, 60, 999)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_model(spark, tables_dir).transactions


def _refunded() -> F.Column:
    return F.col("Refunded_Amount") > 0


def refund_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: requests, refunded sales, refund totals and means."""
    agg = _sales(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("sales"),
        M.count_if(F.col("Refund_Request") == "Yes").alias("requests"),
        M.count_if(_refunded()).alias("refunded"),
        M.money_sum("Refunded_Amount").alias("refunds"),
        M.money_sum("Price").alias("_gross"),
    )
    return agg.select(
        "sales",
        "requests",
        M.pct(F.col("requests"), F.col("sales")).alias("request_rate"),
        "refunded",
        M.pct(F.col("refunded"), F.col("sales")).alias("refunded_rate"),
        "refunds",
        M.pct(F.col("refunds"), F.col("_gross")).alias("refund_pct_of_price"),
        M.money_ratio(F.col("refunds"), F.col("sales")).alias("mean_refund_all"),
        M.money_ratio(F.col("refunds"), F.col("refunded")).alias("mean_refund_refunded"),
    )


REFUND_TOTALS_SQL = with_model(
    """SELECT sales, requests, CAST(requests AS DOUBLE) * 100 / sales AS request_rate, refunded,
       CAST(refunded AS DOUBLE) * 100 / sales AS refunded_rate, refunds,
       CAST(refunds AS DOUBLE) * 100 / nullif(CAST(gross AS DOUBLE), 0) AS refund_pct_of_price,
       CAST(refunds AS DOUBLE) / sales AS mean_refund_all,
       CAST(refunds AS DOUBLE) / nullif(refunded, 0) AS mean_refund_refunded
FROM (SELECT count(*) AS sales, count(*) FILTER (WHERE Refund_Request = 'Yes') AS requests,
        count(*) FILTER (WHERE Refunded_Amount > 0) AS refunded,
        CAST(sum(Refunded_Amount) AS DECIMAL(38, 4)) AS refunds, sum(Price) AS gross
      FROM transactions)"""
)


def refund_request_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and share per refund request answer."""
    counts = _sales(spark, tables_dir).groupBy("Refund_Request").agg(F.count(F.lit(1)).alias("sales"))
    return counts.select("Refund_Request", "sales", M.share("sales"))


REFUND_REQUEST_SHARE_SQL = with_model(
    """SELECT Refund_Request, count(*) AS sales, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM transactions GROUP BY Refund_Request"""
)


def refund_rate_by_ticket_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket type: sales, requests, refunded sales, their rates and refunded amount."""
    agg = (
        _sales(spark, tables_dir)
        .groupBy("Ticket_Type")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.count_if(F.col("Refund_Request") == "Yes").alias("requests"),
            M.count_if(_refunded()).alias("refunded"),
            M.money_sum("Refunded_Amount").alias("refunds"),
        )
    )
    return agg.select(
        "Ticket_Type",
        "sales",
        "requests",
        "refunded",
        M.pct(F.col("requests"), F.col("sales")).alias("request_rate"),
        M.pct(F.col("refunded"), F.col("sales")).alias("refunded_rate"),
        "refunds",
    )


REFUND_RATE_BY_TICKET_TYPE_SQL = with_model(
    """SELECT Ticket_Type, count(*) AS sales, count(*) FILTER (WHERE Refund_Request = 'Yes') AS requests,
       count(*) FILTER (WHERE Refunded_Amount > 0) AS refunded,
       CAST(count(*) FILTER (WHERE Refund_Request = 'Yes') AS DOUBLE) * 100 / count(*) AS request_rate,
       CAST(count(*) FILTER (WHERE Refunded_Amount > 0) AS DOUBLE) * 100 / count(*) AS refunded_rate,
       CAST(sum(Refunded_Amount) AS DECIMAL(38, 4)) AS refunds
FROM transactions GROUP BY Ticket_Type"""
)


def refunds_by_reason_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded amount per sale delay reason and per sale journey status."""
    pairs = F.array(
        F.struct(F.lit("reason").alias("dimension"), F.col("Reason_for_Delay").alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.col("Journey_Status").alias("value")),
    )
    return (
        _sales(spark, tables_dir)
        .select(F.explode(pairs).alias("p"), "Refunded_Amount")
        .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("sales"), M.money_sum("Refunded_Amount").alias("refunds"))
    )


REFUNDS_BY_REASON_AND_STATUS_SQL = with_model(
    """SELECT 'reason' AS dimension, Reason_for_Delay AS value, count(*) AS sales,
       CAST(sum(Refunded_Amount) AS DECIMAL(38, 4)) AS refunds FROM transactions GROUP BY 2
UNION ALL
SELECT 'status', Journey_Status, count(*), CAST(sum(Refunded_Amount) AS DECIMAL(38, 4))
FROM transactions GROUP BY 2"""
)


def sales_by_delay_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per delay band of the sale's own delay, empty bands included."""
    agg = (
        _sales(spark, tables_dir)
        .select(M.band_of(F.col("Delay_Minutes"), SALE_DELAY_BANDS).alias("band"))
        .filter(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    # The aggregate has at most one row per defined band, so it is the broadcast side.
    dims = M.band_frame(spark, SALE_DELAY_BANDS)
    return dims.join(F.broadcast(agg), on="band", how="left").select(
        "band", F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales")
    )


SALES_BY_DELAY_BAND_SQL = with_model(
    f"""SELECT d.band, coalesce(a.sales, 0) AS sales
FROM ({band_values_sql('x', SALE_DELAY_BANDS)}) AS d(s, band)
LEFT JOIN (SELECT {band_case_sql('Delay_Minutes', SALE_DELAY_BANDS)} AS band, count(*) AS sales
           FROM transactions GROUP BY 1) a ON d.band = a.band"""
)


def refund_rate_by_delay_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded share per sale delay band; on-time sales form the (-1, 0] band."""
    agg = (
        _sales(spark, tables_dir)
        .select(M.band_of(F.col("Delay_Minutes"), REFUND_DELAY_BANDS).alias("band"), "Refunded_Amount")
        .filter(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("sales"), M.rate(_refunded()).alias("refunded_rate"))
    )
    # The aggregate has at most one row per defined band, so it is the broadcast side.
    dims = M.band_frame(spark, REFUND_DELAY_BANDS)
    return dims.join(F.broadcast(agg), on="band", how="left").select(
        "band", F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"), "refunded_rate"
    )


REFUND_RATE_BY_DELAY_BAND_SQL = with_model(
    f"""SELECT d.band, coalesce(a.sales, 0) AS sales, a.refunded_rate
FROM ({band_values_sql('x', REFUND_DELAY_BANDS)}) AS d(s, band)
LEFT JOIN (SELECT {band_case_sql('Delay_Minutes', REFUND_DELAY_BANDS)} AS band, count(*) AS sales,
             CAST(count(*) FILTER (WHERE Refunded_Amount > 0) AS DOUBLE) * 100 / count(*) AS refunded_rate
           FROM transactions GROUP BY 1) a ON d.band = a.band"""
)


def refund_driver_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by what drives a refund (trip cancelled, trip late, no issue), refunded counts and rate."""
    driver = (
        F.when(F.col("trip_status") == rules.CANCELLED, F.lit("Cancellation Driven"))
        .when(F.col("trip_delay") > 0, F.lit("Delay Driven"))
        .otherwise(F.lit("No Issue"))
    )
    return (
        sales_per_trip(load_model(spark, tables_dir))
        .groupBy(driver.alias("driver"))
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("refunded").alias("refunded"),
            M.pct(F.sum("refunded"), F.sum("sales")).alias("refund_rate"),
        )
    )


REFUND_DRIVER_BREAKDOWN_SQL = with_model(
    """SELECT CASE WHEN t.Journey_Status = 'Cancelled' THEN 'Cancellation Driven'
            WHEN t.Delay_Minutes > 0 THEN 'Delay Driven' ELSE 'No Issue' END AS driver,
       count(*) AS sales, count(*) FILTER (WHERE x.Refunded_Amount > 0) AS refunded,
       CAST(count(*) FILTER (WHERE x.Refunded_Amount > 0) AS DOUBLE) * 100 / count(*) AS refund_rate
FROM transactions x JOIN trips t ON x.Trip_ID = t.Trip_ID GROUP BY 1"""
)
