"""Sales reports: when tickets are bought, by whom and with which ticket.

All read the ``transactions`` fact.  Multi-attribute reports explode each
sale into (attribute, value) pairs and group once, so one scan serves every
attribute; shares are computed over the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.plans.model import load_model
from trackside.plans.model_sql import with_model

SHARE_ATTRIBUTES = ("Purchase_Type", "Payment_Method", "Ticket_Class", "Ticket_Type", "Railcard")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_model(spark, tables_dir).transactions


def _holder() -> F.Column:
    return F.col("Railcard") != rules.NO_RAILCARD


def sales_by_purchase_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales overall and per purchase year, quarter, month, day of month and weekday."""
    d = F.col("Date_of_Purchase")
    grains = F.array(
        F.struct(F.lit("all").alias("grain"), F.lit("all").alias("period")),
        F.struct(F.lit("year").alias("grain"), F.date_format(d, "yyyy").alias("period")),
        F.struct(
            F.lit("quarter").alias("grain"),
            F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string")).alias("period"),
        ),
        F.struct(F.lit("month").alias("grain"), F.date_format(d, "yyyy-MM").alias("period")),
        F.struct(F.lit("day_of_month").alias("grain"), F.dayofmonth(d).cast("string").alias("period")),
        F.struct(F.lit("weekday").alias("grain"), F.date_format(d, "EEEE").alias("period")),
    )
    return (
        _sales(spark, tables_dir)
        .select(F.explode(grains).alias("g"))
        .groupBy(F.col("g.grain").alias("grain"), F.col("g.period").alias("period"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )


SALES_BY_PURCHASE_CALENDAR_SQL = with_model(
    """SELECT 'all' AS grain, 'all' AS period, count(*) AS sales FROM transactions
UNION ALL SELECT 'year', strftime(Date_of_Purchase, '%Y'), count(*) FROM transactions GROUP BY 2
UNION ALL SELECT 'quarter', strftime(Date_of_Purchase, '%Y') || '-Q' || quarter(Date_of_Purchase), count(*)
  FROM transactions GROUP BY 2
UNION ALL SELECT 'month', strftime(Date_of_Purchase, '%Y-%m'), count(*) FROM transactions GROUP BY 2
UNION ALL SELECT 'day_of_month', CAST(day(Date_of_Purchase) AS VARCHAR), count(*) FROM transactions GROUP BY 2
UNION ALL SELECT 'weekday', dayname(Date_of_Purchase), count(*) FROM transactions GROUP BY 2"""
)


def sales_by_purchase_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per hour of purchase (leading two digits of the purchase time)."""
    return (
        _sales(spark, tables_dir)
        .groupBy(rules.leading_hour("Time_of_Purchase").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )


SALES_BY_PURCHASE_HOUR_SQL = with_model(
    """SELECT CASE WHEN regexp_matches(substr(Time_of_Purchase, 1, 2), '^[0-9]{2}$')
            THEN CAST(substr(Time_of_Purchase, 1, 2) AS INTEGER) END AS hour, count(*) AS sales
FROM transactions GROUP BY 1"""
)


def sales_share_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and share per value of purchase type, payment method, class, ticket type, railcard."""
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in SHARE_ATTRIBUTES]
    )
    counts = (
        _sales(spark, tables_dir)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.attribute").alias("attribute"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    return counts.select("attribute", "value", "sales", M.share("sales", ["attribute"]))


SALES_SHARE_BY_ATTRIBUTE_SQL = with_model(
    "SELECT attribute, value, count(*) AS sales,\n"
    "  CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY attribute) AS share\nFROM ("
    + "\n  UNION ALL ".join(f"SELECT '{a}' AS attribute, {a} AS value FROM transactions" for a in SHARE_ATTRIBUTES)
    + ") GROUP BY attribute, value"
)


def railcard_holder_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among sales with a railcard, the share of each railcard kind."""
    counts = (
        _sales(spark, tables_dir)
        .filter(_holder())
        .groupBy("Railcard")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    return counts.select("Railcard", "sales", M.share("sales"))


RAILCARD_HOLDER_SHARE_SQL = with_model(
    """SELECT Railcard, count(*) AS sales, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM transactions WHERE Railcard <> 'None' GROUP BY Railcard"""
)


def railcard_holder_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Railcard holders against non-holders: sales, share, trips, gross, profit, mean price."""
    holder = F.when(_holder(), F.lit("Railcard")).otherwise(F.lit("No Railcard"))
    agg = (
        _sales(spark, tables_dir)
        .groupBy(holder.alias("holder"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.countDistinct("Trip_ID").alias("trips"),
            M.money_sum("Price").alias("gross"),
            M.money_sum("Profit").alias("profit"),
        )
    )
    return agg.select(
        "holder",
        "sales",
        M.share("sales"),
        "trips",
        "gross",
        "profit",
        (F.col("gross").cast("double") / F.col("sales")).alias("mean_price"),
    )


RAILCARD_HOLDER_COMPARISON_SQL = with_model(
    """SELECT CASE WHEN Railcard <> 'None' THEN 'Railcard' ELSE 'No Railcard' END AS holder,
       count(*) AS sales, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share,
       count(DISTINCT Trip_ID) AS trips, CAST(sum(Price) AS DECIMAL(38, 4)) AS gross,
       CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit, CAST(sum(Price) AS DOUBLE) / count(*) AS mean_price
FROM transactions GROUP BY 1"""
)


def railcard_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per railcard kind ('None' included): sales, gross, discounts, profit, mean price."""
    agg = (
        _sales(spark, tables_dir)
        .groupBy("Railcard")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.money_sum("Price").alias("gross"),
            M.money_sum("Discount_Amount").alias("discounts"),
            M.money_sum("Profit").alias("profit"),
        )
    )
    return agg.withColumn("mean_price", F.col("gross").cast("double") / F.col("sales"))


RAILCARD_REVENUE_SQL = with_model(
    """SELECT Railcard, count(*) AS sales, CAST(sum(Price) AS DECIMAL(38, 4)) AS gross,
       CAST(sum(Discount_Amount) AS DECIMAL(38, 4)) AS discounts, CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit,
       CAST(sum(Price) AS DOUBLE) / count(*) AS mean_price
FROM transactions GROUP BY Railcard"""
)


def sales_by_month_and_ticket_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per purchase month number (years merged) and ticket type."""
    return (
        _sales(spark, tables_dir)
        .groupBy(F.month("Date_of_Purchase").alias("month"), "Ticket_Type")
        .agg(F.count(F.lit(1)).alias("sales"))
    )


SALES_BY_MONTH_AND_TICKET_TYPE_SQL = with_model(
    """SELECT CAST(month(Date_of_Purchase) AS INTEGER) AS month, Ticket_Type, count(*) AS sales
FROM transactions GROUP BY 1, 2"""
)


def railcard_sales_by_ticket_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with a railcard per ticket type."""
    return (
        _sales(spark, tables_dir)
        .filter(_holder())
        .groupBy("Ticket_Type")
        .agg(F.count(F.lit(1)).alias("sales"))
    )


RAILCARD_SALES_BY_TICKET_TYPE_SQL = with_model(
    "SELECT Ticket_Type, count(*) AS sales FROM transactions WHERE Railcard <> 'None' GROUP BY Ticket_Type"
)


def booking_lead_time_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sales by whole days between purchase and journey (negative kept)."""
    counts = (
        _sales(spark, tables_dir)
        .groupBy(F.datediff("Date_of_Journey", "Date_of_Purchase").cast("int").alias("lead_days"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    return counts.select("lead_days", "sales", M.share("sales"))


BOOKING_LEAD_TIME_SHARE_SQL = with_model(
    """SELECT CAST(Date_of_Journey - Date_of_Purchase AS INTEGER) AS lead_days, count(*) AS sales,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share
FROM transactions GROUP BY 1"""
)


def railcard_discount_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per railcard and ticket class: sales, the railcard's share of all sales, and the mean discount."""
    counts = load_model(spark, tables_dir).transactions.groupBy("Railcard", "Ticket_Class").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(F.col("Discount").cast("double")).alias("mean_discount")
    )
    of_railcard = F.sum("sales").over(Window.partitionBy("Railcard"))
    share = (of_railcard * F.lit(100.0) / F.sum("sales").over(Window.partitionBy())).alias("railcard_share")
    return counts.select("Railcard", "Ticket_Class", "sales", share, "mean_discount")


RAILCARD_DISCOUNT_UPTAKE_SQL = with_model(
    """SELECT Railcard, Ticket_Class, count(*) AS sales,
       CAST(sum(count(*)) OVER (PARTITION BY Railcard) AS DOUBLE) * 100 / sum(count(*)) OVER () AS railcard_share,
       avg(CAST(Discount AS DOUBLE)) AS mean_discount
FROM transactions GROUP BY Railcard, Ticket_Class"""
)
