"""Revenue reports: list price, discounts, price paid, refunds and profit.

Money is summed exactly as decimals (typed decimal(38,4)); ratios of money
sums are formed once from the exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.plans.model import load_model
from trackside.plans.model_sql import with_model

REVENUE_ATTRIBUTES = ("Ticket_Type", "Ticket_Class", "Payment_Method", "Purchase_Type")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_model(spark, tables_dir).transactions


def revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: original and final price, discounts, refunds, profit, means and discount impact."""
    agg = _sales(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("sales"),
        M.money_sum("Original_Price").alias("original"),
        M.money_sum("Price").alias("gross"),
        M.money_sum("Discount_Amount").alias("discounts"),
        M.money_sum("Refunded_Amount").alias("refunds"),
        M.money_sum("Profit").alias("profit"),
    )
    return agg.select(
        "sales",
        "original",
        "gross",
        "discounts",
        "refunds",
        "profit",
        (F.col("gross").cast("double") / F.col("sales")).alias("mean_price"),
        (F.col("profit").cast("double") / F.col("sales")).alias("mean_profit"),
        M.pct(F.col("original") - F.col("gross"), F.col("original")).alias("discount_impact"),
    )


REVENUE_TOTALS_SQL = with_model(
    """SELECT count(*) AS sales, CAST(sum(Original_Price) AS DECIMAL(38, 4)) AS original,
       CAST(sum(Price) AS DECIMAL(38, 4)) AS gross, CAST(sum(Discount_Amount) AS DECIMAL(38, 4)) AS discounts,
       CAST(sum(Refunded_Amount) AS DECIMAL(38, 4)) AS refunds, CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit,
       CAST(sum(Price) AS DOUBLE) / count(*) AS mean_price, CAST(sum(Profit) AS DOUBLE) / count(*) AS mean_profit,
       CAST(sum(Original_Price) - sum(Price) AS DOUBLE) * 100 / nullif(CAST(sum(Original_Price) AS DOUBLE), 0)
         AS discount_impact
FROM transactions"""
)


def revenue_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, gross, refunds and profit per value of ticket type, class, payment and purchase type."""
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in REVENUE_ATTRIBUTES]
    )
    return (
        _sales(spark, tables_dir)
        .select(F.explode(pairs).alias("p"), "Price", "Refunded_Amount", "Profit")
        .groupBy(F.col("p.attribute").alias("attribute"), F.col("p.value").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.money_sum("Price").alias("gross"),
            M.money_sum("Refunded_Amount").alias("refunds"),
            M.money_sum("Profit").alias("profit"),
        )
    )


REVENUE_BY_ATTRIBUTE_SQL = with_model(
    "SELECT attribute, value, count(*) AS sales, CAST(sum(Price) AS DECIMAL(38, 4)) AS gross,\n"
    "  CAST(sum(Refunded_Amount) AS DECIMAL(38, 4)) AS refunds, CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit\n"
    "FROM ("
    + "\n  UNION ALL ".join(
        f"SELECT '{a}' AS attribute, {a} AS value, Price, Refunded_Amount, Profit FROM transactions"
        for a in REVENUE_ATTRIBUTES
    )
    + ") GROUP BY attribute, value"
)


def profit_by_purchase_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and profit per purchase month number, years merged."""
    return (
        _sales(spark, tables_dir)
        .groupBy(F.month("Date_of_Purchase").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), M.money_sum("Profit").alias("profit"))
    )


PROFIT_BY_PURCHASE_MONTH_SQL = with_model(
    """SELECT CAST(month(Date_of_Purchase) AS INTEGER) AS month, count(*) AS sales,
       CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit
FROM transactions GROUP BY 1"""
)


def discount_vs_full_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted against full-price sales (a null discount counts as full price)."""
    kind = F.when(F.col("Discount") > 0, F.lit("Discounted Tickets")).otherwise(F.lit("Full Price Tickets"))
    agg = (
        _sales(spark, tables_dir)
        .groupBy(kind.alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.money_sum("Price").alias("gross"),
            M.money_sum("Discount_Amount").alias("discounts"),
            M.money_sum("Profit").alias("profit"),
        )
    )
    return agg.withColumn("mean_profit", F.col("profit").cast("double") / F.col("sales"))


DISCOUNT_VS_FULL_PRICE_SQL = with_model(
    """SELECT CASE WHEN Discount > 0 THEN 'Discounted Tickets' ELSE 'Full Price Tickets' END AS kind,
       count(*) AS sales, CAST(sum(Price) AS DECIMAL(38, 4)) AS gross,
       CAST(sum(Discount_Amount) AS DECIMAL(38, 4)) AS discounts, CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit,
       CAST(sum(Profit) AS DOUBLE) / count(*) AS mean_profit
FROM transactions GROUP BY 1"""
)


def discount_band_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discount band: sales, gross, discounts, profit, margin and mean profit."""
    agg = (
        _sales(spark, tables_dir)
        .groupBy(rules.discount_band(F.col("Discount")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.money_sum("Price").alias("gross"),
            M.money_sum("Discount_Amount").alias("discounts"),
            M.money_sum("Profit").alias("profit"),
        )
    )
    return agg.select(
        "band",
        "sales",
        "gross",
        "discounts",
        "profit",
        M.pct(F.col("profit"), F.col("gross")).alias("margin"),
        (F.col("profit").cast("double") / F.col("sales")).alias("mean_profit"),
    )


DISCOUNT_BAND_MARGIN_SQL = with_model(
    """SELECT CASE WHEN Discount = 0 THEN 'No Discount'
            WHEN Discount > 0 AND Discount <= 0.25 THEN '1-25%'
            WHEN Discount > 0.25 AND Discount <= 0.50 THEN '26-50%' ELSE '>50%' END AS band,
       count(*) AS sales, CAST(sum(Price) AS DECIMAL(38, 4)) AS gross,
       CAST(sum(Discount_Amount) AS DECIMAL(38, 4)) AS discounts, CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit,
       CAST(sum(Profit) AS DOUBLE) * 100 / nullif(CAST(sum(Price) AS DOUBLE), 0) AS margin,
       CAST(sum(Profit) AS DOUBLE) / count(*) AS mean_profit
FROM transactions GROUP BY 1"""
)
