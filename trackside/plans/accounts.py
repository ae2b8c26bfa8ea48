"""Reports for the accounts: restated refunds, subtotals, the ledger of money held, and a fare audit."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.operators.current import KEY
from trackside.operators.enrich import clean_sales, enrich_sales
from trackside.plans.amendments import AMENDABLE_FIELDS, corrected_field, corrections_by_sale
from trackside.plans.model import load_model
from trackside.sources.feed import read_amendments

STATUSES = (rules.ON_TIME, rules.DELAYED, rules.CANCELLED)


def restated_refunds(current_valid: DataFrame, amendments: DataFrame) -> DataFrame:
    """Sales whose refund differs once their corrections are known, with both amounts.

    Only corrected sales are looked at.  Each is put through the refund rules in
    two versions, as delivered and as corrected, which meet again under its id.
    """
    status = corrected_field("Journey_Status")
    known = F.lit(None).cast("string")
    for name in STATUSES:
        known = F.when(F.lower(status) == name.lower(), F.lit(name)).otherwise(known)
    corrected = {field: corrected_field(field) for field in AMENDABLE_FIELDS}
    corrected["Journey_Status"] = F.when(F.col("_w_Journey_Status").isNull(), F.col("Journey_Status")).otherwise(F.coalesce(known, status))
    versions = F.explode(
        F.array(
            F.struct(F.lit(False).alias("after"), *[F.col(field).alias(field) for field in AMENDABLE_FIELDS]),
            F.struct(F.lit(True).alias("after"), *[value.alias(field) for field, value in corrected.items()]),
        )
    )
    others = [c for c in current_valid.columns if c not in AMENDABLE_FIELDS]
    both = current_valid.join(corrections_by_sale(current_valid, amendments), on=KEY).select(*others, versions.alias("version"))
    refunds = enrich_sales(clean_sales(both.select(*others, "version.*"))).groupBy(KEY)
    amount = lambda after: F.max(F.when(F.col("after") == after, F.col("Refunded_Amount")))
    return (
        refunds.agg(amount(False).alias("refund_before"), amount(True).alias("refund_after"))
        .withColumn("change", (F.col("refund_after") - F.col("refund_before")).cast("decimal(15,4)"))
        .filter("change != 0")
    )


def restate_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds to settle after later corrections of sales: the amount before, after and the difference."""
    current = load_model(spark, tables_dir).current.filter("reason is null").drop("reason", "conflict", "row_count")
    return restated_refunds(current, read_amendments(spark, tables_dir))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, gross, refunds and profit by route, purchase month and ticket type, with every subtotal.

    The sales are summed once for each full combination; the subtotals add up those sums.
    """
    dimensions = {"all_routes": ["Departure_Station", "Arrival_Station"], "all_months": ["purchase_month"], "all_ticket_types": ["Ticket_Type"]}
    columns = [column for own in dimensions.values() for column in own]
    cells = (
        load_model(spark, tables_dir).transactions.withColumn("purchase_month", F.date_format("Date_of_Purchase", "yyyy-MM"))
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Price").alias("price"), F.sum("Refunded_Amount").alias("refunded"))
    )
    kept = [names for size in range(4) for names in combinations(dimensions, size)]
    sets = [[F.col(column) for name in names for column in dimensions[name]] for names in kept]
    return (
        cells.groupingSets(sets, *columns)
        .agg(
            *[(F.grouping(own[0]) == 1).alias(name) for name, own in dimensions.items()],
            F.sum("n").alias("sales"), M.money_sum("price").alias("gross"), M.money_sum("refunded").alias("refunds"),
        )
        .filter("sales > 0")  # the grand total of no sales
        .withColumn("profit", (F.col("gross") - F.col("refunds")).cast("decimal(38,4)"))
        .select(*columns, *dimensions, "sales", "gross", "refunds", "profit")
    )


def unearned_revenue_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: money received, earned and refunded, and the balance held for journeys still to come."""
    earned_on = F.greatest("Date_of_Purchase", "Date_of_Journey")
    none = F.lit(0).cast("decimal(14,4)")
    entry = lambda day, received, earned, refunded: F.struct(
        day.alias("day"), received.cast("decimal(14,4)").alias("received"), earned.cast("decimal(14,4)").alias("earned"), refunded.alias("refunded")
    )
    price = F.col("Price")
    entries = F.explode(F.array(entry(F.col("Date_of_Purchase"), price, none, none), entry(earned_on, none, price, F.col("Refunded_Amount"))))
    money = ["received", "earned", "refunded"]
    days = (
        load_model(spark, tables_dir).transactions.select(entries.alias("entry")).select("entry.*")
        .groupBy("day").agg(*[F.sum(c).alias(c) for c in money])
    )
    # From here on there is one row per day.
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(days, on="day", how="left").select("day", *[F.coalesce(c, none).cast("decimal(38,4)").alias(c) for c in money])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum("received").over(so_far) - F.sum("earned").over(so_far)
    return filled.withColumn("balance", balance.cast("decimal(38,4)"))


def unusual_fares(spark: SparkSession, tables_dir: str, times: int = 3) -> DataFrame:
    """Sales whose list price is more than ``times`` the median of the same route, class and ticket type.

    Prices are compared in whole pence, so a price of exactly ``times`` the median is none of them.
    """
    comparable = ["Departure_Station", "Arrival_Station", "Ticket_Class", "Ticket_Type"]
    sales = load_model(spark, tables_dir).transactions.select(KEY, "Original_Price", *comparable)
    pence = (F.col("Original_Price") * 100).cast("long")
    typical = sales.groupBy(*comparable).agg(F.percentile(pence, F.lit(0.5)).alias("median"))
    return (
        sales.join(typical, on=comparable)
        .filter(pence > times * F.col("median"))
        .select(KEY, "Original_Price", (F.col("median") / 100).alias("typical_price"))
    )
