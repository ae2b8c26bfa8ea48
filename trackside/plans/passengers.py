"""Questions that need to know whom a sale was made for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.operators.written import written
from trackside.plans.model import load_model
from trackside.plans.model_sql import with_model
from trackside.plans.operations import departure_second
from trackside.sources.feed import read_passengers


def passenger_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales made for a known passenger, with passenger_id."""
    links = read_passengers(spark, tables_dir).filter("passenger_id is not null").distinct()
    return load_model(spark, tables_dir).transactions.join(links, on="Transaction_ID", how="inner")


def route_pair_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, the share of passengers who also travel back on the same date.

    A passenger's sales between two stations on one date meet in one group,
    whichever way they go; so no passenger's sales are joined with each other.
    """
    links = read_passengers(spark, tables_dir).filter("passenger_id is not null").distinct()
    away, back = F.col("Departure_Station"), F.col("Arrival_Station")
    between = (
        load_model(spark, tables_dir).transactions.filter(away != back)
        .join(links, on="Transaction_ID", how="inner")
        .groupBy("passenger_id", "Date_of_Journey", F.least(away, back).alias("first"), F.greatest(away, back).alias("second"))
        .agg(F.bool_or(away < back).alias("out"), F.bool_or(away > back).alias("home"))
    )
    one_way = lambda present, start, end: F.when(
        F.col(present), F.struct(F.col(start).alias("Departure_Station"), F.col(end).alias("Arrival_Station"))
    )
    ways = F.explode(F.array(one_way("out", "first", "second"), one_way("home", "second", "first")))
    return (
        between.select((F.col("out") & F.col("home")).alias("both"), ways.alias("way"))
        .filter("way is not null")
        .groupBy("way.Departure_Station", "way.Arrival_Station")
        .agg(F.count(F.lit(1)).alias("passenger_days"), M.count_if(F.col("both")).alias("returning"), M.rate(F.col("both")).alias("return_share"))
    )


_PASSENGER_DAYS_SQL = """(SELECT DISTINCT p.passenger_id, x.Date_of_Journey, x.Departure_Station, x.Arrival_Station
      FROM transactions x JOIN sale_passengers p ON x.Transaction_ID = p.Transaction_ID
      WHERE p.passenger_id IS NOT NULL AND x.Departure_Station <> x.Arrival_Station)"""

ROUTE_PAIR_RETURNS_SQL = with_model(
    f"""SELECT a.Departure_Station, a.Arrival_Station, count(*) AS passenger_days, count(b.passenger_id) AS returning,
       CAST(count(b.passenger_id) AS DOUBLE) * 100 / count(*) AS return_share
FROM {_PASSENGER_DAYS_SQL} a LEFT JOIN {_PASSENGER_DAYS_SQL} b ON a.passenger_id = b.passenger_id
     AND a.Date_of_Journey = b.Date_of_Journey AND a.Departure_Station = b.Arrival_Station
     AND a.Arrival_Station = b.Departure_Station
GROUP BY a.Departure_Station, a.Arrival_Station"""
)


def unclaimed_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that would get a refund if it were requested: the amount due, and whom to tell."""
    due = rules.refunded_amount(
        F.col("Journey_Status"), F.lit("Yes"), F.col("Ticket_Type"), F.col("Delay_Minutes"), F.col("Price")
    )
    passenger = read_passengers(spark, tables_dir).groupBy("Transaction_ID").agg(F.min("passenger_id").alias("passenger_id"))
    return (
        load_model(spark, tables_dir).transactions.filter(~F.col("Refund_Request").eqNullSafe("Yes"))
        .select("Transaction_ID", "Journey_Status", "Delay_Minutes", due.alias("amount_due"))
        .filter("amount_due > 0")
        .join(passenger, on="Transaction_ID", how="left")
        .select("Transaction_ID", "passenger_id", "Journey_Status", "Delay_Minutes", "amount_due")
    )


UNCLAIMED_REFUNDS_SQL = with_model(
    """SELECT Transaction_ID, passenger_id, Journey_Status, Delay_Minutes, CAST(Price * part AS DECIMAL(14, 4)) AS amount_due
FROM (SELECT *, CASE WHEN Journey_Status = 'Cancelled' THEN 1.0 WHEN Ticket_Type = 'Advance' THEN 0
                     WHEN Journey_Status <> 'Delayed' THEN 0 WHEN Delay_Minutes >= 60 THEN 1.0
                     WHEN Delay_Minutes >= 30 THEN 0.5 WHEN Delay_Minutes >= 15 THEN 0.25 ELSE 0 END AS part
      FROM transactions WHERE Refund_Request IS DISTINCT FROM 'Yes')
LEFT JOIN (SELECT Transaction_ID, min(passenger_id) AS passenger_id FROM sale_passengers GROUP BY 1) USING (Transaction_ID)
WHERE Price * part > 0"""
)


def passenger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the passengers with their first purchase in a month, how many buy again in each later month.

    Each passenger is reduced to the set of months with a purchase; so their sales are
    shuffled once and never joined with each other.
    """
    month = F.year("Date_of_Purchase") * 12 + F.month("Date_of_Purchase") - 1
    months = passenger_sales(spark, tables_dir).groupBy("passenger_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    active = (
        months.select(first.alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone is active in their first month, so that row has the number of passengers.
    passengers = F.max("active").over(Window.partitionBy("first"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.select(
        name.alias("first_month"), "months_later", passengers.alias("passengers"), "active", M.pct(F.col("active"), passengers).alias("retention")
    )


def rebooking_after_disruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of passengers who buy again after their first journey, by how that journey went.

    A passenger's sales shrink to the first journey and the days with purchases before
    they are shuffled, so one with very many sales weighs no more than their calendar.
    """
    journey = F.struct("Date_of_Journey", "Departure_Time", "Transaction_ID", "Journey_Status")
    passengers = passenger_sales(spark, tables_dir).groupBy("passenger_id").agg(
        F.min(journey).alias("first"), F.collect_set("Date_of_Purchase").alias("bought")
    )
    later = F.array_min(F.filter("bought", lambda day: day > F.col("first.Date_of_Journey")))
    return (
        passengers.select(F.col("first.Journey_Status").alias("Journey_Status"), F.date_diff(later, "first.Date_of_Journey").alias("days"))
        .groupBy("Journey_Status")
        .agg(
            F.count(F.lit(1)).alias("passengers"), F.count("days").alias("rebooked"),
            M.rate(F.col("days").isNotNull()).alias("rebook_rate"), F.avg("days").alias("mean_days"),
        )
    )


def missed_return_trains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a passenger's sales where the first train arrived after the second, from there, had left.

    The time by which a train is late is cut at full hours, and each hour meets the
    passenger's departures of that hour at that station: a range join by equal keys.
    """
    hour = 3600
    starts = departure_second()
    scheduled = F.unix_date("Date_of_Journey").cast("long") * rules.SECONDS_PER_DAY + rules.rollover(
        rules.seconds_of_day("Arrival_Time"), rules.seconds_of_day("Departure_Time")
    )
    sales = passenger_sales(spark, tables_dir)
    late = sales.filter("Delay_Minutes > 0").select(
        "passenger_id", F.col("Arrival_Station").alias("station"), F.col("Transaction_ID").alias("late_sale"),
        scheduled.alias("due"), (scheduled + F.round(F.col("Delay_Minutes") * 60).cast("long")).alias("arrived"),
    )
    late = late.withColumn("hour", F.explode(F.expr(f"sequence(due div {hour}, (arrived - 1) div {hour})")))
    next_trains = sales.filter(F.col("Journey_Status") != rules.CANCELLED).select(
        "passenger_id", F.col("Departure_Station").alias("station"), F.col("Transaction_ID").alias("missed_sale"), starts.alias("left"),
    )
    next_trains = next_trains.withColumn("hour", F.expr(f"left div {hour}"))
    return (
        late.join(next_trains, on=["passenger_id", "station", "hour"])
        .filter("left >= due and left < arrived and late_sale != missed_sale")
        .select("passenger_id", "late_sale", "missed_sale", ((F.col("arrived") - F.col("left")) / 60.0).cast("double").alias("missed_by"))
    )


#: Sketches of 2^14 registers are off by 0.8 percent in the usual case.
SKETCH_BITS = 14
PERIODS = {"last_day": 1, "last_7_days": 7, "last_28_days": 28}


def daily_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summaries: per journey day, a sketch of the passengers who travelled (day, passengers)."""
    sketches = passenger_sales(spark, tables_dir).groupBy(F.col("Date_of_Journey").alias("day")).agg(
        F.hll_sketch_agg("passenger_id", SKETCH_BITS).alias("passengers")
    )
    return written(sketches, "daily-passengers")


def passengers_between(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """The number of different passengers in each of the ``periods`` (first_day, last_day, ...), from daily sketches."""
    days = periods.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    reached = F.hll_sketch_estimate(F.hll_union_agg("passengers"))
    return days.join(sketches, on="day").groupBy(*periods.columns).agg(reached.alias("passengers"))


def passengers_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different passengers per day, and in the week and four weeks that end with it, from stored daily sketches."""
    sketches = daily_passengers(spark, tables_dir)
    calendar = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("last_day"))
    named = F.inline(F.array(*[F.struct(F.lit(name).alias("period"), F.lit(days).alias("days")) for name, days in PERIODS.items()]))
    periods = calendar.select("last_day", named).select(F.date_sub("last_day", F.col("days") - 1).alias("first_day"), "last_day", "period")
    found = passengers_between(sketches, periods).groupBy(F.col("last_day").alias("day")).agg(
        *[F.max(F.when(F.col("period") == name, F.col("passengers"))).alias(name) for name in PERIODS]
    )
    days = calendar.select(F.col("last_day").alias("day"))
    return days.join(found, on="day", how="left").select("day", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in PERIODS])


def passenger_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passenger scored from 1 to 5 on how recently, how often and how profitably they travel.

    A score counts how many fifths of the passengers have a smaller value.  The values at
    the borders are found from how often each value occurs, so no task orders the passengers.
    """
    measures = {"recency": F.unix_date("last_journey").cast("decimal(38,4)"), "frequency": F.col("journeys").cast("decimal(38,4)"), "value": F.col("profit")}
    passengers = written(
        passenger_sales(spark, tables_dir).groupBy("passenger_id").agg(
            F.max("Date_of_Journey").alias("last_journey"), F.count(F.lit(1)).alias("journeys"), M.money_sum("Profit").alias("profit")
        ), "passenger-values",
    )
    entries = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("v")) for name, value in measures.items()]))
    counts = passengers.select(entries).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("measure")
    counts = counts.withColumn("smaller", F.sum("n").over(own.orderBy("v")) - F.col("n")).withColumn("all", F.sum("n").over(own))
    # The smallest value of each score above 1: at most four for each measure.
    score = F.expr("int(5 * smaller div all) + 1")
    borders = counts.groupBy("measure", score.alias("score")).agg(F.min("v").alias("least")).collect()

    def scored(name: str) -> Column:
        found = F.lit(1)
        for border in sorted((b for b in borders if b["measure"] == name), key=lambda b: b["score"]):
            found = F.when(measures[name] >= F.lit(border["least"]), F.lit(border["score"])).otherwise(found)
        return found.cast("int").alias(name)

    return passengers.select("passenger_id", "last_journey", "journeys", "profit", *[scored(name) for name in measures])
