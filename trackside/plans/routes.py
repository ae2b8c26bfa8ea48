"""Route reports: punctuality, demand, revenue and risk per route.

Trip-grain measures aggregate the ``trips`` table; sale-grain measures
aggregate ``transactions``.  Route names come from the route dimension,
which is bounded by the number of station pairs and is broadcast after a
row-count check.  Top-k reports sort with the route name as the final tie
break so the ten rows are fully determined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.plans.model import Model, load_model
from trackside.plans.model_sql import with_model


def _route_names(model: Model) -> DataFrame:
    return model.routes.select("Route_ID", "Route_Name")


def trips_with_names(model: Model) -> DataFrame:
    return model.trips.join(_route_names(model), on="Route_ID", how="inner")


def sales_with_names(model: Model) -> DataFrame:
    return model.transactions.join(_route_names(model), on="Route_ID", how="inner")


def sales_per_trip(model: Model) -> DataFrame:
    """Per trip its sales and refunded sales, with its status and delay (``trip_status``, ``trip_delay``).

    Sales are counted before the join, where most of a trip's sales still lie
    together, so the join never moves single sales.
    """
    counts = model.transactions.groupBy("Trip_ID").agg(
        F.count(F.lit(1)).alias("sales"), M.count_if(F.col("Refunded_Amount") > 0).alias("refunded")
    )
    trip = model.trips.select(
        "Trip_ID", "Route_ID", F.col("Journey_Status").alias("trip_status"), F.col("Delay_Minutes").alias("trip_delay")
    )
    return counts.join(trip, on="Trip_ID", how="inner")


# -------------------------------------------------------------- trip grain


def route_trip_kpis_of(model: Model) -> DataFrame:
    status, dly = F.col("Journey_Status"), F.col("Delay_Minutes")
    return (
        trips_with_names(model)
        .groupBy("Route_Name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            M.count_if(status == rules.DELAYED).alias("delayed"),
            M.count_if(status == rules.CANCELLED).alias("cancelled"),
            M.count_if(status == rules.ON_TIME).alias("on_time"),
            M.rate(status == rules.DELAYED).alias("delay_rate"),
            M.rate(status == rules.CANCELLED).alias("cancel_rate"),
            M.rate(status == rules.ON_TIME).alias("on_time_rate"),
            F.coalesce(F.sum(dly), F.lit(0.0)).alias("delay_sum"),
            F.avg(dly).alias("mean_delay"),
        )
    )


def route_trip_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: trip counts by status, their rates, total and mean delay."""
    return route_trip_kpis_of(load_model(spark, tables_dir))


_ROUTE_TRIP_KPIS_SELECT = """SELECT Route_Name, count(*) AS trips,
       count(*) FILTER (WHERE Journey_Status = 'Delayed') AS delayed,
       count(*) FILTER (WHERE Journey_Status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE Journey_Status = 'On Time') AS on_time,
       CAST(count(*) FILTER (WHERE Journey_Status = 'Delayed') AS DOUBLE) * 100 / count(*) AS delay_rate,
       CAST(count(*) FILTER (WHERE Journey_Status = 'Cancelled') AS DOUBLE) * 100 / count(*) AS cancel_rate,
       CAST(count(*) FILTER (WHERE Journey_Status = 'On Time') AS DOUBLE) * 100 / count(*) AS on_time_rate,
       coalesce(sum(Delay_Minutes), 0.0) AS delay_sum, avg(Delay_Minutes) AS mean_delay
FROM trip_routes GROUP BY Route_Name"""

ROUTE_TRIP_KPIS_SQL = with_model(_ROUTE_TRIP_KPIS_SELECT)


def top_routes_by_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten routes with the highest delayed-trip share (routes with a delayed trip)."""
    kpis = route_trip_kpis_of(load_model(spark, tables_dir)).filter(F.col("delayed") > 0)
    best = M.top_k(kpis, 10, [F.col("delay_rate").desc(), F.col("Route_Name").asc()])
    return best.select("rank", "Route_Name", "trips", "delayed", "delay_rate", "delay_sum", "mean_delay")


TOP_ROUTES_BY_DELAY_RATE_SQL = with_model(
    f"""SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, Route_Name) AS INTEGER) AS rank,
       Route_Name, trips, delayed, delay_rate, delay_sum, mean_delay
FROM ({_ROUTE_TRIP_KPIS_SELECT}) WHERE delayed > 0
ORDER BY delay_rate DESC, Route_Name LIMIT 10"""
)


def top_routes_by_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten routes with the highest cancelled-trip share (routes with a cancelled trip)."""
    kpis = route_trip_kpis_of(load_model(spark, tables_dir)).filter(F.col("cancelled") > 0)
    best = M.top_k(kpis, 10, [F.col("cancel_rate").desc(), F.col("Route_Name").asc()])
    return best.select("rank", "Route_Name", "trips", "cancelled", "cancel_rate")


TOP_ROUTES_BY_CANCELLATION_RATE_SQL = with_model(
    f"""SELECT CAST(row_number() OVER (ORDER BY cancel_rate DESC, Route_Name) AS INTEGER) AS rank,
       Route_Name, trips, cancelled, cancel_rate
FROM ({_ROUTE_TRIP_KPIS_SELECT}) WHERE cancelled > 0
ORDER BY cancel_rate DESC, Route_Name LIMIT 10"""
)


def top_routes_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten routes with the longest mean scheduled trip duration."""
    per_route = (
        trips_with_names(load_model(spark, tables_dir))
        .groupBy("Route_Name")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("Journey_Duration_Minutes").alias("mean_duration"))
    )
    best = M.top_k(per_route, 10, [F.col("mean_duration").desc(), F.col("Route_Name").asc()])
    return best.select("rank", "Route_Name", "trips", "mean_duration")


TOP_ROUTES_BY_DURATION_SQL = with_model(
    """SELECT CAST(row_number() OVER (ORDER BY mean_duration DESC, Route_Name) AS INTEGER) AS rank,
       Route_Name, trips, mean_duration
FROM (SELECT Route_Name, count(*) AS trips, avg(Journey_Duration_Minutes) AS mean_duration
      FROM trip_routes GROUP BY Route_Name)
ORDER BY mean_duration DESC, Route_Name LIMIT 10"""
)


def route_top_delay_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, its most frequent trip delay reason other than 'No Delay'."""
    counts = (
        trips_with_names(load_model(spark, tables_dir))
        .filter(F.col("Reason_for_Delay") != rules.NO_DELAY)
        .groupBy("Route_Name", "Reason_for_Delay")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # The window runs over per-(route, reason) counts, a few rows per route.
    w = Window.partitionBy("Route_Name").orderBy(F.col("trips").desc(), F.col("Reason_for_Delay").asc())
    return (
        counts.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select("Route_Name", "Reason_for_Delay", "trips")
    )


ROUTE_TOP_DELAY_REASON_SQL = with_model(
    """SELECT Route_Name, Reason_for_Delay, trips FROM (
  SELECT Route_Name, Reason_for_Delay, count(*) AS trips FROM trip_routes
  WHERE Reason_for_Delay <> 'No Delay' GROUP BY Route_Name, Reason_for_Delay)
QUALIFY row_number() OVER (PARTITION BY Route_Name ORDER BY trips DESC, Reason_for_Delay) = 1"""
)


def route_reason_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per (route, trip delay reason)."""
    return (
        load_model(spark, tables_dir)
        .trips.groupBy("Route_ID", "Reason_for_Delay")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


ROUTE_REASON_TRIP_COUNTS_SQL = with_model(
    "SELECT Route_ID, Reason_for_Delay, count(*) AS trips FROM trips GROUP BY Route_ID, Reason_for_Delay"
)


def route_severe_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes with a trip 60 or more minutes late: severe count and rate."""
    severe = F.col("Delay_Minutes") >= 60
    return (
        trips_with_names(load_model(spark, tables_dir))
        .groupBy("Route_Name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            M.count_if(severe).alias("severe"),
            M.rate(severe).alias("severe_rate"),
        )
        .filter(F.col("severe") > 0)
    )


ROUTE_SEVERE_DELAYS_SQL = with_model(
    """SELECT Route_Name, count(*) AS trips, count(*) FILTER (WHERE Delay_Minutes >= 60) AS severe,
       CAST(count(*) FILTER (WHERE Delay_Minutes >= 60) AS DOUBLE) * 100 / count(*) AS severe_rate
FROM trip_routes GROUP BY Route_Name HAVING count(*) FILTER (WHERE Delay_Minutes >= 60) > 0"""
)


def route_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and journey date: trips, delay/cancel rates, mean delay, sales, gross, refunds."""
    model = load_model(spark, tables_dir)
    status = F.col("Journey_Status")
    keys = ["Route_ID", "Date_of_Journey"]
    trips = model.trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        M.rate(status == rules.DELAYED).alias("delayed_rate"),
        M.rate(status == rules.CANCELLED).alias("cancel_rate"),
        F.avg("Delay_Minutes").alias("mean_delay"),
    )
    sales = model.transactions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"),
        M.money_sum("Price").alias("gross"),
        M.money_sum("Refunded_Amount").alias("refunds"),
    )
    return trips.join(sales, on=keys, how="left").select(
        *keys,
        "trips",
        "delayed_rate",
        "cancel_rate",
        "mean_delay",
        F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce(F.col("gross"), F.lit(0)).cast("decimal(38,4)").alias("gross"),
        F.coalesce(F.col("refunds"), F.lit(0)).cast("decimal(38,4)").alias("refunds"),
    )


ROUTE_DAILY_KPIS_SQL = with_model(
    """SELECT t.Route_ID, t.Date_of_Journey, t.trips, t.delayed_rate, t.cancel_rate, t.mean_delay,
       coalesce(s.sales, 0) AS sales, CAST(coalesce(s.gross, 0) AS DECIMAL(38, 4)) AS gross,
       CAST(coalesce(s.refunds, 0) AS DECIMAL(38, 4)) AS refunds
FROM (SELECT Route_ID, Date_of_Journey, count(*) AS trips,
        CAST(count(*) FILTER (WHERE Journey_Status = 'Delayed') AS DOUBLE) * 100 / count(*) AS delayed_rate,
        CAST(count(*) FILTER (WHERE Journey_Status = 'Cancelled') AS DOUBLE) * 100 / count(*) AS cancel_rate,
        avg(Delay_Minutes) AS mean_delay
      FROM trips GROUP BY Route_ID, Date_of_Journey) t
LEFT JOIN (SELECT Route_ID, Date_of_Journey, count(*) AS sales, sum(Price) AS gross,
             sum(Refunded_Amount) AS refunds
           FROM transactions GROUP BY Route_ID, Date_of_Journey) s
  ON t.Route_ID = s.Route_ID AND t.Date_of_Journey = s.Date_of_Journey"""
)


def route_month_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delayed-trip rate per route and its change against the route's previous month."""
    monthly = (
        load_model(spark, tables_dir)
        .trips.groupBy("Route_ID", F.date_format("Date_of_Journey", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            M.rate(F.col("Journey_Status") == rules.DELAYED).alias("delay_rate"),
        )
    )
    # One row per (route, month) reaches the window, so a route's partition is tiny.
    w = Window.partitionBy("Route_ID").orderBy("month")
    return monthly.withColumn("change", F.col("delay_rate") - F.lag("delay_rate").over(w))


ROUTE_MONTH_DELAY_TREND_SQL = with_model(
    """SELECT Route_ID, month, trips, delay_rate,
       delay_rate - lag(delay_rate) OVER (PARTITION BY Route_ID ORDER BY month) AS change
FROM (SELECT Route_ID, strftime(Date_of_Journey, '%Y-%m') AS month, count(*) AS trips,
        CAST(count(*) FILTER (WHERE Journey_Status = 'Delayed') AS DOUBLE) * 100 / count(*) AS delay_rate
      FROM trips GROUP BY 1, 2)"""
)


def approx_route_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trip delay per route.

    ``percentile_approx`` keeps a mergeable quantile sketch per route, so
    the aggregation combines partially on the map side; with the default
    accuracy the rank error is at most n / 10000.
    """
    return (
        load_model(spark, tables_dir)
        .trips.filter(F.col("Delay_Minutes").isNotNull())
        .groupBy("Route_ID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("Delay_Minutes", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "Route_ID",
            "trips",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


# -------------------------------------------------------------- sale grain


def route_demand_of(model: Model) -> DataFrame:
    return (
        sales_with_names(model)
        .groupBy("Route_Name")
        .agg(F.count(F.lit(1)).alias("sales"), F.countDistinct("Trip_ID").alias("trips"))
        .withColumn("sales_per_trip", F.col("sales").cast("double") / F.col("trips"))
    )


def route_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: sales, distinct trips sold and sales per trip."""
    return route_demand_of(load_model(spark, tables_dir))


_ROUTE_DEMAND_SELECT = """SELECT Route_Name, count(*) AS sales, count(DISTINCT Trip_ID) AS trips,
       CAST(count(*) AS DOUBLE) / count(DISTINCT Trip_ID) AS sales_per_trip
FROM sale_routes GROUP BY Route_Name"""

ROUTE_DEMAND_SQL = with_model(_ROUTE_DEMAND_SELECT)


def payment_method_mix_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and payment method: sales, gross price and share of the route's sales.

    One partial aggregation per (route, payment method); the share window
    then runs over the aggregated rows, a handful per route.
    """
    mix = (
        sales_with_names(load_model(spark, tables_dir))
        .groupBy("Route_Name", "Payment_Method")
        .agg(F.count(F.lit(1)).alias("sales"), M.money_sum("Price").alias("gross"))
    )
    return mix.select("Route_Name", "Payment_Method", "sales", "gross", M.share("sales", ["Route_Name"]))


PAYMENT_METHOD_MIX_BY_ROUTE_SQL = with_model(
    """SELECT Route_Name, Payment_Method, count(*) AS sales, CAST(sum(Price) AS DECIMAL(38, 4)) AS gross,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY Route_Name) AS share
FROM sale_routes GROUP BY Route_Name, Payment_Method"""
)


def top_routes_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten routes with the most sales."""
    demand = route_demand_of(load_model(spark, tables_dir))
    best = M.top_k(demand, 10, [F.col("sales").desc(), F.col("Route_Name").asc()])
    return best.select("rank", "Route_Name", "sales", "trips", "sales_per_trip")


TOP_ROUTES_BY_SALES_SQL = with_model(
    f"""SELECT CAST(row_number() OVER (ORDER BY sales DESC, Route_Name) AS INTEGER) AS rank,
       Route_Name, sales, trips, sales_per_trip
FROM ({_ROUTE_DEMAND_SELECT}) ORDER BY sales DESC, Route_Name LIMIT 10"""
)


def route_revenue_of(model: Model) -> DataFrame:
    refunded = F.col("Refunded_Amount") > 0
    return (
        sales_with_names(model)
        .groupBy("Route_Name")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.money_sum("Price").alias("gross"),
            M.money_sum("Refunded_Amount").alias("refunds"),
            M.money_sum("Profit").alias("profit"),
            M.rate(refunded).alias("refunded_rate"),
            F.avg("Delay_Minutes").alias("mean_delay"),
            M.count_if(F.col("Refund_Request") == "Yes").alias("refund_requests"),
        )
        .withColumn("mean_price", F.col("gross").cast("double") / F.col("sales"))
    )


def route_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: gross, refunds, profit, mean price, refunded share, mean sale delay."""
    return route_revenue_of(load_model(spark, tables_dir)).select(
        "Route_Name", "sales", "gross", "refunds", "profit", "mean_price", "refunded_rate", "mean_delay"
    )


_ROUTE_REVENUE_SELECT = """SELECT Route_Name, count(*) AS sales,
       CAST(sum(Price) AS DECIMAL(38, 4)) AS gross, CAST(sum(Refunded_Amount) AS DECIMAL(38, 4)) AS refunds,
       CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit, CAST(sum(Price) AS DOUBLE) / count(*) AS mean_price,
       CAST(count(*) FILTER (WHERE Refunded_Amount > 0) AS DOUBLE) * 100 / count(*) AS refunded_rate,
       avg(Delay_Minutes) AS mean_delay,
       count(*) FILTER (WHERE Refund_Request = 'Yes') AS refund_requests
FROM sale_routes GROUP BY Route_Name"""

ROUTE_REVENUE_SQL = with_model(
    f"""SELECT Route_Name, sales, gross, refunds, profit, mean_price, refunded_rate, mean_delay
FROM ({_ROUTE_REVENUE_SELECT})"""
)


def top_routes_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten routes with the highest gross price."""
    rev = route_revenue_of(load_model(spark, tables_dir))
    best = M.top_k(rev, 10, [F.col("gross").desc(), F.col("Route_Name").asc()])
    return best.select("rank", "Route_Name", "gross", "profit")


TOP_ROUTES_BY_REVENUE_SQL = with_model(
    f"""SELECT CAST(row_number() OVER (ORDER BY gross DESC, Route_Name) AS INTEGER) AS rank,
       Route_Name, gross, profit
FROM ({_ROUTE_REVENUE_SELECT}) ORDER BY gross DESC, Route_Name LIMIT 10"""
)


def top_routes_by_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten routes with the highest refunded amount."""
    rev = route_revenue_of(load_model(spark, tables_dir))
    best = M.top_k(rev, 10, [F.col("refunds").desc(), F.col("Route_Name").asc()])
    return best.select("rank", "Route_Name", "refunds", "sales", "refund_requests")


TOP_ROUTES_BY_REFUNDS_SQL = with_model(
    f"""SELECT CAST(row_number() OVER (ORDER BY refunds DESC, Route_Name) AS INTEGER) AS rank,
       Route_Name, refunds, sales, refund_requests
FROM ({_ROUTE_REVENUE_SELECT}) ORDER BY refunds DESC, Route_Name LIMIT 10"""
)


def high_risk_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes with sales on late trips and refunded sales: sale-weighted delay and refund rates."""
    model = load_model(spark, tables_dir)
    late = F.sum(F.when(F.col("trip_delay") > 0, F.col("sales")).otherwise(0))
    return (
        sales_per_trip(model)
        .join(_route_names(model), on="Route_ID", how="inner")
        .groupBy("Route_Name")
        .agg(
            F.sum("sales").alias("sales"),
            late.alias("delayed_sales"),
            F.sum("refunded").alias("refunded_sales"),
            M.pct(late, F.sum("sales")).alias("delay_rate"),
            M.pct(F.sum("refunded"), F.sum("sales")).alias("refund_rate"),
        )
        .filter((F.col("delayed_sales") > 0) & (F.col("refunded_sales") > 0))
    )


HIGH_RISK_ROUTES_SQL = with_model(
    """SELECT r.Route_Name, count(*) AS sales,
       count(*) FILTER (WHERE t.Delay_Minutes > 0) AS delayed_sales,
       count(*) FILTER (WHERE x.Refunded_Amount > 0) AS refunded_sales,
       CAST(count(*) FILTER (WHERE t.Delay_Minutes > 0) AS DOUBLE) * 100 / count(*) AS delay_rate,
       CAST(count(*) FILTER (WHERE x.Refunded_Amount > 0) AS DOUBLE) * 100 / count(*) AS refund_rate
FROM transactions x JOIN trips t ON x.Trip_ID = t.Trip_ID JOIN routes r ON x.Route_ID = r.Route_ID
GROUP BY r.Route_Name
HAVING count(*) FILTER (WHERE t.Delay_Minutes > 0) > 0 AND count(*) FILTER (WHERE x.Refunded_Amount > 0) > 0"""
)


def top_route_peak_type_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five (route, peak category, ticket type) combinations with the highest profit."""
    keys = ["Route_ID", "Peak_Category", "Ticket_Type"]
    per_key = (
        load_model(spark, tables_dir).transactions.groupBy(*keys).agg(M.money_sum("Profit").alias("profit"))
    )
    best = M.top_k(per_key, 5, [F.col("profit").desc(), *[F.col(k).asc() for k in keys]])
    return best.select("rank", *keys, "profit")


TOP_ROUTE_PEAK_TYPE_PROFIT_SQL = with_model(
    """SELECT CAST(row_number() OVER (ORDER BY profit DESC, Route_ID, Peak_Category, Ticket_Type) AS INTEGER)
       AS rank, Route_ID, Peak_Category, Ticket_Type, profit
FROM (SELECT Route_ID, Peak_Category, Ticket_Type, CAST(sum(Profit) AS DECIMAL(38, 4)) AS profit
      FROM transactions GROUP BY 1, 2, 3)
ORDER BY profit DESC, Route_ID, Peak_Category, Ticket_Type LIMIT 5"""
)
