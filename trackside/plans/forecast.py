"""Forecast of daily ticket demand per route.

A route's expected sales on a day are its level, moved along its trend, times the weight
of the weekday.  All three follow from sums over the days with sales: days without any
add nothing to a sum, and how many there are is known from the calendar.

Small routes say little about trend and weekdays, so both are drawn towards what is
certain: the trend towards none, as far as chance alone could explain it, and the
weekdays towards those of all routes, which count like ``WEEKDAY_PRIOR`` sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.plans.model import load_model

HELD_OUT_DAYS = 28
WEEKDAY_PRIOR = 100
ROUTE = ["Departure_Station", "Arrival_Station"]


def forecast_demand(history: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """Expected sales per route for the ``days`` days after ``last``.

    ``history`` has the routes' sales per day (ROUTE, Date_of_Journey, n) from ``first`` to ``last``.
    """
    length = (last - first).days + 1
    weekdays = [length // 7 + (1 if (w - first.weekday()) % 7 < length % 7 else 0) for w in range(7)]
    middle, spread = (length - 1) / 2, length * (length**2 - 1) / 12
    day = F.date_diff("Date_of_Journey", F.lit(first))
    sums = [F.sum(F.when(F.weekday("Date_of_Journey") == w, F.col("n")).otherwise(0)).alias(f"w{w}") for w in range(7)]
    routes = history.groupBy(*ROUTE).agg(F.sum("n").alias("n"), F.sum((day - middle) * F.col("n")).alias("moment"), *sums)
    network = routes.agg(*[F.sum(f"w{w}").alias(f"all{w}") for w in range(7)], F.sum("n").alias("all"))

    level = F.col("n") / length
    slope = F.col("moment") / max(spread, 1.0)
    # The slope's variance if the route's daily sales were pure chance around their level.
    certain = slope * slope / (slope * slope + level / max(spread, 1.0))
    share = lambda w: (F.col(f"w{w}") + WEEKDAY_PRIOR * F.col(f"all{w}") / F.col("all")) / (F.col("n") + WEEKDAY_PRIOR)
    weights = F.array(*[share(w) * (length / weekdays[w] if weekdays[w] else 0.0) for w in range(7)])
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(1)), F.lit(last + dt.timedelta(days)))).alias("Date_of_Journey")
    expected = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * (day - middle)) * F.get("weights", F.weekday("Date_of_Journey"))
    return (
        routes.crossJoin(F.broadcast(network))  # one row
        .select(*ROUTE, level.alias("level"), (slope * certain).alias("slope"), weights.alias("weights"), ahead)
        .select(*ROUTE, "Date_of_Journey", expected.alias("forecast"))
    )


def route_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last four weeks' sales per route and day, beside what earlier journeys let expect."""
    sales = load_model(spark, tables_dir).transactions
    daily = sales.groupBy(*ROUTE, "Date_of_Journey").agg(F.count(F.lit(1)).alias("n"))
    latest, first = sales.agg(F.max("Date_of_Journey"), F.min("Date_of_Journey")).first()
    latest, first = latest or dt.date(1970, 1, 1), first or dt.date(1970, 1, 1)
    last = latest - dt.timedelta(HELD_OUT_DAYS)
    expected = forecast_demand(daily.filter(F.col("Date_of_Journey") <= F.lit(last)), min(first, last), last, HELD_OUT_DAYS)
    actual = daily.filter(F.col("Date_of_Journey") > F.lit(last))
    return expected.join(actual, on=[*ROUTE, "Date_of_Journey"], how="left").select(
        *ROUTE, "Date_of_Journey", "forecast", F.coalesce("n", F.lit(0)).cast("long").alias("actual")
    )
