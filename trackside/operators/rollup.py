"""Route dimension and trip rollup from enriched sales.

A trip is one train run: (Route_ID, Date_of_Journey, Departure_Time).  The
rollup is one ``groupBy`` whose aggregates all combine partially on the map
side (min of a struct, avg, mode, max), so a very popular train never has
all its sales in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import rules
from trackside.operators.keys import number_in_order

TRIP_KEYS = ["Route_ID", "Date_of_Journey", "Departure_Time"]
TRIP_COLUMNS = [
    "Trip_ID",
    "Route_ID",
    "Date_of_Journey",
    "Departure_Time",
    "Arrival_Time",
    "Actual_Arrival_Time",
    "Journey_Duration_Minutes",
    "Delay_Minutes",
    "Peak_Category",
    "Reason_for_Delay",
    "Journey_Status",
]
ROUTE_COLUMNS = ["Route_ID", "Departure_Station", "Arrival_Station", "Route_Name"]


def station_pairs(sales: DataFrame) -> DataFrame:
    """Distinct ordered (departure, arrival) station pairs of the sales."""
    return sales.select("Departure_Station", "Arrival_Station").distinct()


def number_routes(pairs: DataFrame) -> DataFrame:
    """Route dimension from distinct station pairs: Route_ID 1..n by (departure, arrival).

    The numbering reads ``pairs`` several times; pass a written table so the
    sales are not scanned again for each read.
    """
    numbered = number_in_order(pairs, ["Departure_Station"], ["Arrival_Station"], "Route_ID")
    return numbered.withColumn(
        "Route_Name", F.concat(F.col("Departure_Station"), F.lit("_"), F.col("Arrival_Station"))
    ).select(*ROUTE_COLUMNS)


def _first_by_transaction(c: str) -> Column:
    """Value of ``c`` from the sale with the smallest Transaction_ID where it is non-null."""
    picked = F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("Transaction_ID"), F.col(c).alias("v"))))
    return picked.getField("v").alias(c)


def trip_aggregates(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Trip measures per ``keys`` (one train run), before numbering."""
    status_rank = (
        F.when(F.col("Journey_Status") == rules.DELAYED, 2)
        .when(F.col("Journey_Status") == rules.CANCELLED, 1)
        .otherwise(0)
    )
    trips = sales.groupBy(*keys).agg(
        _first_by_transaction("Arrival_Time"),
        _first_by_transaction("Actual_Arrival_Time"),
        F.avg("Journey_Duration_Minutes").alias("Journey_Duration_Minutes"),
        F.avg("Delay_Minutes").alias("Delay_Minutes"),
        _first_by_transaction("Peak_Category"),
        F.coalesce(F.mode("Reason_for_Delay", True), F.lit(rules.NO_DELAY)).alias("Reason_for_Delay"),
        F.max(status_rank).alias("_status"),
    )
    return trips.withColumn(
        "Journey_Status",
        F.when(F.col("_status") == 2, F.lit(rules.DELAYED))
        .when(F.col("_status") == 1, F.lit(rules.CANCELLED))
        .otherwise(F.lit(rules.ON_TIME)),
    ).drop("_status")


def build_routes(sales: DataFrame) -> DataFrame:
    """Distinct ordered station pairs numbered 1..n by (departure, arrival)."""
    return number_routes(station_pairs(sales))


def number_trips(trips: DataFrame) -> DataFrame:
    """Trip_ID 1..n in order of the trip keys, over unnumbered trip aggregates.

    The numbering reads ``trips`` several times; pass a written table so the
    sales are not aggregated again for each read.
    """
    numbered = number_in_order(trips, ["Route_ID", "Date_of_Journey"], ["Departure_Time"], "Trip_ID")
    return numbered.select(*TRIP_COLUMNS)


def roll_up_trips(sales_with_route: DataFrame) -> DataFrame:
    """One row per trip with Trip_ID 1..n in order of the trip keys."""
    return number_trips(trip_aggregates(sales_with_route, TRIP_KEYS))
