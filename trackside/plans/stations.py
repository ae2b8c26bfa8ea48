"""Station reports: activity and revenue by station and region.

The station reference list is a fixed-size dimension (one row per station),
broadcast after a row-count check.  It is reduced to one row per station
name before joining, so a name listed twice can never double-count sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions import measures as M
from trackside.functions import rules
from trackside.plans.model import load_model
from trackside.plans.model_sql import with_model
from trackside.sources.feed import read_stations


def station_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station name (the smallest station_id when a name repeats)."""
    stations = read_stations(spark, tables_dir)
    first = stations.groupBy("station_name").agg(
        F.min(F.struct("station_id", "region", "platforms", "opened_year")).alias("s")
    )
    return first.select("station_name", "s.*")


def region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, gross, profit and delayed-sale rate per region of the departure station."""
    sales = load_model(spark, tables_dir).transactions
    ref = station_reference(spark, tables_dir).select(
        F.col("station_name").alias("Departure_Station"), "region"
    )
    return (
        sales.join(ref, on="Departure_Station", how="left")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.money_sum("Price").alias("gross"),
            M.money_sum("Profit").alias("profit"),
            M.rate(F.col("Journey_Status") == rules.DELAYED).alias("delayed_rate"),
        )
    )


_STATION_REF_SQL = """(SELECT station_name, arg_min(station_id, station_id) AS station_id,
        arg_min(region, station_id) AS region FROM stations GROUP BY station_name)"""

REGION_REVENUE_SQL = with_model(
    f"""SELECT s.region, count(*) AS sales, CAST(sum(x.Price) AS DECIMAL(38, 4)) AS gross,
       CAST(sum(x.Profit) AS DECIMAL(38, 4)) AS profit,
       CAST(count(*) FILTER (WHERE x.Journey_Status = 'Delayed') AS DOUBLE) * 100 / count(*) AS delayed_rate
FROM transactions x LEFT JOIN {_STATION_REF_SQL} s ON x.Departure_Station = s.station_name
GROUP BY s.region"""
)


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: departing and arriving trips, departing sales, delay rate of departing trips."""
    model = load_model(spark, tables_dir)
    trips = model.trips.join(
        model.routes.select("Route_ID", "Departure_Station", "Arrival_Station"),
        on="Route_ID",
    )
    pairs = F.array(
        F.struct(F.col("Departure_Station").alias("station"), F.lit(True).alias("departing")),
        F.struct(F.col("Arrival_Station").alias("station"), F.lit(False).alias("departing")),
    )
    delayed = F.col("Journey_Status") == rules.DELAYED
    per_station = (
        trips.select(F.explode(pairs).alias("p"), delayed.alias("delayed"))
        .groupBy(F.col("p.station").alias("station"))
        .agg(
            M.count_if(F.col("p.departing")).alias("departing_trips"),
            M.count_if(~F.col("p.departing")).alias("arriving_trips"),
            M.count_if(F.col("p.departing") & F.col("delayed")).alias("_departing_delayed"),
        )
    )
    sales = model.transactions.groupBy(F.col("Departure_Station").alias("station")).agg(
        F.count(F.lit(1)).alias("departing_sales")
    )
    ref = station_reference(spark, tables_dir).select(
        F.col("station_name").alias("station"), "station_id", "region"
    )
    return (
        per_station.join(sales, on="station", how="left")
        .join(ref, on="station", how="left")
        .select(
            "station",
            "station_id",
            "region",
            "departing_trips",
            "arriving_trips",
            F.coalesce(F.col("departing_sales"), F.lit(0)).cast("bigint").alias("departing_sales"),
            M.pct(F.col("_departing_delayed"), F.col("departing_trips")).alias("delay_rate"),
        )
    )


STATION_ACTIVITY_SQL = with_model(
    f"""SELECT a.station, s.station_id, s.region, a.departing_trips, a.arriving_trips,
       coalesce(d.departing_sales, 0) AS departing_sales,
       CAST(a.departing_delayed AS DOUBLE) * 100 / nullif(a.departing_trips, 0) AS delay_rate
FROM (SELECT station, count(*) FILTER (WHERE departing) AS departing_trips,
        count(*) FILTER (WHERE NOT departing) AS arriving_trips,
        count(*) FILTER (WHERE departing AND Journey_Status = 'Delayed') AS departing_delayed
      FROM (SELECT Departure_Station AS station, true AS departing, Journey_Status FROM trip_routes
            UNION ALL SELECT Arrival_Station, false, Journey_Status FROM trip_routes)
      GROUP BY station) a
LEFT JOIN (SELECT Departure_Station AS station, count(*) AS departing_sales FROM transactions
           GROUP BY 1) d ON a.station = d.station
LEFT JOIN {_STATION_REF_SQL} s ON a.station = s.station_name"""
)


def approx_distinct_trips_by_station(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per departure station: exact sales, approximate distinct trips and travel dates.

    HyperLogLog++ sketches merge on the map side, so the distinct counts
    never need every trip of a busy station in one task.  The relative
    standard deviation is 1 %, far inside a 5 % tolerance.  Within one
    departure station a Trip_ID stands for exactly one (arrival station,
    journey date, departure time), so the sketch hashes that single long
    instead of a three-field struct.
    """
    return (
        load_model(spark, tables_dir)
        .transactions.groupBy("Departure_Station")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.approx_count_distinct("Trip_ID", rsd).alias("trips"),
            F.approx_count_distinct("Date_of_Journey", rsd).alias("dates"),
        )
    )
