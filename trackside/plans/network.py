"""How central each station is to the flows of passengers over the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.written import written
from trackside.plans.model import load_model

#: How often the traveller takes a route instead of starting anywhere anew.
FOLLOWS = 0.85
#: Largest error of a station's importance, as a share of it.
TOLERANCE = 0.0005
#: Steps between two looks at how much still changes.
STEPS_AT_ONCE = 8


def long_run_shares(flows: DataFrame) -> DataFrame:
    """Share of steps that an endless traveller spends at each station: station, importance.

    ``flows`` has the routes' weights (start, end, n).  Each step moves the shares along
    the routes and adds the same fresh start to every station.  Stations without
    departures start anew as well, which is even too; so the shares are only brought to a
    total of 1 at the end.  A step shrinks what is wrong by ``FOLLOWS`` at least, hence the
    last change bounds the rest.
    """
    leaving = flows.groupBy("start").agg(F.sum("n").alias("leaving"))
    flows = written(flows.join(leaving, on="start").select("start", "end", (F.col("n") / F.col("leaving")).alias("part")), "station-flows")
    stations = written(flows.select(F.explode(F.array("start", "end")).alias("station")).distinct(), "stations")
    shares = stations.withColumn("importance", F.lit(1.0))
    while True:
        before = shares.withColumnRenamed("importance", "before")
        for _ in range(STEPS_AT_ONCE):
            moved = flows.join(shares.select(F.col("station").alias("start"), "importance"), on="start")
            moved = moved.groupBy(F.col("end").alias("station")).agg(F.sum(F.col("importance") * F.col("part")).alias("moved"))
            shares = stations.join(moved, on="station", how="left").select("station", (1 + FOLLOWS * F.coalesce("moved", F.lit(0.0))).alias("importance"))
        shares = written(shares, "station-shares")
        change = shares.join(before, on="station").agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0] or 0.0
        # No station has less than 1, its fresh start.
        if change * FOLLOWS**STEPS_AT_ONCE / (1 - FOLLOWS**STEPS_AT_ONCE) <= TOLERANCE:
            total = shares.agg(F.sum("importance").alias("total"))
            return shares.crossJoin(F.broadcast(total)).select("station", (F.col("importance") / F.col("total")).alias("importance"))


def station_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's importance to the network, from the sales of all routes."""
    sales = load_model(spark, tables_dir).transactions
    flows = sales.groupBy(F.col("Departure_Station").alias("start"), F.col("Arrival_Station").alias("end"))
    return long_run_shares(flows.agg(F.count(F.lit(1)).alias("n")))
