"""The star-schema model build: feed -> current sales -> routes, trips, transactions.

Stages, each written as a Parquet table and read back so later stages and
all report queries start from columnar files instead of re-running the
lineage:

``current_sales``  current record of every sale, with ``reason`` when invalid
``quarantine``     invalid current sales with their reason (side output)
``station_pairs``  distinct (departure, arrival) pairs, before numbering
``routes``         route dimension, Route_ID 1..n by station names
``trip_rollup``    one row per train run, before numbering
``trips``          trip rollup, Trip_ID 1..n by (route, date, departure)
``transactions``   cleaned, enriched sale fact with Route_ID and Trip_ID,
                   partitioned by Date_of_Journey

The model of a feed is published at one fixed place.  Report queries reach it
through ``load_model``: it reads the published tables, in later sessions too,
and builds them anew only when the feed's files have changed.  Builds take turns
between two folders, and a build is recorded as published when it is complete.  So an
unfinished build is never read, and sessions that read the published tables can go on
while the next build is written.
"""

from __future__ import annotations

import hashlib
import json
import threading
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trackside.operators import written
from trackside.operators.current import KEY, checked_records
from trackside.operators.enrich import TRANSACTION_COLUMNS, prepare_sales
from trackside.operators.rollup import TRIP_KEYS, number_routes, number_trips, station_pairs, trip_aggregates
from trackside.operators.stored import open_files
from trackside.session import store_dir
from trackside.sources.feed import SALES_TABLE, read_sales, table_path

QUARANTINE_COLUMNS = ["Transaction_ID", "reason", "Loaded_At", "row_count"]


@dataclass(frozen=True)
class Model:
    """The published tables of one model build."""

    current: DataFrame
    quarantine: DataFrame
    routes: DataFrame
    trips: DataFrame
    transactions: DataFrame
    location: str | None

    @property
    def spark(self) -> SparkSession:
        return self.transactions.sparkSession


def _materialise(df: DataFrame, path: str | None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite) and read it back; persist when no path is given."""
    if path is None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    if partition_by:
        # Rebalance on the partition column so each folder gets a few files of
        # the advisory size, instead of one small file per (task, value); a
        # value holding a large share of rows is split across several tasks.
        # A task then meets few values and need not sort its rows.
        with open_files(df.sparkSession):
            df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").option("maxRecordsPerFile", written.ROWS_PER_FILE).parquet(path)
    # Read with the known schema: a table without rows may have no file to tell it.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _sub(out_dir: str | None, name: str) -> str | None:
    return None if out_dir is None else f"{out_dir.rstrip('/')}/{name}"


def build_model(feed: DataFrame, out_dir: str | None) -> Model:
    """Build and publish the model from a raw sale feed.

    With ``out_dir`` the tables are written there (overwriting a previous
    run); without it they are persisted in the session instead.
    """
    current = _materialise(checked_records(feed), _sub(out_dir, "current_sales"))

    quarantine = _materialise(
        current.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
        _sub(out_dir, "quarantine"),
    )

    sales = prepare_sales(current.filter(F.col("reason").isNull()))
    # Numbering reads its input several times, so the distinct station pairs
    # and the unnumbered trip rollup are written first: the sales are scanned
    # and shuffled once for each, not once per read.
    pairs = _materialise(station_pairs(sales), _sub(out_dir, "station_pairs"))
    routes = _materialise(number_routes(pairs), _sub(out_dir, "routes"))

    route_keys = routes.select("Route_ID", "Departure_Station", "Arrival_Station")
    sales_r = sales.join(route_keys, on=["Departure_Station", "Arrival_Station"], how="inner")

    with written.small_portions(feed.sparkSession):
        rollup = _materialise(trip_aggregates(sales_r, TRIP_KEYS), _sub(out_dir, "trip_rollup"))
    trips = _materialise(number_trips(rollup), _sub(out_dir, "trips"))

    # Sort-merge join on the trip key; adaptive execution turns it into a
    # broadcast when the trip table is measured small, and splits a skewed
    # trip partition on the sales side.
    with_trip = sales_r.join(trips.select(*TRIP_KEYS, "Trip_ID"), on=TRIP_KEYS, how="inner")
    transactions = _materialise(
        with_trip.select(*TRANSACTION_COLUMNS, "Route_ID", "Trip_ID"),
        _sub(out_dir, "transactions"),
        partition_by="Date_of_Journey",
    )
    if out_dir is not None:
        transactions = transactions.select(*TRANSACTION_COLUMNS, "Route_ID", "Trip_ID")
    return Model(current, quarantine, routes, trips, transactions, out_dir)


TABLES = {
    "current": "current_sales", "quarantine": "quarantine", "routes": "routes", "trips": "trips", "transactions": "transactions",
}
PUBLISHED_SCHEMA = "build long, feed string, name string, columns string"
#: A feed of more files is listed by a Spark job.
LISTED_DIRECTLY = 500


def _few_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]] | None:
    """Path, time of change and length of every file, or None if there are many."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        if len(found) == LISTED_DIRECTLY:
            return None
        file = files.next()
        found.append((file.getPath().toString(), file.getModificationTime(), file.getLen()))
    return sorted(found)


def feed_state(spark: SparkSession, path: str) -> str:
    """Changes when a file of the feed is added, removed or rewritten; reads no file."""
    few = _few_files(spark, path)
    if few is not None:
        return hashlib.sha256(json.dumps(few).encode()).hexdigest()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return "-".join(str(x) for x in files.agg(F.count(F.lit(1)), F.sum(each)).first())


def _build_dir(out_dir: str, build: int) -> str:
    return f"{out_dir}/{'even' if build % 2 == 0 else 'odd'}"


def _publish(model: Model, out_dir: str, build: int, state: str) -> None:
    rows = [(build, state, name, getattr(model, name).schema.json()) for name in TABLES]
    model.spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").json(f"{out_dir}/published")


def _last_published(spark: SparkSession, out_dir: str) -> list[Row]:
    """One row for each table of the last complete build; none before the first."""
    try:
        records = spark.read.schema(PUBLISHED_SCHEMA).json(f"{out_dir}/published")
    except AnalysisException:
        return []
    rows = records.filter("build is not null").orderBy(F.desc("build")).limit(len(TABLES)).collect()
    return [row for row in rows if row["build"] == rows[0]["build"]]


def _read_build(spark: SparkSession, out_dir: str, rows: list[Row]) -> Model:
    folder, found = _build_dir(out_dir, rows[0]["build"]), {}
    for row in rows:
        schema = T.StructType.fromJson(json.loads(row["columns"]))
        found[row["name"]] = spark.read.schema(schema).parquet(f"{folder}/{TABLES[row['name']]}").select(*schema.names)
    return Model(**found, location=folder)


_LOCK = threading.Lock()
_MODELS: dict[tuple[str, str], tuple[str, Model]] = {}


def load_model(spark: SparkSession, tables_dir: str) -> Model:
    """The model of the feed in ``tables_dir`` as it is now."""
    key = (spark.sparkContext.applicationId, tables_dir)
    state = feed_state(spark, table_path(tables_dir, SALES_TABLE))
    with _LOCK:
        known, model = _MODELS.get(key, (None, None))
        if known == state:
            return model
        out_dir = store_dir(spark, "trackside-model", tables_dir)
        published = _last_published(spark, out_dir) if out_dir else []
        if published and published[0]["feed"] == state:
            model = _read_build(spark, out_dir, published)
        elif out_dir:
            build = published[0]["build"] + 1 if published else 0
            model = build_model(read_sales(spark, tables_dir), _build_dir(out_dir, build))
            _publish(model, out_dir, build, state)
        else:
            model = build_model(read_sales(spark, tables_dir), None)
        _MODELS[key] = (state, model)
        return model


def forget_models() -> None:
    """Drop cached model handles (the written tables stay)."""
    with _LOCK:
        _MODELS.clear()


# ---------------------------------------------------------------- queries


def build_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale fact: one row per current valid sale, with Route_ID and Trip_ID."""
    return load_model(spark, tables_dir).transactions


PUBLISHED_SALE = [
    "Transaction_ID", "Date_of_Purchase", "Time_of_Purchase", "Purchase_Type", "Payment_Method", "Railcard", "Ticket_Class",
    "Ticket_Type", "Price", "Departure_Station", "Arrival_Station", "Date_of_Journey", "Departure_Time", "Arrival_Time",
    "Actual_Arrival_Time", "Journey_Status", "Reason_for_Delay", "Delay_Minutes", "Journey_Duration_Minutes", "Peak_Category",
    "Refund_Request", "Refunded_Amount", "Profit",
]


def publish_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sale table of the published model, which is built first if the feed has changed."""
    return load_model(spark, tables_dir).transactions.select(*PUBLISHED_SALE)


def build_routes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route dimension."""
    return load_model(spark, tables_dir).routes


def build_trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip rollup."""
    return load_model(spark, tables_dir).trips


def quarantine_invalid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales that fail validation, with the first failed check."""
    return load_model(spark, tables_dir).quarantine


def register_sql_views(model: Model) -> None:
    """Register ``Routes``, ``Trips`` and ``Transactions`` under the SQL-side names."""
    model.routes.createOrReplaceTempView("Routes")
    model.trips.withColumnRenamed("Journey_Status", "Trip_Status").withColumnRenamed(
        "Date_of_Journey", "Trip_Date"
    ).withColumnRenamed("Journey_Duration_Minutes", "Trip_Duration").createOrReplaceTempView("Trips")
    model.transactions.withColumnRenamed("Date_of_Purchase", "Purchase_Date").withColumnRenamed(
        "Time_of_Purchase", "Purchase_Time"
    ).withColumn("Final_Price", F.col("Price")).createOrReplaceTempView("Transactions")


def publish_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both SQL-side views, stacked: (view, id, the_date, amount)."""
    model = load_model(spark, tables_dir)
    register_sql_views(model)
    trips = spark.table("Trips").select(
        F.lit("Trips").alias("view"),
        F.col("Trip_ID").cast("string").alias("id"),
        F.col("Trip_Date").alias("the_date"),
        F.col("Trip_Duration").cast("double").alias("amount"),
    )
    sales = spark.table("Transactions").select(
        F.lit("Transactions").alias("view"),
        F.col(KEY).alias("id"),
        F.col("Purchase_Date").alias("the_date"),
        F.col("Final_Price").cast("double").alias("amount"),
    )
    return trips.unionByName(sales)
