"""Streaming ingest of the sale feed, with hourly sales and route punctuality kept current.

One Structured Streaming query reads the feed files and upserts each micro-batch into
a stored sale table, by the same rules as the incremental load: late and re-sent rows
never replace newer ones, and equal copies change nothing.  The table is partitioned by
month of journey, and so are two small summaries of it: sales per purchase hour, and
trips per route.  All sales of a trip share a partition, so a micro-batch only replaces
the partitions of the sales that it names, in all three.

The summaries are written first and the sales last.  A micro-batch that was stopped
half way is run again from the checkpoint; it then finds the partitions it has to
replace as before.  Invalid sales stay in the table, where a later delivery can mend
them, and are kept out of the sales and summaries.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackside.functions import rules
from trackside.operators.current import KEY, LOADED, invalid_reason
from trackside.operators.enrich import prepare_sales
from trackside.operators.rollup import trip_aggregates
from trackside.operators.stored import PART, month_part, overwrite_parts, read_stored
from trackside.operators.written import ROWS_PER_FILE, small_portions
from trackside.plans.incremental import STORE_SCHEMA, merged_parts, stored_sales
from trackside.plans.model_sql import MODEL_SQL
from trackside.session import store_dir
from trackside.sources.feed import SALES_SCHEMA, SALES_TABLE, conform

SALE_COLUMNS = [
    "Transaction_ID",
    "Date_of_Journey",
    "Departure_Station",
    "Arrival_Station",
    "Departure_Time",
    "Journey_Status",
    "Reason_for_Delay",
    "Refund_Request",
    "Price",
    "Delay_Minutes",
    "Refunded_Amount",
    "Profit",
    "Loaded_At",
]
ROUTE = ["Departure_Station", "Arrival_Station"]
TRIP = [*ROUTE, "Date_of_Journey", "Departure_Time"]
HOURS_SCHEMA = T.StructType(
    [T.StructField("hour_start", T.TimestampType()), T.StructField("sales", T.LongType()), T.StructField("gross", T.DecimalType(38, 4))]
)
ROUTES_SCHEMA = T.StructType(
    [
        *[T.StructField(station, T.StringType()) for station in ROUTE],
        *[T.StructField(count, T.LongType()) for count in ("trips", "delayed_trips", "delay_count")],
        T.StructField("delay_sum", T.DoubleType()),
    ]
)


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream: ``source`` is a landing folder or a glob of Parquet files."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(source), SALES_SCHEMA)


def purchase_hour_start(sales: DataFrame) -> F.Column:
    """Start of the purchase hour, read as UTC; null when the purchase time's hour is not 00-23."""
    hour = rules.leading_hour("Time_of_Purchase")
    d = F.col("Date_of_Purchase")
    start = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), hour, F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(hour.between(0, 23), start)


def _checked(stored: DataFrame) -> DataFrame:
    return stored.withColumn("reason", invalid_reason(F.col("status") == "conflict"))


def _valid_sales(stored: DataFrame) -> DataFrame:
    return prepare_sales(_checked(stored).filter(F.col("reason").isNull()))


def _hours(sales: DataFrame) -> DataFrame:
    """Sales and gross per purchase hour and partition."""
    hours = sales.groupBy(purchase_hour_start(sales).alias("hour_start"), PART)
    gross = F.sum("Price").cast("decimal(38,4)").alias("gross")
    return hours.agg(F.count(F.lit(1)).alias("sales"), gross).filter(F.col("hour_start").isNotNull())


def _route_trips(sales: DataFrame) -> DataFrame:
    """Trip counts and delays per route and partition."""
    delay = F.col("Delay_Minutes")
    return trip_aggregates(sales, [*TRIP, PART]).groupBy(*ROUTE, PART).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("Journey_Status") == rules.DELAYED).alias("delayed_trips"),
        F.count(delay).alias("delay_count"),
        F.sum(delay).alias("delay_sum"),
    )


def apply_deliveries(batch: DataFrame, root: str) -> list[str]:
    """Upserts a micro-batch into the tables at ``root``; returns the partitions written."""
    spark = batch.sparkSession
    rows, parts = merged_parts(stored_sales(spark, root), batch, "Date_of_Journey")
    if parts:
        # Written once, as three tables are made from it; the next micro-batch takes its place.
        rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{root}/merged")
        merged = spark.read.schema(rows.schema).parquet(f"{root}/merged")
        sales = _valid_sales(merged)
        sales = sales.withColumn(PART, month_part(F.col("Date_of_Journey").cast("string")))
        overwrite_parts(_hours(sales), f"{root}/hours", parts)
        with small_portions(spark):
            overwrite_parts(_route_trips(sales), f"{root}/routes", parts)
        overwrite_parts(merged, f"{root}/sales", parts)
    return parts


def run_sale_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Process every feed file now available under ``source``; resumable from ``root``."""
    query = (
        read_sales_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda batch, _: apply_deliveries(batch, root) and None)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    stored = read_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, f"{root}/sales", STORE_SCHEMA)


def sale_table(spark: SparkSession, root: str) -> DataFrame:
    return _valid_sales(_stored(spark, root)).select(*SALE_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose current record is invalid, with the reason."""
    return _checked(_stored(spark, root)).filter(F.col("reason").isNotNull()).select(KEY, "reason", LOADED)


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    hours = _table(spark, f"{root}/hours", HOURS_SCHEMA).groupBy("hour_start")
    return hours.agg(F.sum("sales").alias("sales"), F.sum("gross").cast("decimal(38,4)").alias("gross"))


def route_delay_table(spark: SparkSession, root: str) -> DataFrame:
    counts = ("trips", "delayed_trips", "delay_count", "delay_sum")
    routes = _table(spark, f"{root}/routes", ROUTES_SCHEMA).groupBy(*ROUTE).agg(*[F.sum(count).alias(count) for count in counts])
    return routes.select(
        *ROUTE,
        "trips",
        "delayed_trips",
        (F.col("delayed_trips") * F.lit(100.0) / F.col("trips")).alias("delay_rate"),
        (F.col("delay_sum") / F.nullif(F.col("delay_count"), F.lit(0))).alias("mean_delay"),
    )


_LOCK = threading.Lock()


def _streamed(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the streamed tables of ``tables_dir``, with all that has arrived by now.

    The stream goes on from its checkpoint, so a call costs as much as there is new.
    """
    root = store_dir(spark, "trackside-streamed-sales", tables_dir)
    if root is None:
        raise ValueError("streaming needs spark.checkpoint.dir for its checkpoint and tables")
    with _LOCK:
        run_sale_stream(spark, f"{tables_dir.rstrip('/')}/{SALES_TABLE}*.parquet", root)
    return root


def stream_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, cleaned sale table built by streaming the feed."""
    return sale_table(spark, _streamed(spark, tables_dir))


def stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and gross per purchase hour, kept current by the stream."""
    return hourly_table(spark, _streamed(spark, tables_dir))


def stream_route_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-route trip counts and delay rate, kept current by the stream."""
    return route_delay_table(spark, _streamed(spark, tables_dir))


STREAM_SALES_INGEST_SQL = (
    MODEL_SQL
    + """SELECT Transaction_ID, Date_of_Journey, Departure_Station, Arrival_Station, Departure_Time,
       Journey_Status, Reason_for_Delay, Refund_Request, Price, Delay_Minutes, Refunded_Amount,
       CAST(Price - Refunded_Amount AS DECIMAL(15, 4)) AS Profit, Loaded_At
FROM refunded"""
)

STREAM_HOURLY_SALES_SQL = (
    MODEL_SQL
    + """SELECT CAST(Date_of_Purchase AS TIMESTAMP) + to_hours(h) AS hour_start, count(*) AS sales,
       CAST(sum(Price) AS DECIMAL(38, 4)) AS gross
FROM (SELECT *, CASE WHEN regexp_matches(substr(Time_of_Purchase, 1, 2), '^[0-9]{2}$')
                     THEN CAST(substr(Time_of_Purchase, 1, 2) AS INTEGER) END AS h FROM sales)
WHERE h BETWEEN 0 AND 23 GROUP BY 1"""
)

STREAM_ROUTE_DELAY_RATE_SQL = (
    MODEL_SQL
    + """SELECT Departure_Station, Arrival_Station, count(*) AS trips,
       count(*) FILTER (WHERE Journey_Status = 'Delayed') AS delayed_trips,
       CAST(count(*) FILTER (WHERE Journey_Status = 'Delayed') AS DOUBLE) * 100 / count(*) AS delay_rate,
       avg(Delay_Minutes) AS mean_delay
FROM trip_routes GROUP BY Departure_Station, Arrival_Station"""
)
