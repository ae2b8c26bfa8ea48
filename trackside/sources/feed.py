"""Readers for the rail sales feed and its companion tables.

Every table is read against a declared schema: header names are normalised
(trimmed, inner spaces turned into underscores) and each column is cast to
its declared type, so a feed delivered as CSV with spaced headers and the
same feed delivered as Parquet give identical DataFrames.  No schema is ever
inferred from the data, which keeps reads cheap and stable at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Date_of_Purchase", T.StringType()),
        T.StructField("Time_of_Purchase", T.StringType()),
        T.StructField("Purchase_Type", T.StringType()),
        T.StructField("Payment_Method", T.StringType()),
        T.StructField("Railcard", T.StringType()),
        T.StructField("Ticket_Class", T.StringType()),
        T.StructField("Ticket_Type", T.StringType()),
        T.StructField("Original_Price", T.DecimalType(12, 2)),
        T.StructField("Discount", T.DecimalType(4, 2)),
        T.StructField("Discount_Amount", T.DecimalType(12, 2)),
        T.StructField("Price", T.DecimalType(12, 2)),
        T.StructField("Departure_Station", T.StringType()),
        T.StructField("Arrival_Destination", T.StringType()),
        T.StructField("Date_of_Journey", T.StringType()),
        T.StructField("Departure_Time", T.StringType()),
        T.StructField("Arrival_Time", T.StringType()),
        T.StructField("Actual_Arrival_Time", T.StringType()),
        T.StructField("Journey_Status", T.StringType()),
        T.StructField("Reason_for_Delay", T.StringType()),
        T.StructField("Refund_Request", T.StringType()),
        T.StructField("Loaded_At", T.TimestampType()),
    ]
)

AMENDMENT_SCHEMA = T.StructType(
    [
        T.StructField("amendment_id", T.LongType()),
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Amended_At", T.TimestampType()),
        T.StructField("Field", T.StringType()),
        T.StructField("New_Value", T.StringType()),
        T.StructField("Source", T.StringType()),
    ]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("platforms", T.IntegerType()),
        T.StructField("opened_year", T.IntegerType()),
    ]
)

SALES_TABLE = "ticket_sales"
AMENDMENTS_TABLE = "sale_amendments"
STATIONS_TABLE = "stations"
PASSENGERS_TABLE = "sale_passengers"
PASSENGER_SCHEMA = T.StructType(
    [T.StructField("Transaction_ID", T.StringType()), T.StructField("passenger_id", T.LongType())]
)


def normalise_header(name: str) -> str:
    """Header rule of the feed: trim, then spaces to underscores."""
    return name.strip().replace(" ", "_")


def conform(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Rename columns by the header rule and cast them to ``schema``.

    Columns are returned in schema order; extra columns are dropped and a
    missing column raises.  Casts to an identical type are removed by the
    optimizer, so Parquet pushdown and pruning still reach the scan.
    With ``lenient`` a value that does not parse becomes null instead of
    failing the job (used for text formats).
    """
    by_name = {normalise_header(c): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"feed lacks columns {missing}; has {sorted(by_name)}")
    cols = []
    for field in schema.fields:
        src = F.col(f"`{by_name[field.name]}`")
        cast = src.try_cast(field.dataType) if lenient else src.cast(field.dataType)
        cols.append(cast.alias(field.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options
) -> DataFrame:
    """Read one table in ``fmt`` (parquet, csv, json, orc) against ``schema``."""
    if fmt == "csv":
        opts = {"header": "true", **options}
        header = spark.read.options(**opts).csv(path).columns
        as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
        raw = spark.read.options(**opts).schema(as_text).csv(path)
        return conform(raw, schema, lenient=True)
    raw = spark.read.options(**options).format(fmt).load(path)
    return conform(raw, schema)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ticket-sale feed (all deliveries, re-sends included)."""
    return read_table(spark, table_path(tables_dir, SALES_TABLE), SALES_SCHEMA)


def read_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, AMENDMENTS_TABLE), AMENDMENT_SCHEMA)


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, PASSENGERS_TABLE), PASSENGER_SCHEMA)


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, STATIONS_TABLE), STATION_SCHEMA)
