"""Incremental load of the sale feed into a stored sale table, in order of delivery.

The feed is cut into batches by the UTC calendar day of ``Loaded_At`` and
applied in day order.  Each batch upserts by Transaction_ID: a row replaces
the stored one only when its ``Loaded_At`` is greater; exact copies change
nothing; a differing row with the same ``Loaded_At`` marks the sale
'conflict' (only a later delivery clears it).

The table is partitioned by month of purchase, and a batch rewrites only the months
of the sales that it names.  What is still to be loaded follows from the table
itself: deliveries that are newer than the stored row of their sale, or differ from
it.  So a load that was stopped at any point goes on without a loss, and deliveries
of an earlier day that reach the feed late are loaded as well.  ``batches`` beside the
table records which days each commit has covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trackside.operators.current import KEY, LOADED, latest_records, merged_records
from trackside.operators.screen import may_match, repeated_slots, slots_of, surely_apart
from trackside.operators.stored import PART, month_part, overwrite_parts, read_stored
from trackside.operators.written import written
from trackside.plans.model_sql import GREATEST_CONTENT_ORDER, MODEL_SQL
from trackside.session import store_dir
from trackside.sources.feed import SALES_SCHEMA, read_sales

RAW_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
STORE_COLUMNS = [*RAW_COLUMNS, "status"]
STORE_SCHEMA = StructType([*SALES_SCHEMA.fields, StructField("status", StringType())])


SECONDS_PER_DAY = 86_400


def load_day(c: str = LOADED) -> F.Column:
    """Days from 1970-01-01 to the UTC day of delivery, whatever the session's time zone."""
    return F.floor(F.unix_seconds(c) / SECONDS_PER_DAY)


def loaded_between(first: int, last: int) -> F.Column:
    """Deliveries of these load days; compares the plain column, so the scan can skip the others."""
    start, end = (F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY)) for day in (first, last + 1))
    return (F.col(LOADED) >= start) & (F.col(LOADED) < end)


def pending_deliveries(feed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The deliveries that can still change the stored table."""
    if stored is None:
        return feed.select(*RAW_COLUMNS)
    content = F.xxhash64(*RAW_COLUMNS)
    known = stored.select(F.col(KEY).alias("_key"), F.col(LOADED).alias("_loaded"), content.alias("_content"), F.col("status").alias("_status"))
    differs = (F.col(LOADED) == F.col("_loaded")) & (content != F.col("_content")) & (F.col("_status") != "conflict")
    news = F.col("_loaded").isNull() | (F.col(LOADED) > F.col("_loaded")) | differs
    return feed.join(known, F.col(KEY) == F.col("_key"), "left").filter(news).select(*RAW_COLUMNS)


def upsert(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows (with ``status``) upserted with a batch of raw feed rows."""
    incoming = batch.select(*RAW_COLUMNS)
    if stored is None:
        merged = latest_records(incoming)
        return merged.select(
            *RAW_COLUMNS, F.when(F.col("conflict"), "conflict").otherwise("ok").alias("status")
        )
    # A sale that stands in one row of both together is either carried over as it
    # is or new; only the others are joined and aggregated.
    repeated = repeated_slots(stored.select(KEY).unionByName(incoming.select(KEY)), KEY)
    carried = surely_apart(stored, repeated, KEY).select(*STORE_COLUMNS)
    new = surely_apart(incoming, repeated, KEY).withColumn("status", F.lit("ok"))
    stored, incoming = may_match(stored, repeated, KEY), may_match(incoming, repeated, KEY)
    touched = incoming.select(KEY).distinct()
    untouched = stored.join(touched, on=KEY, how="left_anti").select(*STORE_COLUMNS)
    affected = stored.join(touched, on=KEY, how="left_semi")
    kept = affected.select(KEY, F.col(LOADED).alias("_old_loaded"), F.col("status").alias("_old_status"))
    merged = merged_records(affected.select(*RAW_COLUMNS).unionByName(incoming))
    still_conflict = (F.col("_old_status") == "conflict") & (F.col("_old_loaded") == F.col(LOADED))
    updated = merged.join(kept, on=KEY, how="left").select(
        *RAW_COLUMNS,
        F.when(F.col("conflict") | F.coalesce(still_conflict, F.lit(False)), "conflict")
        .otherwise("ok")
        .alias("status"),
    )
    return carried.unionByName(new).unionByName(untouched).unionByName(updated)


def stored_sales(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The stored sale table, with ``part``; None before the first batch."""
    return read_stored(spark, f"{store_root}/sales", STORE_SCHEMA)


def merged_parts(stored: DataFrame | None, batch: DataFrame, date: str) -> tuple[DataFrame, list[str]]:
    """The partitions that ``batch`` touches, by month of ``date``, and all their rows after the upsert."""
    month = month_part(F.col(date))
    parts = batch.select(month)
    if stored is not None:
        named = may_match(stored, slots_of(batch, KEY), KEY)
        parts = parts.unionByName(named.join(batch.select(KEY), on=KEY, how="left_semi").select(PART))
    parts = sorted(row[PART] for row in parts.distinct().collect())
    if stored is not None:
        stored = stored.filter(F.col(PART).isin(parts))
    return upsert(stored, batch).withColumn(PART, month), parts


def commit_batch(spark: SparkSession, batch: DataFrame, store_root: str) -> list[str]:
    """Upserts ``batch`` into the stored table; returns the partitions written."""
    rows, parts = merged_parts(stored_sales(spark, store_root), batch, "Date_of_Purchase")
    overwrite_parts(rows, f"{store_root}/sales", parts)
    return parts


def run_incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    store_root: str,
    max_commits: int | None = None,
    days_per_commit: int = 31,
) -> DataFrame | None:
    """Apply what the store at ``store_root`` lacks of ``feed``; returns the stored table.

    Upserting a run of consecutive day batches at once gives exactly the table
    that applying them one by one gives (the latest Loaded_At wins either way,
    and equal Loaded_At values always share a day), so a backlog is merged up to
    ``days_per_commit`` days at once.  ``max_commits`` stops early (a planned
    stop); calling again goes on from there.
    """
    pending = written(pending_deliveries(feed, stored_sales(spark, store_root)), "pending-deliveries")
    # The batch plan is one small row per load day; the rows themselves stay distributed.
    days = [row["day"] for row in pending.select(load_day().alias("day")).distinct().orderBy("day").collect()]
    chunks = [days[i : i + days_per_commit] for i in range(0, len(days), days_per_commit)]
    for chunk in chunks[:max_commits]:
        commit_batch(spark, pending.filter(loaded_between(chunk[0], chunk[-1])), store_root)
        covered = spark.createDataFrame([(chunk[0], chunk[-1])], "first_day long, last_day long")
        covered.select(*[F.date_from_unix_date(F.col(c).cast("int")).alias(c) for c in covered.columns]).write.mode("append").json(f"{store_root}/batches")
    return stored_sales(spark, store_root)


def incremental_sales_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The stored sale table after loading the whole feed day by day."""
    store_root = store_root or store_dir(spark, "trackside-sale-store", tables_dir)
    if store_root is None:
        raise ValueError("incremental_sales_load needs a store folder or spark.checkpoint.dir")
    stored = run_incremental_load(spark, read_sales(spark, tables_dir), store_root)
    return spark.createDataFrame([], STORE_SCHEMA) if stored is None else stored.select(*STORE_COLUMNS)


INCREMENTAL_SALES_LOAD_SQL = (
    MODEL_SQL
    + f"""SELECT * EXCLUDE (row_count, conflict, pick), CASE WHEN conflict THEN 'conflict' ELSE 'ok' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY
    {GREATEST_CONTENT_ORDER}) AS pick
      FROM at_latest)
WHERE pick = 1"""
)
