"""Merging later single-field corrections into current sale records.

A correction names a sale, a field and a new value.  Per sale and field the
latest correction wins (greatest ``Amended_At``, then greatest
``amendment_id``), and only corrections made after the sale record was
loaded apply.  Corrections for unknown sales are kept aside as rejects.

Work: exact duplicates collapse in a map-side ``distinct``; the per-field
winner is a partial ``max`` of a struct, so a sale corrected very many
times never sits whole in one task; the winners are pivoted to one row per
sale with conditional aggregates and left-joined to the current records.

The stored tables are partitioned by month, and only months that differ are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.current import KEY
from trackside.operators.screen import may_match, slots_of, surely_apart
from trackside.operators.stored import PART, month_part, read_stored, store_changes
from trackside.plans.model import load_model
from trackside.plans.model_sql import GREATEST_CONTENT_ORDER, MODEL_SQL
from trackside.session import store_dir
from trackside.sources.feed import read_amendments

AMENDABLE_FIELDS = ("Journey_Status", "Actual_Arrival_Time", "Reason_for_Delay", "Refund_Request")
AMENDMENT_COLUMNS = ["amendment_id", "Transaction_ID", "Amended_At", "Field", "New_Value", "Source"]


def winning_amendments(current: DataFrame, amendments: DataFrame) -> DataFrame:
    """Per (sale, field): the winning correction made after the sale's Loaded_At."""
    loaded = current.select(KEY, F.col("Loaded_At").alias("_loaded"))
    later = (
        amendments.select(*AMENDMENT_COLUMNS)
        .distinct()
        .filter(F.col("Field").isin(*AMENDABLE_FIELDS))
        .join(loaded, on=KEY, how="inner")
        .filter(F.col("Amended_At") > F.col("_loaded"))
    )
    return later.groupBy(KEY, "Field").agg(
        F.max(F.struct("Amended_At", "amendment_id", "New_Value")).alias("win")
    )


def corrections_by_sale(current: DataFrame, amendments: DataFrame) -> DataFrame:
    """One row per corrected sale: each field's winning correction, null where it has none."""
    return winning_amendments(current, amendments).groupBy(KEY).agg(
        *[F.max(F.when(F.col("Field") == f, F.col("win"))).alias(f"_w_{f}") for f in AMENDABLE_FIELDS],
        F.count(F.lit(1)).cast("int").alias("amended_fields"),
        F.max("win.Amended_At").alias("last_amended_at"),
    )


def corrected_field(field: str) -> Column:
    """The field's corrected value (null is one, too), else the sale's own."""
    return F.when(F.col(f"_w_{field}").isNotNull(), F.col(f"_w_{field}.New_Value")).otherwise(F.col(field))


def apply_amendments(current: DataFrame, amendments: DataFrame) -> DataFrame:
    """Current records with corrected fields, ``amended_fields`` and ``last_amended_at``."""
    named = slots_of(amendments, KEY)
    touched = may_match(current, named, KEY)
    merged = touched.join(corrections_by_sale(touched, amendments), on=KEY, how="left")
    fixed = [corrected_field(f).alias(f) for f in AMENDABLE_FIELDS]
    others = [c for c in current.columns if c not in AMENDABLE_FIELDS]
    corrected = merged.select(
        *others,
        *fixed,
        F.coalesce(F.col("amended_fields"), F.lit(0)).alias("amended_fields"),
        "last_amended_at",
    )
    return corrected.unionByName(
        surely_apart(current, named, KEY).select(
            *others, *AMENDABLE_FIELDS, F.lit(0).alias("amended_fields"), F.lit(None).cast("timestamp").alias("last_amended_at")
        )
    )


def orphans_of(current: DataFrame, amendments: DataFrame) -> DataFrame:
    """Distinct corrections whose Transaction_ID names no sale in the feed."""
    return (
        amendments.select(*AMENDMENT_COLUMNS)
        .distinct()
        .join(may_match(current, slots_of(amendments, KEY), KEY).select(KEY), on=KEY, how="left_anti")
        .select(*AMENDMENT_COLUMNS)
    )


def _current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_model(spark, tables_dir).current.drop("reason", "conflict", "row_count")


def apply_sale_amendments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corrected refund request, status, actual arrival and reason for every sale.

    The table ``sales`` under ``out_dir`` is brought up to date with them, and
    ``rejected_amendments`` beside it with the corrections that name no sale.  By
    default both lie at a fixed place in the shared folder.  Only the months of
    purchase (and of correction) in which something differs are written, so a
    rerun with the same corrections writes nothing.
    """
    current = _current_records(spark, tables_dir)
    amendments = read_amendments(spark, tables_dir)
    corrected = apply_amendments(current, amendments)
    out_dir = out_dir or store_dir(spark, "trackside-amended-sales", tables_dir)
    result_cols = [KEY, *AMENDABLE_FIELDS, "amended_fields", "last_amended_at"]
    if out_dir is None:
        return corrected.select(*result_cols)
    for name, rows, day in (
        ("sales", corrected, F.col("Date_of_Purchase")), ("rejected_amendments", orphans_of(current, amendments), F.col("Amended_At").cast("string")),
    ):
        store_changes(rows.withColumn(PART, month_part(day)), f"{out_dir}/{name}")
    return read_stored(spark, f"{out_dir}/sales", corrected.schema).select(*result_cols)


def orphan_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections naming a Transaction_ID that the sale feed does not have."""
    return orphans_of(_current_records(spark, tables_dir), read_amendments(spark, tables_dir))


_CURRENT_ANY_SQL = f""",
dedup_amend AS (SELECT DISTINCT amendment_id, Transaction_ID, Amended_At, Field, New_Value, Source
                FROM sale_amendments),
any_current AS (
  SELECT * FROM at_latest
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY
    {GREATEST_CONTENT_ORDER}) = 1),
winners AS (
  SELECT a.Transaction_ID, a.Field, a.Amended_At, a.New_Value
  FROM dedup_amend a JOIN any_current c ON a.Transaction_ID = c.Transaction_ID
  WHERE a.Amended_At > c.Loaded_At AND a.Field IN ('Journey_Status', 'Actual_Arrival_Time',
        'Reason_for_Delay', 'Refund_Request')
  QUALIFY row_number() OVER (PARTITION BY a.Transaction_ID, a.Field
                             ORDER BY a.Amended_At DESC, a.amendment_id DESC) = 1)
"""

APPLY_SALE_AMENDMENTS_SQL = (
    MODEL_SQL
    + _CURRENT_ANY_SQL
    + """SELECT c.Transaction_ID,
  CASE WHEN ws.Field IS NOT NULL THEN ws.New_Value ELSE c.Journey_Status END AS Journey_Status,
  CASE WHEN wa.Field IS NOT NULL THEN wa.New_Value ELSE c.Actual_Arrival_Time END AS Actual_Arrival_Time,
  CASE WHEN wr.Field IS NOT NULL THEN wr.New_Value ELSE c.Reason_for_Delay END AS Reason_for_Delay,
  CASE WHEN wq.Field IS NOT NULL THEN wq.New_Value ELSE c.Refund_Request END AS Refund_Request,
  CAST((ws.Field IS NOT NULL)::INT + (wa.Field IS NOT NULL)::INT + (wr.Field IS NOT NULL)::INT
       + (wq.Field IS NOT NULL)::INT AS INTEGER) AS amended_fields,
  greatest(ws.Amended_At, wa.Amended_At, wr.Amended_At, wq.Amended_At) AS last_amended_at
FROM any_current c
LEFT JOIN winners ws ON ws.Transaction_ID = c.Transaction_ID AND ws.Field = 'Journey_Status'
LEFT JOIN winners wa ON wa.Transaction_ID = c.Transaction_ID AND wa.Field = 'Actual_Arrival_Time'
LEFT JOIN winners wr ON wr.Transaction_ID = c.Transaction_ID AND wr.Field = 'Reason_for_Delay'
LEFT JOIN winners wq ON wq.Transaction_ID = c.Transaction_ID AND wq.Field = 'Refund_Request'"""
)

ORPHAN_AMENDMENTS_SQL = """SELECT DISTINCT amendment_id, Transaction_ID, Amended_At, Field, New_Value, Source
FROM sale_amendments a
WHERE NOT EXISTS (SELECT 1 FROM ticket_sales s WHERE s.Transaction_ID = a.Transaction_ID)"""
