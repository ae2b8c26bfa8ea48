"""Stored Parquet tables of which a change rewrites only the partitions that it touches.

The column ``part`` names the partition of a row.  Spark's dynamic partition overwrite
puts new partitions in the place of old ones and leaves all others alone.  Each written
partition also has a row that only marks it, so one that has lost its last row is
replaced as well.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

PART = "part"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: A task that meets more partitions sorts what is left of its rows.
MOST_OPEN_FILES = 24
MARK = StructField("marks_part", BooleanType())


def month_part(date: Column) -> Column:
    """The partition of a date written yyyy-MM-dd: its month; other texts and null have one as well."""
    return F.concat(F.lit("in-"), F.coalesce(F.substring(date, 1, 7), F.lit(""))).alias(PART)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` with ``part``, None before its first write."""
    try:
        stored = spark.read.schema(StructType([*schema.fields, MARK, StructField(PART, StringType())])).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.filter(~F.col(MARK.name)).drop(MARK.name)


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Has each writing task keep a file open for every partition it meets, so it need not sort its rows."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)


def overwrite_parts(rows: DataFrame, path: str, parts: Collection[str]) -> None:
    """Puts ``rows`` (with ``part``) in the place of these partitions; they may be read from there themselves."""
    marks = rows.sparkSession.createDataFrame([(part, True) for part in parts], f"{PART} string, {MARK.name} boolean")
    marked = rows.withColumn(MARK.name, F.lit(False)).unionByName(marks, allowMissingColumns=True)
    # The rows are neither shuffled nor sorted to be written.
    with open_files(rows.sparkSession):
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)


def _contents(rows: DataFrame) -> dict[str, tuple]:
    """What stands in each partition, as a count and a sum of hashes."""
    columns = sorted(set(rows.columns) - {PART})
    sums = rows.groupBy(PART).agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))
    return {part: tuple(content) for part, *content in sums.collect()}


def store_changes(rows: DataFrame, path: str) -> list[str]:
    """Makes the table at ``path`` equal to ``rows`` (with ``part``); returns the partitions that had to be written."""
    schema = StructType([field for field in rows.schema.fields if field.name != PART])
    stored = read_stored(rows.sparkSession, path, schema)
    if stored is None:
        parts = sorted(row[PART] for row in rows.select(PART).distinct().collect())
        overwrite_parts(rows, path, parts or [""])
        return parts
    new, old = _contents(rows), _contents(stored)
    changed = sorted(part for part in new.keys() | old.keys() if new.get(part) != old.get(part))
    if changed:
        overwrite_parts(rows.filter(F.col(PART).isin(changed)), path, changed)
    return changed
