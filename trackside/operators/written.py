"""Tables written once between the steps of a job.

Steps that sort what they read, as aggregations of texts do, hold the rows of a task in
memory.  Their input is written in files of limited length and read in small portions,
so that a task's share does not grow with the table and need not be spilled to disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trackside.session import new_run_dir

ROWS_PER_FILE = 500_000
#: Bytes of files that a task reads, and of shuffled data.
PORTIONS = {"spark.sql.files.maxPartitionBytes": 16 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20}


@contextmanager
def small_portions(spark: SparkSession) -> Iterator[None]:
    """Has each task read little; large tables should have files of `ROWS_PER_FILE`, which tasks read whole."""
    before = {name: spark.conf.get(name) for name in PORTIONS}
    for name, size in PORTIONS.items():
        spark.conf.set(name, str(size))
    try:
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back; kept by the session where it has none.

    Later steps start from these files: their size is known, and a lost executor
    costs the tasks it ran, not all that came before them.
    """
    path = new_run_dir(df.sparkSession, name)
    if path is None:
        return df.persist()
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
