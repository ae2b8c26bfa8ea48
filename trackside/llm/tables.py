"""Reading the corpus tables, and tables kept on shared storage between steps."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.session import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that nothing else uses."""
    path = new_run_dir(spark, name)
    if path is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return path


def saved_in(df: DataFrame, folder: str) -> DataFrame:
    """`df` written to a folder from `new_folder`, in place of what an earlier step left there, and read back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back.

    Later steps start from these files, so a lost executor costs the tasks it
    ran and not everything before them.
    """
    return saved_in(df, new_folder(df.sparkSession, name))


def few_texts_at_once(spark: SparkSession | None = None) -> None:
    """Has Spark hand whole texts to Python workers in small batches.

    The default of 10,000 rows is meant for narrow rows; documents are thousands
    of characters long, and each worker holds a batch in several forms.
    """
    (spark or SparkSession.active()).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_function(function: Callable[[str], Any], returns: str) -> Callable[[Column], Column]:
    """A column function that applies `function` to whole texts; null counts as empty."""
    few_texts_at_once()

    @F.pandas_udf(returns)
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([function(text) for text in texts], dtype=object)

    return lambda text: apply(F.coalesce(text, F.lit("")))


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold from 0 to folds - 1, by the crc32 of its id as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))
