"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir holds the reference tables
(labels, benchmark), works on all that the stage before kept, and returns a
DataFrame: the remaining documents with their columns, and from the last stage
the packed sequences.  `run` writes each result to the shared checkpoint folder
and hands it to the next stage, so a lost executor never sets it back further.

Every stage accepts nulls in any column, empty and very long texts, repeated
rows, empty tables and extra columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.decontamination import drop_contaminated
from trackside.llm.near_duplicates import drop_near_duplicates
from trackside.llm.packing import pack_documents
from trackside.llm.secret_scan import without_secrets
from trackside.llm.tables import read_table, saved
from trackside.llm.toxicity import TOXIC_FROM, fit_toxicity, toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents whose toxicity score is too high, learned from all labels."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), model) < TOXIC_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of linked fingerprints."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that contain a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the credentials in each text by a mark and counts its characters again."""
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts and places the documents' tokens in training sequences, ids included."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
