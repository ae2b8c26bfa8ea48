"""Packing documents into training sequences of a fixed length with little padding.

A document longer than a sequence is cut into full sequences and one rest.
Only the histogram of piece lengths, in steps of `STEP` tokens, is needed to
decide which lengths share a sequence: that is a cutting-stock problem of
bounded size, solved in `cutting_stock`.  Its patterns then say which sequence
takes the r-th piece of each length, and the pieces are ranked within their
lengths to find theirs.  A length that very many pieces share is ranked in
parts, whose counts give each part its first rank.

Defined cases: a null or empty text is a document of the end id alone; repeated
documents are packed once per row; a piece never exceeds a sequence and every id
lies in exactly one piece; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.llm.cutting_stock import cutting_plan
from trackside.llm.tables import few_texts_at_once, read_table, saved
from trackside.llm.token_ids import shared_encoder

SEQUENCE = 4096
#: Lengths are planned in steps of this many tokens.
STEP = 8
END_ID = 2
#: Pieces ranked together at most, on average.
RANKED_TOGETHER = 500_000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(
    documents: DataFrame, vocabulary_path: str, sequence: int = SEQUENCE, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """The pieces of all documents; with `keep_ids` also their ids, as little-endian 32-bit integers."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(vocabulary_path, end_id)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                for start in range(0, len(ids), 4 * sequence):
                    piece = ids[start : start + 4 * sequence]
                    row = (doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, piece) if keep_ids else row)
            yield pd.DataFrame(rows, columns=names)

    schema = PIECE + (", ids binary" if keep_ids else "")
    names = [column.split()[0] for column in schema.split(", ")]
    few_texts_at_once(documents.sparkSession)
    # An id as text passes through pandas whole, with or without nulls beside it.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    as_text = schema.replace("doc_id long", "doc_id string")
    return texts.mapInPandas(cut, as_text).withColumn("doc_id", F.col("doc_id").cast("long"))


def plan_sequences(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> pd.DataFrame:
    """Which sequences take the pieces of each size (length in steps, rounded up), by rank.

    Ranks from `first_rank` to before `next_rank` fill sequences from
    `first_sequence` on, `per_sequence` pieces each.  Has at most a few rows for
    each of the sequence / step sizes, whatever the number of pieces.
    """
    histogram = pieces.groupBy(F.ceil(F.col("length") / step).cast("int").alias("size")).count().orderBy("size").toPandas()
    sizes, counts = histogram["size"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    rows, next_rank, sequences = [], np.zeros(len(sizes), np.int64), 0
    for pattern, bins in cutting_plan(sizes, counts, sequence // step):
        for i in np.flatnonzero(pattern):
            first = next_rank[i]
            next_rank[i] += pattern[i] * bins
            rows.append((sizes[i], first, next_rank[i], pattern[i], sequences))
        sequences += bins
    return pd.DataFrame(rows, columns=["size", "first_rank", "next_rank", "per_sequence", "first_sequence"], dtype="int64")


def pack(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """The pieces with their sequence_id and their offset there; sequences are filled from offset 0 on."""
    spark = pieces.sparkSession
    plan = plan_sequences(pieces, sequence, step)
    slots = spark.createDataFrame(
        plan.values.tolist(), "size long, first_rank long, next_rank long, per_sequence long, first_sequence long"
    )
    parts = int(plan["next_rank"].groupby(plan["size"]).max().sum() // RANKED_TOGETHER) + 1

    order = ["doc_id", "start", "length", "ids_crc32"]
    sized = pieces.withColumn("size", F.ceil(F.col("length") / step)).withColumn(
        "part", F.pmod(F.xxhash64(*order), F.lit(parts))
    )
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.groupBy("size", "part").count().select(
        "size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranks_before")
    )
    within = Window.partitionBy("size", "part").orderBy(*order)
    ranked = sized.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["size", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("ranks_before"))

    its_slot = (ranked["size"] == slots["size"]) & (ranked["rank"] >= slots["first_rank"]) & (ranked["rank"] < slots["next_rank"])
    placed = ranked.join(F.broadcast(slots), its_slot).withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    return placed.select(*pieces.columns, "sequence_id", offset)


def pack_documents(documents: DataFrame, vocabulary_path: str, keep_ids: bool = False) -> DataFrame:
    """All documents as pieces placed in sequences of `SEQUENCE` tokens."""
    return pack(saved(cut_documents(documents, vocabulary_path, keep_ids=keep_ids), "pieces"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens (word-level BPE), packed into training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
