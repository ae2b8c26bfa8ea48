"""Benchmark decontamination: documents that contain a passage of a benchmark item.

A prefix-filtered set join.  Every benchmark item is cut into windows of ten
consecutive words.  A document can contain a window only if it contains the
window's rarest word, so each window is indexed by that one word, found by
counting all words of all documents.  A document word that meets an index
entry fixes where the window would have to start; the length bound drops
windows that would not fit there, and what is left is compared word by word.

All of it is built-in column functions.  The documents are never shuffled:
the index is broadcast in blocks of bounded size.

Defined cases: a null or empty text has no words and comes out clean; an
item without words has no window; an item of fewer than ten words is one
window; repeated documents come out once per row; an item without an id
marks words but cannot be listed; with an empty benchmark every document is
clean; columns other than the named ones are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.tables import read_table, saved

WINDOW_WORDS = 10
#: Windows broadcast at once: about 60 MB.
BLOCK_WINDOWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word: digits, a-z and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of all items: window (words), items (ids as strings)."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    last_start = F.greatest(F.size("words") - size + 1, F.lit(1))
    return (
        words.filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.expr(f"slice(words, start, {size})").alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def index_by_rarest_word(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Adds to each window its word that is rarest in the documents, and where it stands."""
    counts = documents.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").count()
    placed = windows.select("window", "items", F.posexplode("window").alias("at", "word"))
    needed = placed.select("word").distinct()
    known = counts.join(needed, "word")
    rarity = F.struct(F.coalesce("count", F.lit(0)), "word", "at")
    return (
        placed.join(known, "word", "left")
        .groupBy("window")
        .agg(F.min(rarity).alias("rarest"), F.first("items").alias("items"))
        .select("window", "items", F.col("rarest.word").alias("key"), F.col("rarest.at").alias("at"))
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, text_hash, n_words, n_hit (words inside passages), items (sorted ids)."""
    spark = documents.sparkSession
    index = saved(index_by_rarest_word(benchmark_windows(benchmark, size), documents), "benchmark-windows")
    blocks = -(-index.count() // BLOCK_WINDOWS) or 1

    # One word more than the text has, which meets an empty window: so every
    # document yields a row, with or without passages.
    end = F.array(F.lit(""))
    always = spark.range(1).select(
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"),
        F.lit("").alias("key"), F.lit(0).alias("at"),
    )
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.concat(words_of(F.col("text")), end).alias("words")
    )
    met = texts.select("*", F.posexplode("words").alias("place", "key"))

    def passages(block: int) -> DataFrame:
        part = index.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        part = part.unionByName(always) if block == 0 else part
        start = F.col("place") - F.col("at")
        fits = (start >= 0) & (start + F.size("window") < F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        return met.join(F.broadcast(part), "key").filter(fits & same).select(
            "doc_id", "text_hash", (F.size("words") - 1).cast("long").alias("n_words"),
            start.alias("start"), F.size("window").alias("length"), "items",
        )

    found = reduce(DataFrame.unionByName, [passages(block) for block in range(blocks)])
    passage = F.when(F.col("length") > 0, F.struct("start", "length"))
    covered = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    return (
        found.groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.collect_set(passage).alias("passages"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.count_if(F.col("length") == 0).cast("int").alias("rows"),
        )
        .select(
            "doc_id", "text_hash", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items",
            F.explode(F.array_repeat(F.lit(1), F.col("rows"))).alias("row"),
        )
        .drop("row")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    hit = find_passages(documents, benchmark).filter("n_hit > 0")
    hit = hit.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(documents["text"]) == hit["hit_hash"])
    return documents.join(hit, same, "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and items of `benchmark` passages found in its whole text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
