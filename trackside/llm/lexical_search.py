"""Ranked lexical search: the documents that fit each item best by their common terms.

Terms are runs of letters and digits, with A-Z in lower case.  A rare term weighs more,
and a term's impact on a document grows with its number there, less so in long documents.

The documents are indexed in grids of up to `GRID_DOCUMENTS` each (see `term_grid`), with
a row for each term of the items.  Every item is searched in every grid, and what it has
found so far bounds the search in the next.  A task hands on its best few of each item,
so what is ranked at the end doesn't grow with the documents.  Items are taken in blocks
of `BLOCK_TERMS` terms, whose size bounds what each task has to know of them.

Defined cases: a null or empty text has no terms, and items without terms find nothing;
repeated documents are ranked one by one; rows that repeat an item count once; documents
without an id stand before others of the same score; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.llm.tables import few_texts_at_once, read_table, saved
from trackside.llm.term_grid import TermGrid

BEST = 50
BLOCK_TERMS = 200_000
#: A grid is built once it has this many documents, or impacts.
GRID_DOCUMENTS, GRID_IMPACTS = 16_384, 500_000
#: Grids that a task searches one after the other, and bytes of them handed to it at once (one grid at least).
GRIDS_IN_TASK, BATCH_BYTES = 16, 2**23
NO_ID = -(2**63)
#: Each byte of a text: A-Z in lower case, other ASCII letters and digits and all above ASCII as they are, the rest as spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

COUNTS = "doc_id long, n long, rows binary, counts binary"
GRID = "doc_ids binary, quarters binary, below binary, rows array<int>, holders array<long>"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Blocks of (item_id, its terms)."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        if own := sorted(set(terms(text))):
            block.append((item_id, own))
            size += len(own)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(documents: DataFrame, row_of: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and how often each term of `row_of` occurs in it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = terms(text)
                counts = Counter(map(row_of.get, own))
                counts.pop(None, None)
                rows, numbers = np.fromiter(counts.keys(), "<u4", len(counts)), np.fromiter(counts.values(), "<u4", len(counts))
                found.append((doc_id, len(own), rows.tobytes(), numbers.tobytes()))
            yield pd.DataFrame(found, columns=["doc_id", "n", "rows", "counts"])

    few_texts_at_once(documents.sparkSession)
    numbered = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return numbered.mapInPandas(count, COUNTS)


def build_grids(counted: DataFrame, n_terms: int, n_documents: int, all_terms: int, grid_documents: int = GRID_DOCUMENTS) -> DataFrame:
    """The index: grids of the documents' impacts, and per grid how many documents hold each term.

    `n_documents` and `all_terms` are the numbers of documents with terms, and of their terms.
    """

    def grid(held: list[tuple]) -> pd.DataFrame:
        held.sort(key=lambda document: (document[1], document[0]))  # documents of one length have like impacts
        ids, lengths = (np.array([document[i] for document in held], np.int64) for i in (0, 1))
        columns = np.repeat(np.arange(len(held)), [len(document[2]) for document in held])
        rows, counts = (np.concatenate([document[i] for document in held]).astype(np.int64) for i in (2, 3))
        length = 50 + 50 * lengths * n_documents // all_terms
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * length[columns])
        quarters, below = TermGrid.build(n_terms, ids, rows, columns, impacts).packed()
        present, holders = np.unique(rows, return_counts=True)
        return pd.DataFrame([(ids.astype("<i8").tobytes(), quarters, below, present, holders)], columns=names)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, n, rows, counts in zip(batch["doc_id"], batch["n"], batch["rows"], batch["counts"]):
                held.append((doc_id, n, np.frombuffer(rows, "<u4"), np.frombuffer(counts, "<u4")))
                size += len(rows) // 4
                if len(held) >= grid_documents or size >= GRID_IMPACTS:
                    yield grid(held)
                    held, size = [], 0
        if held:
            yield grid(held)

    names = [column.split()[0] for column in GRID.split(", ")]
    return counted.filter(F.length("rows") > 0).mapInPandas(build, GRID)


def search_grids(grids: DataFrame, n_terms: int, queries: list[tuple[np.ndarray, np.ndarray]], best: int = BEST) -> DataFrame:
    """The best documents for each query (rows and their weights), found task by task: query, doc_id, score."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = np.zeros(0, np.int64)
        found = [(nothing, nothing)] * len(queries)
        for batch in batches:
            for doc_ids, quarters, below in zip(batch["doc_ids"], batch["quarters"], batch["below"]):
                grid = TermGrid.unpacked(n_terms, np.frombuffer(doc_ids, "<i8"), quarters, below)
                found = [grid.best(rows, weights, best, known) for (rows, weights), known in zip(queries, found)]
        for query, (scores, doc_ids) in enumerate(found):
            if len(scores):
                yield pd.DataFrame({"query": query, "doc_id": doc_ids, "score": scores})

    return grids.select("doc_ids", "quarters", "below").mapInPandas(search, "query int, doc_id long, score long")


def _search_block(documents: DataFrame, items: DataFrame, block: list[tuple], best: int, grid_documents: int) -> DataFrame:
    spark = documents.sparkSession
    row_of = {term: row for row, term in enumerate(sorted({term for _, own in block for term in own}))}
    counted = saved(term_counts(documents, row_of), "term-counts")
    n_documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    grids = saved(build_grids(counted, len(row_of), n_documents, all_terms, grid_documents), "term-grids")

    holders = grids.select(F.explode(F.arrays_zip("rows", "holders")).alias("held")).groupBy("held.rows").agg(F.sum("held.holders").alias("n"))
    weights = np.zeros(len(row_of), np.int64)
    for row, n in holders.toLocalIterator():  # at most one for each term of the block
        weights[row] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    rows = [np.array([row_of[term] for term in own]) for _, own in block]
    # The searches take the time, so grids are dealt out by number, not by the size of the files; each is read on its own.
    dealt = grids.repartition(max(2 * spark.sparkContext.defaultParallelism, grids.count() // GRIDS_IN_TASK))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    found = search_grids(dealt, len(row_of), [(own, weights[own]) for own in rows], best)

    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = saved(found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= best), "found-documents")
    item_type = items.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(query, item_id) for query, (item_id, _) in enumerate(block)], f"query int, item_id {item_type}")
    return ranked.join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(documents: DataFrame, items: DataFrame, best: int = BEST, grid_documents: int = GRID_DOCUMENTS) -> DataFrame:
    """The `best` documents with a score above 0 for each item: item_id, rank (from 1), doc_id, score."""
    found = None
    for block in _item_blocks(items):
        ranked = _search_block(documents, items, block, best, grid_documents)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the documents most like it by their terms."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return search(documents, read_table(spark, tables_dir, "benchmark"))
