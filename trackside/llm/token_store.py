"""Token ids of a corpus in binary files, with compact document boundaries.

The documents' ids are stored one after the other, in ascending order of doc_id.
Where each document ends within a file is an ascending list of numbers, kept in
Elias-Fano form: the low bits of each number in a packed array, and the high parts
as a bit string in which the i-th set bit stands at place high(i) + i.  That takes
about 2 + log2(ids per document) bits each, and any single boundary can be read
through a sample of places of set bits (a select structure), without unpacking
the others.  The doc_ids ascend too, and are kept the same way, counted from the first.

A file holds, little-endian: the mark TOKENIDS, the number of documents, the number
of ids, bytes per id, low bits per boundary, low bits per doc_id, the first doc_id
(64-bit integers), then the parts, each preceded by its length in bytes: low bits, high
bits and select samples of the boundaries, the same of the doc_ids, and the ids.

Spark sorts the documents, encodes each partition as a series of files of bounded
size, and commits them as binary values of a Parquet table; so a repeated or lost
task leaves no half-written file, and any storage that Spark reaches will do.
`export_files` writes them out as plain .bin files on storage that pyarrow reaches.

Defined cases: a null or empty text is the end id alone; documents without an id
come first; repeated documents are stored once per row; an empty table makes no file.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.llm.tables import few_texts_at_once, read_table, saved
from trackside.llm.token_ids import shared_encoder

MARK = b"TOKENIDS"
END_ID = 2
#: A file is closed once it holds this many ids.
FILE_IDS = 4_000_000
#: Every so many boundaries, the place of the set bit is stored.
SAMPLED = 64
NO_ID = -(2**63)
#: The doc_ids of one file differ by less.
ID_RANGE = 2**62


class Boundaries:
    """An ascending list of numbers in Elias-Fano form."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.low_bits = low_bits
        self.low = np.unpackbits(np.frombuffer(low, np.uint8), bitorder="little") if low_bits else None
        self.high, self.samples = np.frombuffer(high, np.uint8), np.frombuffer(samples, "<u4")

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
        """Low bits per value, the packed low bits, the high parts' bit string, and the select samples."""
        low_bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return low_bits, pack(low), pack(high), places[::SAMPLED].astype("<u4").tobytes()

    def __getitem__(self, i: int) -> int:
        """The i-th value: counts set bits from the nearest sampled place on."""
        place, left = int(self.samples[i // SAMPLED]), i % SAMPLED
        octet = place // 8
        bits = np.unpackbits(self.high[octet : octet + 1], bitorder="little")
        bits[: place % 8 + 1] = 0
        while left > (count := int(bits.sum())):
            left -= count
            octet += 1
            bits = np.unpackbits(self.high[octet : octet + 1], bitorder="little")
        if left:
            place = octet * 8 + int(np.flatnonzero(bits)[left - 1])
        return (place - i) << self.low_bits | self._low(i, i + 1)[0]

    def _low(self, start: int, end: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(end - start, np.int64)
        bits = self.low[start * self.low_bits : end * self.low_bits].reshape(-1, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits))

    def all(self, n: int) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:n]
        return (places - np.arange(n)) << self.low_bits | self._low(0, n)


def write_file(doc_ids: list[int], documents: list[bytes], width: int) -> bytes:
    """One file of documents in ascending order of doc_id, given as the bytes of their ids."""
    ends = np.cumsum([len(ids) // width for ids in documents], dtype=np.int64)
    low_bits, *boundaries = Boundaries.encode(ends)
    id_bits, *numbers = Boundaries.encode(np.array(doc_ids, np.int64) - doc_ids[0])
    parts = [*boundaries, *numbers, b"".join(documents)]
    head = MARK + struct.pack("<5Qq", len(documents), int(ends[-1]), width, low_bits, id_bits, doc_ids[0])
    return head + b"".join(struct.pack("<Q", len(part)) + part for part in parts)


class TokenFile:
    """A file's documents: their ids by position, without copying the others."""

    def __init__(self, content: bytes):
        if content[:8] != MARK:
            raise ValueError("not a file of token ids")
        self.n_documents, self.n_ids, self.width, low_bits, id_bits, self.first_id = struct.unpack_from("<5Qq", content, 8)
        parts, at = [], 56
        for _ in range(7):
            (length,) = struct.unpack_from("<Q", content, at)
            parts.append(memoryview(content)[at + 8 : at + 8 + length])
            at += 8 + length
        self.ends = Boundaries(low_bits, *parts[:3])
        self.id_steps = Boundaries(id_bits, *parts[3:6])
        self.ids = np.frombuffer(parts[6], f"<u{self.width}")

    def doc_id(self, i: int) -> int:
        return self.first_id + int(self.id_steps[i])

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start, ids) of every document in order."""
        ends = self.ends.all(self.n_documents).tolist()
        doc_ids = (self.first_id + self.id_steps.all(self.n_documents)).tolist()
        for doc_id, start, end in zip(doc_ids, [0, *ends], ends):
            yield doc_id, start, self.ids[start:end]


def write_token_files(documents: DataFrame, vocabulary_path: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """The files in order: part and number (their order), n_documents, n_ids, content."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(vocabulary_path, end_id, "<u2" if small else "<u4")
        part, width, number = TaskContext.get().partitionId(), 2 if small else 4, 0
        doc_ids, texts, held = [], [], 0

        def close() -> pd.DataFrame:
            content = write_file(doc_ids, texts, width)
            return pd.DataFrame([(part, number, len(texts), held, content)], columns=columns)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"])):
                if doc_ids and doc_id - doc_ids[0] >= ID_RANGE:
                    yield close()
                    doc_ids, texts, held, number = [], [], 0, number + 1
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // width
                if held >= file_ids:
                    yield close()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield close()

    columns = ["part", "number", "n_documents", "n_ids", "content"]
    small = shared_encoder(vocabulary_path, end_id).tokenizer.get_vocab_size() <= 2**16
    few_texts_at_once(documents.sparkSession)
    numbered = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    order = ["doc_id", F.xxhash64("text")]  # splits an id that very many rows share
    sorted_texts = numbered.repartitionByRange(*order).sortWithinPartitions(*order)
    files = sorted_texts.mapInPandas(encode, "part int, number int, n_documents long, n_ids long, content binary")
    return saved(files, "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 of its 32-bit ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, content in zip(batch["first"], batch["content"]):
                rows = [
                    (doc_id, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in TokenFile(content)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    # Ids before each part, then before each file of a part: no task orders all files.
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = files.select("part", "number", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("earlier"))
    inside = sizes.select("part", "number", before(Window.partitionBy("part").orderBy("number")).alias("inside"))
    starts = inside.join(parts, "part").select("part", "number", (F.col("earlier") + F.col("inside")).alias("first"))
    starts = saved(starts, "token-file-starts")  # so that its size is known, and the files need no shuffle while it is small
    placed = files.select("part", "number", "content").join(starts, ["part", "number"]).select("first", "content")
    found = placed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def export_files(files: DataFrame, folder: str) -> None:
    """Writes each file as part-number.bin under `folder` (a path or URI that all executors reach)."""

    def write(rows) -> None:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        for row in rows:
            with store.open_output_stream(f"{path}/{row.part:06d}-{row.number:04d}.bin") as out:
                out.write(row.content)

    files.foreachPartition(write)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from the corpus' token files (byte-level BPE)."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_token_files(read_table(spark, tables_dir, "documents"), vocabulary))
