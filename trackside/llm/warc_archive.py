"""Web pages in WARC archives, found again through an index.

Each page is a WARC 1.1 record, compressed on its own, so it can be read without the
records around it.  A payload of `LEAST_SHARED` bytes or more that several pages have is
stored once, as the response of the page with the largest id; the others are revisit
records that name it.

Each task writes archives of its own and returns their index: archive, offset, length,
url and payload digest of every record.  Only the index of tasks that ended well is
kept.  What a lost or repeated task has written is in no index, so nobody reads it.

A reader selects records in the index first.  Their byte ranges are put in order by
archive and offset, those with small gaps between them are read at once, and only the
selected records are unpacked.

Defined cases: a null page is an empty one; pages without an id never share a payload's
place with others of theirs, and refer to the one with an id if there is one; rows that
repeat the id and payload of a response are responses as well; a missing url is left
out; an empty table makes no archive.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.llm.tables import few_texts_at_once, read_table, saved
from trackside.session import new_run_dir

LEAST_SHARED = 1000
#: Level of gzip; higher ones take twice the time to save three percent.
COMPRESSION = 3
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 2**30
#: Bytes that one read takes at most, and unselected bytes between two records that it passes over.
READ_BYTES, GAP_BYTES = 2**23, 2**16
INDEX = "archive string, offset long, length long, url string, payload_digest string"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "<urn:x-page:{}>"


def pack_record(page_id: str | None, url: str | None, payload: bytes, digest: str, date: str, refers_to: str | None = None) -> bytes:
    """A compressed WARC record: the page's response, or its revisit of another page's payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": PAGE.format(page_id or ""),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": refers_to and PAGE.format(refers_to),
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def unpack_record(packed: bytes) -> tuple:
    """RECORD of a compressed record, with its payload checked against the digest."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC record starts here")
    fields = dict(line.split(": ", 1) for line in lines)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    n_bytes = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page = lambda name: fields[name][len(PAGE) - 3 : -1] or None if name in fields else None
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != n_bytes or sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"), n_bytes, digest, payload


def _shared_payloads(pages: DataFrame) -> DataFrame:
    """The payloads that several pages have: digest, refers_to (the largest page_id)."""
    large = pages.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
    return large.agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes `pages` (page_id, url, html) to archives under `folder`; returns their INDEX.

    `folder` is a path or URI that all executors reach.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        task, number, archive, out = TaskContext.get(), 0, "", None
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                if out is None:
                    archive = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{number:04d}.warc.gz"
                    out = store.open_output_stream(f"{path}/{archive}", compression=None)
                record = pack_record(page_id, url, html.encode("utf-8", "surrogatepass"), digest, date, refers_to)
                rows.append((archive, out.tell(), len(record), url, digest))
                out.write(record)
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out, number = None, number + 1
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "url", "payload_digest"])
        if out is not None:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    few_texts_at_once(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    # Written first, so that Spark knows its size and moves the pages only if it is large.
    shared = saved(_shared_payloads(pages), "shared-payloads")
    other = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    pages = pages.join(shared, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", "digest", F.when(other, F.col("refers_to")).cast("string").alias("refers_to")
    )
    return saved(pages.mapInPandas(write, INDEX), "archive-index")


def _reads(index: DataFrame) -> DataFrame:
    """The byte ranges to read: archive, start, end, records (offset and length of each selected one)."""
    in_order = Window.partitionBy("archive").orderBy("offset")
    end = F.col("offset") + F.col("length")
    far = F.col("offset") - F.lag(end).over(in_order) > GAP_BYTES
    next_block = F.expr(f"offset div {READ_BYTES}") != F.lag(F.expr(f"offset div {READ_BYTES}")).over(in_order)
    opened = index.select("archive", "offset", "length", F.coalesce(far | next_block, F.lit(True)).cast("int").alias("opens"))
    ranges = opened.withColumn("range", F.sum("opens").over(in_order)).groupBy("archive", "range")
    return ranges.agg(F.min("offset").alias("start"), F.max(end).alias("end"), F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records (RECORD) that `index` selects from the archives in `folder`; a revisit has no payload of its own."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive, start, end, records in zip(batch["archive"], batch["start"], batch["end"], batch["records"]):
                with store.open_input_file(f"{path}/{archive}") as file:
                    content = file.read_at(end - start, start)
                rows = [unpack_record(content[r["offset"] - start : r["offset"] - start + r["length"]]) for r in records]
                rows = rows if payloads else [(*row[:-1], None) for row in rows]
                yield pd.DataFrame(rows, columns=names)

    names = [column.split()[0] for column in RECORD.split(", ")]
    # A range is a short row but a long read, so the ranges are dealt out by number, not by size.
    ranges = _reads(index).repartition(4 * index.sparkSession.sparkContext.defaultParallelism, "archive", "start")
    return ranges.mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to archives and read back: its payload's size and digest, and the page that holds it."""
    folder = new_run_dir(spark, "archives")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    found = read_archives(index, folder, payloads=False)
    return found.select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url",
    )
