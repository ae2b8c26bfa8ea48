"""SimHash near-duplicates, linked by covering locality-sensitive hashing.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it set.  Fingerprints at most `RADIUS` bits apart are
linked, and linked documents form a component.

The links come from 15 tables.  Each bit position carries one of the 15
non-zero vectors of four bits, and table v keeps the positions whose vector is
orthogonal to v.  Any three positions span at most three dimensions, so some v
is orthogonal to all of them: two fingerprints that differ there are equal on
what table v keeps.  No link within the radius is missed.

Only distinct fingerprints enter the tables, so exact copies cost nothing.  A
table's bucket with few fingerprints is compared directly.  One with many is
never compared pair by pair: each of its fingerprints is joined to the points
around it instead.  Two fingerprints are within three bits exactly if a point
lies at most two bits from one and one bit from the other, and all that meet at
such a point belong to one component.

Defined cases: a null or blank text has fingerprint zero and is linked like any
other; repeated documents and ids are linked by their texts; a component's id is
its smallest document id, null where none of its documents has one; other columns
are ignored.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.components import component_roots
from trackside.llm.tables import read_table, saved, text_function

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
#: Fingerprints of one bucket that are compared directly.
DIRECT_BUCKET = 256


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero without words.

    Words are separated by ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[start:end], 42) for start, end in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for block in range(0, len(hashes), 65_536):
        octets = hashes[block : block + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text."""
    return text_function(lambda whole: fingerprint(whole, size), "long")(text)


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """2^(radius + 1) - 1 masks; any `radius` bit positions are all absent from at least one."""
    vectors = 2 ** (radius + 1)
    of_position = [1 + position % (vectors - 1) for position in range(bits)]
    return [
        sum(1 << i for i, vector in enumerate(of_position) if (vector & v).bit_count() % 2) for v in range(1, vectors)
    ]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _around(prints: DataFrame, most: int) -> DataFrame:
    """The points at most `most` (1 or 2) bits from each fingerprint: point, print."""
    flip = lambda name: F.when(F.col(name) < BITS, F.expr(f"shiftleft(1L, {name})")).otherwise(F.lit(0).cast("long"))
    first = prints.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(BITS))))
    if most == 1:
        return first.select(F.col("print").bitwiseXOR(flip("i")).alias("point"), "print")
    # Position 64 flips nothing: (64, 64) is the fingerprint itself, (i, 64) one bit from it.
    others = F.when(F.col("i") == BITS, F.array(F.lit(BITS))).otherwise(F.sequence(F.col("i") + 1, F.lit(BITS)))
    second = first.withColumn("j", F.explode(others))
    return second.select(F.col("print").bitwiseXOR(flip("i")).bitwiseXOR(flip("j")).alias("point"), "print")


def fingerprint_links(prints: DataFrame, direct_bucket: int = DIRECT_BUCKET) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (`print`) within `RADIUS` bits of each other.

    Every pair within the radius is connected, by a link of its own or through
    the point at which a large bucket's fingerprints meet.
    """
    kept = F.array([F.col("print").bitwiseAND(F.lit(_signed(mask))) for mask in covering_masks()])
    entries = prints.select("print", F.posexplode(kept).alias("table", "bucket"))
    sizes = entries.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = entries.join(sizes, ["table", "bucket"])

    small = shared.filter(F.col("size") <= direct_bucket).groupBy("table", "bucket").agg(F.collect_list("print").alias("prints"))
    near = F.expr(f"filter(prints, b -> b > a and bit_count(a ^ b) <= {RADIUS})")
    direct = small.select("prints", F.explode("prints").alias("a")).select("a", F.explode(near).alias("b"))

    crowded = shared.filter(F.col("size") > direct_bucket).select("print").distinct()
    meeting = _around(crowded, 1).groupBy("point").agg(F.min("print").alias("b"))
    through = _around(crowded, 2).join(meeting, "point").select(F.col("print").alias("a"), "b").filter("a != b")
    return direct.unionByName(through).distinct()


def smallest_linked(prints: DataFrame, direct_bucket: int = DIRECT_BUCKET) -> DataFrame:
    """For each distinct fingerprint of `prints` (print, key): print, smallest (the least key in its component)."""
    distinct = prints.groupBy("print").agg(F.min("key").alias("first_key"))
    roots = component_roots(fingerprint_links(distinct.select("print"), direct_bucket))
    placed = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
    placed = placed.select("print", "first_key", F.coalesce("root", "print").alias("root"))
    return placed.join(placed.groupBy("root").agg(F.min("first_key").alias("smallest")), "root").select("print", "smallest")


def near_duplicate_components(
    documents: DataFrame, size: int = SHINGLE_WORDS, direct_bucket: int = DIRECT_BUCKET
) -> DataFrame:
    """Per document: doc_id, print (its fingerprint, signed), component_id."""
    prints = saved(documents.select("doc_id", simhash(F.col("text"), size).alias("print")), "fingerprints")
    named = smallest_linked(prints.select("print", F.col("doc_id").alias("key")), direct_bucket)
    return prints.join(named, "print").select("doc_id", "print", F.col("smallest").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Documents without an id come last.  Of different texts that share the id, the one
    with the smaller hash counts as smaller; of equal rows to keep, one stays.
    """
    order = [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("text")]
    prints = saved(documents.select(F.struct(*order).alias("key"), simhash(F.col("text")).alias("print")), "fingerprints")
    chosen = smallest_linked(prints).select(F.col("smallest").alias("key")).distinct()
    kept = prints.join(chosen, "key").groupBy("key").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    # The documents may have columns of any name, so each side's are named through its own table.
    kept = saved(kept.select("key.id", "key.text", "repeated"), "kept-documents")
    own_id = F.coalesce(documents["doc_id"].cast("long"), F.lit(2**63 - 1))
    same = (own_id == kept["id"]) & (F.xxhash64(documents["text"]) == kept["text"])
    once = documents.join(kept, same & ~kept["repeated"], "left_semi")
    again = documents.join(kept, same & kept["repeated"], "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the fingerprint of its whole text and the smallest id it is linked to."""
    found = near_duplicate_components(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
