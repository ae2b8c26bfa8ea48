"""Setting apart the rows whose key may be in a given set, without a shuffle of the rows.

The set is kept as bits, one for each of a fixed number of slots that keys hash to, so it
stays small enough for every task however many keys it has.  A row whose slot is not set
surely has none of the keys.  The others may have one: they are for an exact join or
aggregation to decide, which then moves few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26
SLOTS_PER_WORD = 64


def _word_and_bit(key_hash: Column) -> tuple[Column, Column]:
    slot = F.pmod(key_hash, F.lit(SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % SLOTS_PER_WORD).cast("int"))
    return F.floor(slot / SLOTS_PER_WORD), bit


def _slots(hashes: DataFrame) -> DataFrame:
    word, bit = _word_and_bit(F.col("key_hash"))
    return hashes.groupBy(word.alias("slot_word")).agg(F.bit_or(bit).alias("slot_bits"))


def slots_of(rows: DataFrame, key: str) -> DataFrame:
    """The slots of all keys in ``rows``."""
    return _slots(rows.select(F.xxhash64(key).alias("key_hash")))


def repeated_slots(rows: DataFrame, key: str) -> DataFrame:
    """The slots of the keys that stand in more than one row; null counts as a key."""
    hashes = rows.groupBy(F.xxhash64(key).alias("key_hash")).agg(F.count(F.lit(1)).alias("n"))
    return _slots(hashes.filter("n > 1"))


def _set(slots: DataFrame, key: str) -> Column:
    word, bit = _word_and_bit(F.xxhash64(key))
    return (word == slots["slot_word"]) & (slots["slot_bits"].bitwiseAND(bit) != 0)


def may_match(rows: DataFrame, slots: DataFrame, key: str) -> DataFrame:
    """The rows whose slot is set: all with a key of the set, and a few others."""
    return rows.join(F.broadcast(slots), _set(slots, key), "left_semi")


def surely_apart(rows: DataFrame, slots: DataFrame, key: str) -> DataFrame:
    """The rest of ``rows``: none has a key of the set."""
    return rows.join(F.broadcast(slots), _set(slots, key), "left_anti")
