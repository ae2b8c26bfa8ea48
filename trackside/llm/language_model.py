"""A hierarchical Pitman-Yor language model over words, and its scores of whole texts.

Each word is the context of the words that directly follow it, and each context has
a restaurant in which its words sit at tables; the end of a text is the context of
first words.  Every table is one customer of the shared parent restaurant, which
knows all words, and its tables draw from all words evenly, with one more for words
never seen.  Restaurants grow in number and size with the corpus, so they are kept as
pairs (context, word) and a table of words, never as a whole in one place.

Most pairs occur once, and there are nearly as many as words in the corpus.  They are
dealt into parts by their hash, and each part travels and rests as arrays in a few rows.

Gibbs sweeps seat each pair's customers anew, drawn from their conditional
distribution given how all others sat after the sweep before.  So the pairs of one
sweep do not wait for each other.  A pair
seen once always has one table, so sweeps pass over the other pairs only.
Probabilities are averaged over the sampled seatings.

Scoring looks up the `FREQUENT` most frequent words and `FREQUENT_PAIRS` pairs in each
task, from tables of that bounded size.  Other words and pairs are sent to their part of
the model, and none of them is frequent enough to overload it.

Defined cases: a null or empty text is the end token alone; repeated documents are
scored once per row; without training documents every word is unknown, and all
probability lies there.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.seating import STRENGTH, draw_tables
from trackside.llm.tables import few_texts_at_once, fold, new_folder, read_table, saved, saved_in

FREQUENT = 500_000
FREQUENT_PAIRS = 1_500_000
#: Sweeps that are only to settle the seating, and sweeps whose seatings are averaged.
SETTLING, SAMPLES = 1, 2
#: Tokens whose pairs a task counts together, and bytes of text for each part of the pairs.
TOKENS_AT_ONCE = 3_000_000
BYTES_PER_PART = 8_000_000
#: Pairs are looked up in so many turns, each for its share of the parts, so that they are not all on disk at once.
TURNS = 3
#: Words are known by 64-bit hashes: polynomials over random values of their bytes.  The end of a text is the empty word.
END_KEY = 0
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**64 - 1, 256, np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Steps that are written and read back leave no shuffled data behind, which would fill the disks of long runs."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the factor, and of its inverse."""
    of = lambda factor: np.multiply.accumulate(np.array([1, *[factor] * (n - 1)], np.uint64))
    return of(FACTOR), of(pow(FACTOR, -1, 2**64))


def _hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hashes of the words that stand there in the bytes."""
    data = data[starts[0] : stops[-1]]
    powers, inverse = _powers(1 << len(data).bit_length())
    up_to = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=up_to[1:])
    found = (up_to[stops - starts[0]] - up_to[starts - starts[0]]) * inverse[starts - starts[0]]
    found = (found ^ found >> np.uint64(32)) * np.uint64(FACTOR)
    return found ^ found >> np.uint64(29)


def in_context(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts: key, key of the word before (the end token for first words), number of the text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    inside = IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # Texts follow each other without a space.
    filled = bounds[1:] > bounds[:-1]
    first[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    last[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    n_words = np.diff(np.searchsorted(starts, bounds))
    text = np.repeat(np.arange(len(texts)), n_words + 1)
    word = np.full(len(text), END_KEY, np.uint64)
    places = np.arange(len(starts)) + np.repeat(np.arange(len(texts)), n_words)
    for i in range(0, len(starts), 20_000):  # few enough for the processor's cache
        word[places[i : i + 20_000]] = _hashes(data, starts[i : i + 20_000], stops[i : i + 20_000])
    word = word.view(np.int64)
    # Every text ends with the end token, so that also stands before the next text.
    return word, np.concatenate((np.full(min(len(word), 1), END_KEY), word[:-1])), text


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One unsigned 64-bit key for each pair of keys: the context's with the word's, turned by 21 bits."""
    bits = word.view(np.uint64)
    return context.view(np.uint64) ^ (bits << np.uint64(21) | bits >> np.uint64(43))


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The parts that sorted pair keys belong to, and where these keys stand."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    found, starts = np.unique(part, return_index=True)
    for i, start, stop in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        yield i, slice(start, stop)


def packed(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, all their second bytes and so on, which compresses small and sorted ones well."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.array(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T, order="C").view(dtype).ravel()


PAIRS = "part int, words binary, context binary, word binary, n binary"


def _pair_rows(context: np.ndarray, word: np.ndarray, n: np.ndarray, parts: int) -> Iterator[dict]:
    """Pairs as a row for each part: the distinct words, and the places there of each pair's two; equal pairs become one."""
    keys = pair_keys(context, word)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    n, keys, order = np.add.reduceat(n[order], first), keys[first], order[first]
    for part, its in by_part(keys, parts):
        words, at = np.unique(np.concatenate((context[order[its]], word[order[its]])), return_inverse=True)
        at = at.astype("<u4")
        half = len(at) // 2
        yield {"part": part, "words": packed(words), "context": packed(at[:half]), "word": packed(at[half:]), "n": packed(n[its])}


def _pairs_in(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each row: the distinct words, the places there of contexts and words, and n."""
    for row in rows.to_pylist():
        yield unpacked(row["words"], "<i8"), unpacked(row["context"], "<u4"), unpacked(row["word"], "<u4"), unpacked(row["n"], "<i8")


def count_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """All pairs and how often each occurs, in one row for each part."""
    schema = pa.schema([("part", pa.int32()), *[(name, pa.binary()) for name in ("words", "context", "word", "n")]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            """Part by part, as Spark holds each batch in memory again."""
            context, word = (np.concatenate(keys) for keys in zip(*held))
            held.clear()
            for row in _pair_rows(context, word, np.ones(len(word), np.int64), parts):
                yield pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            word, context, _ = in_context(batch.column("text"))
            if len(word):
                held.append((context, word))
                size += len(word)
            if size > TOKENS_AT_ONCE:
                yield from counted()
                size = 0
        if held:
            yield from counted()

    def merge(rows: pa.Table) -> pa.Table:
        found = [(words[context], words[word], n) for words, context, word, n in _pairs_in(rows)]
        return pa.Table.from_pylist(list(_pair_rows(*[np.concatenate(values) for values in zip(*found)], parts)), schema)

    return texts.select("text").mapInArrow(count, PAIRS).groupBy("part").applyInArrow(merge, PAIRS)


def count_words(pairs: DataFrame) -> DataFrame:
    """By word: n, pairs that end with it (customers; once_before and twice_before: seen so often), and pairs that it begins."""
    names = ["n", "once_before", "twice_before", "customers", "once_after", "tables"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, context, word, n in _pairs_in(batch):
                total = lambda at, weights=None: np.bincount(at, weights, len(words)).astype(np.int64)
                found = [total(word, n), total(word, n == 1), total(word, n == 2), total(word), total(context, n == 1), total(context)]
                yield pa.RecordBatch.from_pydict({"word": words, **dict(zip(names, found))})

    found = pairs.mapInArrow(count, ", ".join(f"{name} long" for name in ("word", *names)))
    return found.groupBy("word").agg(*[F.sum(name).alias(name) for name in names])


def list_pairs(pairs: DataFrame, repeated: bool) -> DataFrame:
    """context, word, n: a row for each pair that occurs repeatedly, or for each other one."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, context, word, n in _pairs_in(batch):
                its = (n > 1) == repeated
                yield pa.RecordBatch.from_pydict({"context": words[context[its]], "word": words[word[its]], "n": n[its]})

    return pairs.mapInArrow(listed, "context long, word long, n long")


def _entries(words: np.ndarray, word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words and contexts of consecutive tokens stand in the sorted words (-1: nowhere), and whether both do."""
    at = lambda wanted: np.where(*(lambda place, found: (found, place, -1))(*_at(words, wanted)))
    i = at(word)
    # The word before each has just been looked up, but for the first.
    u = np.append(at(context[:1]), i[:-1])
    return i, u, (i >= 0) & (u >= 0)


MASSES = "part int, keys binary, mass binary"


def pack_masses(pairs: DataFrame, repeated: DataFrame, of_single: float, parts: int, folder: str) -> DataFrame:
    """Keys and masses of all pairs: of `repeated` ones (context, word, mass; kept in `folder`), and of those in `pairs` that occur once."""

    def rows(keys: np.ndarray, mass: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys)
        keys, mass = keys[order], mass[order].astype("<f4")
        found = [(part, packed(keys[its]), packed(mass[its])) for part, its in by_part(keys, parts)]
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), (pa.int32(), pa.binary(), pa.binary()))], names=["part", "keys", "mass"])

    def of_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                context, word, mass = (batch.column(name).to_numpy() for name in ("context", "word", "mass"))
                yield rows(pair_keys(context, word), mass)

    def of_singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, context, word, n in _pairs_in(batch):
                if (n == 1).any():
                    keys = pair_keys(words[context[n == 1]], words[word[n == 1]])
                    yield rows(keys, np.full(len(keys), of_single))

    kept = saved_in(repeated.select("context", "word", "mass").mapInArrow(of_repeated, MASSES), folder)
    return pairs.mapInArrow(of_singles, MASSES).unionByName(kept)


ENTRIES = "part int, words binary, n binary, parents binary, to_parent binary"


def pack_words(words: DataFrame, parts: int) -> DataFrame:
    """The table of words by part, as arrays."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), *[(name, pa.binary()) for name in ("words", "n", "parents", "to_parent")]])
        for batch in batches:
            keys = batch.column("word").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, n = keys[order], batch.column("n").to_numpy()[order]
            parents, to_parent = (np.asarray(batch.column(name).flatten(), "<f4").reshape(-1, SAMPLES)[order] for name in ("parents", "to_parent"))
            yield pa.RecordBatch.from_pylist([
                {"part": part, "words": packed(keys[its]), "n": packed(n[its]), "parents": parents[its].tobytes(), "to_parent": to_parent[its].tobytes()}
                for part, its in by_part(keys, parts)
            ], schema)

    return words.mapInArrow(pack, ENTRIES)


def masses_of(wanted: np.ndarray, entries: pa.Table) -> np.ndarray:
    """The mass of each wanted pair key, by the rows of its part; pairs never seen have none."""
    if not len(entries):
        return np.zeros(len(wanted))
    keys = np.concatenate([unpacked(data, "<u8") for data in entries.column("keys").to_pylist()])
    mass = np.concatenate([unpacked(data, "<f4") for data in entries.column("mass").to_pylist()])
    order = np.argsort(keys)
    at, found = _at(keys[order], wanted)
    return np.where(found, mass[order][at], 0).astype(float)


@dataclass
class Parent:
    """Sizes of the parent restaurant."""

    words: int
    discount: float
    customers: int
    tables: int

    def probability(self, customers, tables):
        """The parent's probability of words with so many customers and tables there; new tables serve all words evenly."""
        even = (STRENGTH + self.discount * self.tables) / (self.words + 1)
        return (customers - self.discount * tables + even) / (STRENGTH + self.customers)


def reseated(rows: DataFrame, customers: str, discount: float, number: int) -> DataFrame:
    """`rows` with new `seats`: the tables that so many customers take, given tables of `others` and the `chance` in the parent."""
    names = [name for name in rows.columns if name not in ("seats", "others", "chance")]

    def reseat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                random = np.random.default_rng([number, batch.column("word")[0].as_py() & (2**63 - 1)])
                taken = draw_tables(*[batch.column(name).to_numpy() for name in (customers, "others", "chance")], discount, random)
                yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names], pa.array(taken, pa.int64())], names=[*names, "seats"])

    schema = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in names)
    return rows.mapInArrow(reseat, f"{schema}, seats long")


@dataclass
class LanguageModel:
    """What was learned, for any number of contexts.

    pairs: context, word, n, mass (customers less discounts).
    repeated: those of them that occur repeatedly.
    masses: all of them as arrays of pair keys and masses in each of so many `parts`.
    words: word, n (also its customers as a context), parents (probability in the parent) and
    to_parent (weight of the parent's probabilities in its own restaurant), both for each sample.
    """

    pairs: DataFrame
    repeated: DataFrame
    masses: DataFrame
    parts: int
    words: DataFrame
    n_tokens: int
    n_words: int
    #: By sample: the parent's probability of an unseen word.
    unseen: list[float]


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Learns from the column `text`."""
    few_texts_at_once(texts.sparkSession)
    parts = 8 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_PART
    pairs = saved(count_pairs(texts, parts), "pair-counts")
    # Each word is followed by another or the end, and the end by first words: all words are contexts.
    # Each sweep reads the seating of the one before and replaces that of the one before it.
    seatings, sizes = ([new_folder(texts.sparkSession, name) for _ in range(2)] for name in ("seating", "words"))
    words = saved_in(count_words(pairs).withColumn("seats", F.lit(1).cast("long")), sizes[1])
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    n_tokens, n_words, customers, a, b, once, twice = words.agg(
        total("n"), F.count(F.lit(1)), total("customers"), F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2),
        total("once_before"), total("twice_before"),
    ).first()
    # Discounts by how many counts are one and two, in the contexts and in the parent.
    discount = lambda one, two: min(max(one / max(one + 2 * two, 1), 0.1), 0.95)
    own_discount = discount(once, twice)
    parent = Parent(n_words, discount(a, b), customers, n_words)

    # Texts are no longer handled, and seatings are drawn for many narrow rows at once.
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50000")
    one = F.lit(1).cast("long")
    many = list_pairs(pairs, repeated=True).select("context", "word", "n", F.lit(0).cast("long").alias("sampled"), one.alias("seats"))
    samples, unseen = [], []
    for number in range(SETTLING + SAMPLES):
        of_context = words.select(F.col("word").alias("context"), "tables")
        of_word = words.select("word", parent.probability(F.col("customers"), F.col("seats")).alias("chance"))
        others = (F.col("tables") - F.col("seats")).cast("double").alias("others")
        rows = many.join(of_context, "context").join(of_word, "word").select("context", "word", "n", "sampled", others, "chance")
        sampled = F.col("sampled") + (F.col("seats") if number >= SETTLING else F.lit(0))
        drawn = reseated(rows, "n", own_discount, number).withColumn("sampled", sampled)
        many = saved_in(drawn, seatings[number % 2])
        as_context = many.groupBy(F.col("context").alias("word")).agg(F.sum("seats").alias("more_after"))
        as_word = many.groupBy("word").agg(F.sum("seats").alias("more_before"))
        total = lambda once, more: (F.col(once) + F.coalesce(more, F.lit(0))).cast("long")
        sized = words.join(as_context, "word", "left").join(as_word, "word", "left").select(
            "word", "n", "once_before", "once_after", total("once_before", "more_before").alias("customers"),
            total("once_after", "more_after").alias("tables"), *[name for sample in samples for name in sample],
            (F.lit(parent.tables) - F.col("seats")).cast("double").alias("others"), F.lit(1 / (n_words + 1)).alias("chance"),
        )
        words = saved_in(reseated(sized, "customers", parent.discount, number), sizes[number % 2])
        parent = Parent(n_words, parent.discount, *words.agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in ("customers", "seats")]).first())
        if number >= SETTLING:
            samples.append((f"parent_{number}", f"to_parent_{number}"))
            words = words.withColumn(samples[-1][0], parent.probability(F.col("customers"), F.col("seats"))).withColumn(
                samples[-1][1], (STRENGTH + own_discount * F.col("tables")) / (STRENGTH + F.col("n"))
            )
            unseen.append(parent.probability(0, 0))
    mass = lambda tables: (F.col("n") - own_discount * tables).alias("mass")
    many = many.select("context", "word", "n", mass(F.col("sampled") / SAMPLES))
    learned = many.unionByName(list_pairs(pairs, repeated=False).select("context", "word", "n", mass(F.lit(1.0))))
    parents, to_parent = (F.array(*[sample[i] for sample in samples]) for i in (0, 1))
    words = words.select("word", "n", parents.alias("parents"), to_parent.alias("to_parent"))
    spare = (SETTLING + SAMPLES) % 2
    masses = pack_masses(pairs, many, 1 - own_discount, parts, seatings[spare])
    return LanguageModel(learned, many, masses, parts, saved_in(words, sizes[spare]), n_tokens, n_words, unseen)


def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted keys, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


#: What is known of each text of a batch.
SUMS = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("text_hash", "<i8"), ("texts", "<i8"), ("n_tokens", "<i8"), ("n_known", "<i8"), ("base", "<f8"), ("score", "<f8")])
#: A token whose word, context or both are still sought, with what is known of them.
SOUGHT = np.dtype([
    ("text", "<u4"), ("key", "<u8"), ("no_word", "?"), ("no_context", "?"), ("word", "<i8"), ("context", "<i8"),
    ("seen", "<i8"), ("customers", "<i8"), ("parents", "<f4", (SAMPLES,)), ("to_parent", "<f4", (SAMPLES,)),
])
#: A token whose pair is sought.  Only those that were rare have not been counted yet.
TOKEN = np.dtype([("text", "<u4"), ("key", "<u8"), ("rest", "<f4"), ("rare", "?"), ("seen", "<i8"), ("customers", "<i8")])
#: What the tokens of one part add to the sums of a text.
ADDED = np.dtype([("text", "<u4"), ("n_known", "<i8"), ("base", "<f8"), ("score", "<f8")])
ROWS = "part int, batch long, sums binary, sought binary, tokens binary, added binary"
TEXT_SUMS = "doc_id long, text_hash long, texts long, n_tokens long, n_known long, base double, score double"


def _rows(rows: list[dict]) -> pa.Table:
    names = ("sums", "sought", "tokens", "added")
    return pa.Table.from_pylist(rows, pa.schema([("part", pa.int32()), ("batch", pa.int64()), *[(name, pa.binary()) for name in names]]))


def _dealt(name: str, batch: int, tokens: np.ndarray, keys: np.ndarray, parts: int, turn: int | None = None) -> list[dict]:
    """Tokens of a batch as a row for each part that their keys belong to and that has its turn."""
    order = np.argsort(keys)
    tokens = tokens[order]
    return [{"part": part, "batch": batch, name: packed(tokens[its])} for part, its in by_part(keys[order], parts) if turn in (None, part % TURNS)]


def _sought_key(tokens: np.ndarray) -> np.ndarray:
    """Words are sought first."""
    return np.where(tokens["no_word"], tokens["word"], tokens["context"]).view(np.uint64)


def _sums(batch: pa.RecordBatch) -> np.ndarray:
    sums, ids = np.zeros(len(batch), SUMS), batch.column("doc_id")
    sums["doc_id"], sums["has_id"], sums["text_hash"] = ids.fill_null(0), ids.is_valid(), batch.column("text_hash")
    return sums


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, base_score (of single words), score; both are log10 probabilities."""
    spark = documents.sparkSession
    listed = saved(model.words.orderBy(F.desc("n"), "word").limit(FREQUENT), "frequent-words").toArrow().sort_by("word").combine_chunks()
    whole = lambda table, name: table[name].combine_chunks()
    samples = lambda name: np.asarray(whole(listed, name).flatten(), np.float32).reshape(-1, SAMPLES)
    # Written before it is collected, so that executors and not the driver sort the pairs.
    top = model.repeated.orderBy(F.desc("n"), "context", "word").limit(FREQUENT_PAIRS).select("context", "word", "mass")
    top = saved(top, "frequent-pairs").toArrow()
    keys = pair_keys(*[np.asarray(whole(top, name), np.int64) for name in ("context", "word")])
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((
        np.asarray(whole(listed, "word"), np.int64), np.asarray(whole(listed, "n"), np.int64), samples("parents"), samples("to_parent"),
        keys[order], np.asarray(whole(top, "mass"), np.float32)[order],
    ))
    smoothed = model.n_tokens + 0.5 * (model.n_words + 1)
    parts, unseen = model.parts, model.unseen
    # All words that are not listed are among these.
    least = F.lit(int(np.min(whole(listed, "n"), initial=2**62)))
    words = saved(pack_words(model.words.filter(F.col("n") <= least), parts), "rare-words")
    few_texts_at_once(spark)

    def look_up(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        """For each batch of texts a row of their sums, and one for each part in turn that has pairs of frequent words to look up."""
        words, counts, parents, to_parent, pairs, mass = shared.value
        for number, batch in enumerate(batches):
            number += TaskContext.get().partitionId() << 32
            word, context, text = in_context(batch.column("text"))
            i, u, listed = _entries(words, word, context)
            i, u, keys, of = i[listed], u[listed], pair_keys(context[listed], word[listed]), text[listed]
            weight = STRENGTH + counts[u]
            rest = (parents[i] * to_parent[u]).mean(axis=1) * weight
            pair, has_pair = _at(pairs, keys)
            sums = _sums(batch)
            if turn == 0:  # the other turns only add what they look up
                score = -np.log10(weight)
                score[has_pair] += np.log10(mass[pair[has_pair]] + rest[has_pair])
                sums["texts"], sums["n_tokens"], sums["n_known"] = 1, np.bincount(text, minlength=len(batch)), np.bincount(of, minlength=len(batch))
                sums["base"] = np.bincount(of, np.log10((counts[i] + 0.5) / smoothed), len(batch))
                sums["score"] = np.bincount(of, score, len(batch))
            tokens = np.zeros(np.count_nonzero(~has_pair), TOKEN)
            tokens["text"], tokens["key"], tokens["rest"] = of[~has_pair], keys[~has_pair], rest[~has_pair]
            part, number = number % (parts // TURNS) * TURNS + turn, number * (TURNS + 1) + turn
            yield from _rows([{"part": part, "batch": number, "sums": sums.tobytes()}, *_dealt("tokens", number, tokens, tokens["key"], parts, turn)]).to_batches()

    def look_up_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same for tokens that are rare or follow a rare one, whose rare words are to be looked up first."""
        words, counts, parents, to_parent, *_ = shared.value
        for number, batch in enumerate(batches):
            number += TaskContext.get().partitionId() << 32
            word, context, text = in_context(batch.column("text"))
            i, u, listed = _entries(words, word, context)
            i, u, word, context, text = i[~listed], u[~listed], word[~listed], context[~listed], text[~listed]
            tokens = np.zeros(len(word), SOUGHT)
            tokens["text"], tokens["key"], tokens["no_word"], tokens["no_context"] = text, pair_keys(context, word), i < 0, u < 0
            tokens["word"][i < 0], tokens["context"][u < 0] = word[i < 0], context[u < 0]
            tokens["seen"][i >= 0], tokens["parents"][i >= 0] = counts[i[i >= 0]], parents[i[i >= 0]]
            tokens["customers"][u >= 0], tokens["to_parent"][u >= 0] = counts[u[u >= 0]], to_parent[u[u >= 0]]
            part, number = number % parts, number * (TURNS + 1) + TURNS
            yield from _rows([{"part": part, "batch": number, "sums": _sums(batch).tobytes()}, *_dealt("sought", number, tokens, _sought_key(tokens), parts)]).to_batches()

    def enter(rows: pa.Table, entries: pa.Table) -> pa.Table:
        """Gives tokens the entry of the word that they seek; they then seek their context or pair."""
        entries = entries.to_pylist()
        join = lambda name, read, empty: np.concatenate([empty, *[read(entry[name]) for entry in entries]])
        keys = join("words", lambda data: unpacked(data, "<i8"), np.zeros(0, np.int64))
        order = np.argsort(keys)
        keys, n = keys[order], join("n", lambda data: unpacked(data, "<i8"), np.zeros(0, np.int64))[order]
        samples = lambda name: join(name, lambda data: np.frombuffer(data, "<f4").reshape(-1, SAMPLES), np.zeros((0, SAMPLES), "<f4"))[order]
        parents, to_parent = samples("parents"), samples("to_parent")
        found = []
        for row in rows.to_pylist():
            if row["sought"] is None:
                found.append(row)
                continue
            tokens = unpacked(row["sought"], SOUGHT)
            at, has_entry = _at(keys, _sought_key(tokens).view(np.int64))
            as_word = tokens["no_word"].copy()
            # A word never seen has the parent's rest, and a context never seen leaves all to the parent.
            for its, count, name, values, other in ((as_word, "seen", "parents", parents, unseen), (~as_word, "customers", "to_parent", to_parent, 1)):
                tokens[name][its] = other
                tokens[count][its & has_entry], tokens[name][its & has_entry] = n[at[its & has_entry]], values[at[its & has_entry]]
            tokens["no_word"], tokens["no_context"] = False, tokens["no_context"] & as_word
            again, tokens = tokens[tokens["no_context"]], tokens[~tokens["no_context"]]
            ready = np.zeros(len(tokens), TOKEN)
            for name in ("text", "key", "seen", "customers"):
                ready[name] = tokens[name]
            ready["rare"], ready["rest"] = True, (tokens["parents"] * tokens["to_parent"]).mean(axis=1) * (STRENGTH + tokens["customers"])
            found += _dealt("sought", row["batch"], again, _sought_key(again), parts) + _dealt("tokens", row["batch"], ready, ready["key"], parts)
        return _rows(found)

    def find(rows: pa.Table, entries: pa.Table) -> pa.Table:
        """What the pairs of this part add to the sums of each text."""
        rows = rows.to_pylist()
        found = [row for row in rows if row["tokens"] is None]
        asked = [(row["batch"], unpacked(row["tokens"], TOKEN)) for row in rows if row["tokens"] is not None]
        if asked:
            masses = np.split(masses_of(np.concatenate([tokens["key"] for _, tokens in asked]), entries), np.cumsum([len(tokens) for _, tokens in asked])[:-1])
            for (batch, tokens), mass in zip(asked, masses):
                text, of = np.unique(tokens["text"], return_inverse=True)
                added = np.zeros(len(text), ADDED)
                added["text"], added["n_known"] = text, np.bincount(of, tokens["seen"] > 0)
                added["base"] = np.bincount(of, np.where(tokens["rare"], np.log10((tokens["seen"] + 0.5) / smoothed), 0))
                added["score"] = np.bincount(of, np.log10(mass + tokens["rest"]) - np.log10(STRENGTH + tokens["customers"]))
                found.append({"batch": batch, "added": packed(added)})
        return _rows(found)

    def add_up(rows: pa.Table) -> pa.Table:
        """The sums of each text of a batch."""
        rows = rows.to_pylist()
        (sums,) = [np.frombuffer(row["sums"], SUMS).copy() for row in rows if row["sums"] is not None]
        for row in rows:
            if row["added"] is not None:
                added = unpacked(row["added"], ADDED)
                for name in ("n_known", "base", "score"):
                    sums[name][added["text"]] += added[name]
        names = [name for name in SUMS.names if name not in ("doc_id", "has_id")]
        return pa.table({"doc_id": pa.array(sums["doc_id"], mask=~sums["has_id"]), **{name: np.ascontiguousarray(sums[name]) for name in names}})

    # Texts are split twice, which costs less than to carry all tokens through the steps that only rare ones need.
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    entered = lambda rows: rows.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(enter, ROWS)
    rare = saved(entered(texts.mapInArrow(look_up_rare, ROWS)), "rare-tokens")
    # Rare words after rare words take a second step.
    rare = rare.filter("sought is null").unionByName(entered(rare.filter("sought is not null")))
    found = []
    for turn in range(TURNS):
        in_turn = F.col("part") % TURNS == turn
        rows = texts.mapInArrow(partial(look_up, turn=turn), ROWS).unionByName(rare.filter(in_turn))
        looked_up = rows.groupBy("part").cogroup(model.masses.filter(in_turn).groupBy("part")).applyInArrow(find, ROWS)
        found.append(saved(looked_up, "text-sums"))
    per_text = reduce(DataFrame.unionByName, found).groupBy("batch").applyInArrow(add_up, TEXT_SUMS).groupBy("doc_id", "text_hash").agg(
        F.sum("texts").alias("rows"), *[F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base", "score")]
    )
    # Equal rows have been summed together.
    each = lambda name: (F.col(name) / F.col("rows")).alias(name)
    return per_text.select(
        "doc_id", each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        each("base").alias("base_score"), each("score"), F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))).alias("row"),
    ).drop("row")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, by a model that a fifth of the documents (`held_out`) is kept from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out: Column = fold("doc_id", 5) == 1
    with dropping_shuffles(spark):
        model = fit_language_model(documents.filter(~held_out))
        scores = score_texts(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
