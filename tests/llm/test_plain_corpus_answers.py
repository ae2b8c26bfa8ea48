"""Corpus operators against plain Python answers over made-up texts, and the whole pipeline from tables to sequences."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise
from unittest.mock import MagicMock

import corpus_pipeline
import pyarrow as pa
import xxhash
from conftest import prose
from pyspark.sql import functions as F

from trackside.llm import decontamination, host_rules, language_model, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MARKS = [" ", " ", " ", " ", "\n", "\t ", ", ", ". ", " ", "\n\n", " # ", "|"]
WORDS = ["a", "B", "cc", "É", "é", "x1", "中", "don't", "A"]


def odd_texts(seed: int, n: int, longest: int = 60) -> list[str | None]:
    """Few words, often repeated, between many kinds of marks."""
    rng = random.Random(seed)
    return [None, "", " \n", *["".join(rng.choice(WORDS) + rng.choice(MARKS) for _ in range(rng.randint(1, longest))) for _ in range(n)]]


def blank_separated(text: str | None) -> list[str]:
    return [word for word in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if word]


def test_passages_equal_a_search_at_every_place(spark, table):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    texts = odd_texts(1, 80)
    # Items of three and of more words, some cut from the documents.
    items = {i: text for i, text in enumerate([None, "", "a b cc", "x1 中 é", *[text[5:45] for text in texts[10:30]]])}
    found = decontamination.find_passages(table(*enumerate(texts)), spark.createDataFrame(list(items.items()), "item_id long, text string"), size=5)
    n_hit = 0
    for row in found.collect():
        words, hit, its_items = words_of(texts[row.doc_id]), set(), set()
        for item, text in items.items():
            item_words = words_of(text)
            for start in range(max(len(item_words) - 4, 1) if item_words else 0):
                window = item_words[start : start + 5]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        its_items.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(its_items))
        n_hit += len(hit)
    assert n_hit > 100


def test_fingerprints_count_every_bit(table):
    texts = odd_texts(2, 60)
    prints = table(*enumerate(texts)).select("doc_id", near_duplicates.simhash(F.col("text")).alias("print")).collect()
    for row in prints:
        words = blank_separated(texts[row.doc_id])
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
        assert row["print"] % 2**64 == expected


def test_base_scores_equal_word_counts(table):
    texts = odd_texts(3, 60)
    learned, tokens = texts[:40], lambda text: [*blank_separated(text), None]
    counts = Counter(token for text in learned for token in tokens(text))
    model = language_model.fit_language_model(table(*enumerate(learned)))
    n = sum(counts.values())
    assert (model.n_tokens, model.n_words) == (n, len(counts))
    for row in language_model.score_texts(table(*enumerate(texts)), model).collect():
        its_tokens = tokens(texts[row.doc_id])
        expected = sum(math.log10((counts[token] + 0.5) / (n + 0.5 * (len(counts) + 1))) for token in its_tokens)
        assert (row.n_tokens, row.n_known) == (len(its_tokens), sum(token in counts for token in its_tokens))
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)


def test_pairs_are_counted_in_one_row_for_each_part(table):
    texts = odd_texts(5, 300)
    expected = Counter(pair for text in texts for pair in pairwise([None, *blank_separated(text), None]))
    pairs = language_model.count_pairs(table(*enumerate(texts)), 3)
    assert sorted(row.part for row in pairs.collect()) == [0, 1, 2]
    for repeated in (True, False):
        found = [row.n for row in language_model.list_pairs(pairs, repeated).collect()]
        assert sorted(found) == sorted(n for n in expected.values() if (n > 1) == repeated)


def test_document_measures_equal_plain_counts():
    for text in odd_texts(4, 200):
        text = text or ""
        words = [word for word in re.split(r"[\x20\x09-\x0D]+", text) if word]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        measures = dict(zip(host_rules.MEASURES, host_rules.measure(text)))
        assert measures == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
        }


def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    passage, copied = prose(50, 30), prose(51, 300)
    secret = "password = Xy12Zw34Qr56"  # invented for this test
    texts = {i: prose(100 + i, 120) for i in range(60)}
    texts |= {i: f"{texts[i]} you worthless rotten fool" for i in range(20)}  # made up, labelled as toxic
    texts |= {60: copied, 61: copied, 62: f"{prose(52, 50)} {passage}", 63: f"{prose(53, 80)} {secret}", 64: None}
    documents = [(i, text, None, None, len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 20)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {*range(20, 60), 60, 63, 64}
    masked = corpus_pipeline.mask_secrets(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).filter("doc_id = 63").first()
    assert "Xy12Zw34Qr56" not in masked.text and texts[63].split(" password")[0] in masked.text and masked.n_chars == len(masked.text)
    for sequence in {piece.sequence_id for piece in pieces}:
        inside = sorted((piece.offset, piece.length) for piece in pieces if piece.sequence_id == sequence)
        assert [offset for offset, _ in inside] == [sum(length for _, length in inside[:i]) for i in range(len(inside))]


def test_counted_pairs_leave_a_task_part_by_part():
    texts = MagicMock()
    language_model.count_pairs(texts, 5)
    count = texts.select.return_value.mapInArrow.call_args.args[0]
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}" for i in range(200))]})
    found = [found.to_pylist() for found in count(iter([batch]))]
    assert [len(rows) for rows in found] == [1] * 5 and [rows[0]["part"] for rows in found] == [0, 1, 2, 3, 4]
