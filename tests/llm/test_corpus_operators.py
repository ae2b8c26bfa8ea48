"""The corpus operators against brute-force answers, round trips and held-out labels."""

from __future__ import annotations

import os
import re
import textwrap
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from conftest import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackside.llm import (
    cutting_stock,
    decontamination,
    host_rules,
    language_model,
    license_scan,
    license_texts,
    near_duplicates,
    packing,
    quality_model,
    secret_scan,
    token_store,
    toxicity,
)
from trackside.llm.lexicon_trie import LexiconTrie

VOCABULARIES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]
ODD_TEXTS = [None, "", " ", "a   b\n  c's  ", "one  <|endoftext|>two <|endoftext|>", "<|endoftext|", "\n\n a \n b", "É ẞ ΑΣ, x.,  z!?  \n ", "9_vİ. don't\nDON'T ÷x² _a_1\x85b e\u0301", prose(1, 9000)]


def test_passages_of_items(spark, table):
    item, short = prose(2, 12), "three short words"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (1, item)], "item_id long, text string")
    documents = table(
        (1, f"{prose(3, 40)} {item.upper()} {prose(4, 20)}"), (2, f"x {short} {short}"), (2, f"x {short} {short}"),
        (3, prose(5, 60)), (None, None), (4, ""), (5, " ".join(item.split()[:9])),
    )
    found = decontamination.find_passages(documents, benchmark).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=key) == [
        (1, 72, 12, ["1"]), (2, 7, 6, ["2"]), (2, 7, 6, ["2"]), (3, 60, 0, []), (4, 0, 0, []), (5, 9, 0, []), (None, 0, 0, []),
    ]
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert {row.doc_id for row in kept.collect()} == {3, 4, 5, None} and kept.columns == documents.columns
    assert decontamination.find_passages(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_passages(documents.limit(0), benchmark).count() == 0


def test_weak_credentials_need_their_other_part():
    key, address = "Ab1/" * 10, "https://files.example.com/x"  # invented
    spans = lambda text: [kind for kind, *_ in secret_scan.credential_spans(text)]
    assert spans(None) == spans("") == spans(f"see {address}") == spans(f"digest {key} only") == []
    assert spans(f"{address} with {key}") == ["endpoint", "key"]
    assert spans(f"{address} {prose(1, 200)} {key}") == []
    assert spans("user_id = someone, password = hunter22") == ["user", "assign"]
    assert spans("password=abc") == []
    assert secret_scan.masked("ä token: 'abcdef12' z") == "ä [secret]' z"


def test_near_duplicates_in_small_and_large_buckets(spark):
    assert all(
        any(not mask & flipped for mask in near_duplicates.covering_masks())
        for a in range(64) for b in range(a, 64) for flipped in [1 << a | 1 << b | 1 << (a * 7 + b) % 64]
    )
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 40)}
    for first in list(prints)[:12]:  # chains of neighbours one to four bits apart
        for n in (1, 2, 3, 3, 4):
            for bit in rng.choice(63, n, replace=False):
                first ^= 1 << int(bit)
            prints.add(first)
    nodes = sorted(prints)
    parent = {x: x for x in nodes}
    find = lambda x: x if parent[x] == x else find(parent[x])
    for a in nodes:
        for b in nodes:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                parent[find(a)] = find(b)
    groups = defaultdict(set)
    for x in nodes:
        groups[find(x)].add(x)
    expected = sorted(sorted(group) for group in groups.values() if len(group) > 1)
    frame = spark.createDataFrame([(x,) for x in nodes], "print long")
    for direct_bucket in (256, 1):
        found = defaultdict(list)
        for row in near_duplicates.component_roots(near_duplicates.fingerprint_links(frame, direct_bucket)).collect():
            found[row.root].append(row.node)
        assert sorted(sorted(group) for group in found.values()) == expected


def test_one_of_each_group_stays(table):
    text = prose(6, 300)
    documents = table((5, text), (3, text), (3, text), (7, prose(7, 300)), (8, None), (9, " "), (None, text))
    assert sorted(row.doc_id for row in near_duplicates.drop_near_duplicates(documents).collect()) == [3, 7, 8]
    assert near_duplicates.drop_near_duplicates(documents.limit(0)).count() == 0


def test_different_texts_without_own_ids_stay(spark):
    first, second, third = (prose(seed, 200) for seed in (11, 12, 13))
    rows = [(None, first, 1), (None, second, 2), (None, third, 3), (7, second, 4), (7, third + " x", 5), (7, prose(14, 200), 6), (7, prose(14, 200), 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept_id int").withColumns({"id": F.lit(1), "key": F.lit(1), "print": F.lit(1), "repeated": F.lit(True)})
    kept = near_duplicates.drop_near_duplicates(documents)
    assert sorted(row.kept_id for row in kept.collect()) == [1, 4, 5, 6] and kept.columns == documents.columns


def test_hosts_of_one_document_each(table):
    documents = table((1, prose(1, 80)), (2, "short"), (3, prose(3, 80)))
    judged = host_rules.judge_documents(documents, documents["doc_id"]).collect()
    assert {row.doc_id: row.kept for row in judged} == {1: True, 2: False, 3: True}


def test_token_files_round_trip(spark, table):
    documents = table(*enumerate(ODD_TEXTS), (None, "no id"))
    files = token_store.write_token_files(documents, VOCABULARIES[0], file_ids=5)
    tokenizer = Tokenizer.from_file(VOCABULARIES[0])
    start = 0
    stored = sorted(token_store.read_documents(files).collect(), key=lambda row: row.start)
    for row, text in zip(stored, ["no id", *ODD_TEXTS], strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_store.read_documents(token_store.write_token_files(documents.limit(0), VOCABULARIES[0])).count() == 0


def test_single_boundaries_are_selected():
    values = np.cumsum(np.random.default_rng(1).integers(1, 900, 1000))
    boundaries = token_store.Boundaries(*token_store.Boundaries.encode(values))
    assert [boundaries[i] for i in range(1000)] == boundaries.all(1000).tolist() == values.tolist()


def test_document_ids_take_few_bits_each(spark, table):
    doc_ids = np.cumsum(np.random.default_rng(1).integers(0, 9, 1000)) - 700
    content = token_store.write_file(doc_ids.tolist(), [b"\x01\x00"] * 1000, 2)
    stored = token_store.TokenFile(content)
    assert [stored.doc_id(i) for i in range(1000)] == [doc_id for doc_id, _, _ in stored] == doc_ids.tolist()
    assert len(content) < 1000 * 2 + 1000 + 200  # 8 bits for a document's id and end together
    far_apart = [-(2**63) + 1, -5, 0, 0, 2**63 - 1]
    files = token_store.write_token_files(table(*[(doc_id, "x") for doc_id in far_apart], (None, "x")), VOCABULARIES[0])
    found = sorted(token_store.read_documents(files).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, *far_apart]


def test_packing_places_every_id_once(table):
    documents = table(*enumerate(ODD_TEXTS * 3), (None, "x"))
    rows = packing.pack_documents(documents, VOCABULARIES[1], keep_ids=True).collect()
    assert all(len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32 for row in rows)
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= packing.SEQUENCE
    tokenizer = Tokenizer.from_file(VOCABULARIES[1])
    expected = sum(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for text in [*ODD_TEXTS * 3, "x"])
    assert sum(row.length for row in rows) == expected
    assert packing.pack_documents(documents.limit(0), VOCABULARIES[1]).count() == 0


def test_cutting_plan_is_near_the_bound():
    counts = np.random.default_rng(2).integers(1, 90, 60)
    sizes = np.arange(3, 63)
    plan = cutting_stock.cutting_plan(sizes, counts, 64)
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert (sum(pattern * bins for pattern, bins in plan) >= counts).all()
    assert sum(bins for _, bins in plan) <= 1.05 * cutting_stock.fewest_bins(sizes, counts, 64)[1].sum() + 2


def test_lexicon_finds_one_wrong_letter():
    trie = LexiconTrie({"rotten": 2.0, "bad": 1.0, "vile*": 3.0})
    assert [trie.match(word) for word in ("rotten", "roten", "rottten", "rotton", "vileness", "bad")] == [
        (2.0, 0), (2.0, 1), (2.0, 1), (2.0, 1), (3.0, 0), (1.0, 0),
    ]
    assert [trie.match(word) for word in ("rtten", "bat", "vilness", "roton", "", "rottener")] == [(2.0, 1), None, None, None, None, None]


def test_lexicon_finds_swapped_letters_and_keeps_exact_entries():
    trie = LexiconTrie({"rotten": 2.0, "idiot": 1.0, "scum": 1.0, "scummy": 3.0, "crown": 0.0}, exact=frozenset({"crown"}))
    assert [trie.match(word) for word in ("ortten", "idoit", "rottne", "crown", "scumym")] == [(2.0, 1), (1.0, 1), (2.0, 1), (0.0, 0), (3.0, 1)]
    assert [trie.match(word) for word in ("crow", "scun", "idtoi", "ottenr")] == [None] * 4


def test_misspelled_terms_are_found_and_ordinary_words_are_not(spark, table):
    # Made-up insults and misspellings; no labelled document has a misspelled one.
    terms, ordinary = ["idiot", "stupid", "worthless", "pathetic", "clown"], ["crown", "path", "stupor", "idiom"]
    rows = [(i, f"{prose(i, 40)} {terms[i % 5] if i % 3 == 0 else ordinary[i % 4]} {prose(-i, 9)}") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(*rows), labels)
    score = lambda word: model.score(f"{prose(900, 40)} {word} {prose(901, 9)}")
    assert all(score(word) >= toxicity.TOXIC_FROM for word in [*terms, "idoit", "stpuid", "wrothless", "pthetic", "clwon"])
    assert all(score(word) < toxicity.TOXIC_FROM for word in [*ordinary, "pathology", "worthy"])


def test_toxicity_and_quality_on_held_out_labels(spark, table):
    rows = [(i, f"{prose(i, 60)}{' you rotten wretch' * (i % 3 == 0)} {prose(-i, 9)}{' ## $$ ##' * 9 * (i % 4 == 0)}") for i in range(240)]
    documents = table(*rows)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 4 > 0)) for i in range(160)] + [(None, 1, None)], "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(documents, labels)
    assert all((model.score(text) >= 0.3) == (i % 3 == 0) for i, text in rows[160:])
    assert model.score(None) < 0.3
    nothing = toxicity.fit_toxicity(documents, labels.limit(0))
    assert nothing.score("rotten") < 0.01
    measured = documents.select("doc_id", toxicity.text_function(quality_model.statistics, "array<double>")(documents["text"]).alias("statistics"))
    score = quality_model.fit_quality(measured.join(labels, "doc_id").filter("quality is not null"))
    assert all((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in measured.filter("doc_id >= 160").select("doc_id", score.alias("score")).collect())


def test_language_model_probabilities_add_up(spark, table):
    texts = ["a b a c", "a b", "c a b a", None, "a b a c"]
    documents = table(*enumerate(texts))
    model = language_model.fit_language_model(documents)
    words = {row.word: row for row in model.words.collect()}
    pairs = model.pairs.collect()
    parents = np.array([row.parents for row in words.values()]).sum(axis=0) + model.unseen
    assert {row.context for row in pairs} == set(words) and len(words) == 4
    for context, row in words.items():
        own = sum(pair.mass for pair in pairs if pair.context == context) / (language_model.STRENGTH + row.n)
        assert abs(own + (np.array(row.to_parent) * parents).mean() - 1) < 1e-9
    scores = {row.doc_id: row for row in language_model.score_texts(documents, model).collect()}
    assert [scores[i].n_tokens for i in range(5)] == [5, 3, 5, 1, 5] and scores[0].score == scores[4].score
    unknown = language_model.score_texts(table((1, "zz zz")), model).first()
    assert (unknown.n_tokens, unknown.n_known) == (3, 1) and unknown.score < 0
    frequent = language_model.FREQUENT, language_model.FREQUENT_PAIRS
    language_model.FREQUENT = language_model.FREQUENT_PAIRS = 1  # nearly all words take the join
    try:
        joined = {row.doc_id: row.score for row in language_model.score_texts(documents, model).collect()}
    finally:
        language_model.FREQUENT, language_model.FREQUENT_PAIRS = frequent
    assert all(abs(joined[i] - scores[i].score) < 1e-5 for i in range(5))


def test_every_preceding_word_is_a_context(table):
    # Made-up pairs: each of 200 words is always followed by its own partner.
    texts = [" ".join(f"a{(i * 7 + j) % 200} b{(i * 7 + j) % 200}" for j in range(20)) for i in range(200)]
    model = language_model.fit_language_model(table(*enumerate(texts)))
    usual, other = (" ".join(f"a{i} b{(i + shift) % 200}" for i in range(0, 200, 9)) for shift in (0, 50))
    scores = {row.doc_id: row for row in language_model.score_texts(table((1, usual), (2, other)), model).collect()}
    assert abs(scores[1].base_score - scores[2].base_score) < 1 and scores[1].score > scores[2].score + 23


def test_host_verdicts_and_measures(spark, table):
    assert host_rules.measure("a b c\nx # a b c\n\na b c") == [11, 11, 1, 1, 9, 3]
    rows = [(i, prose(i, 80) if i % 10 else "short") for i in range(40)] + [(100 + i, "short" if i % 5 else prose(i, 80)) for i in range(40)]
    documents = table(*rows, (None, None))
    host = (documents["doc_id"] / 100).cast("int")
    judged = host_rules.judge_documents(documents, host).collect()
    assert {row.doc_id for row in judged if row.kept} == {i for i in range(40) if i % 10}
    assert host_rules.judge_documents(documents.limit(0), host).count() == 0


def test_licences_in_any_layout(spark, table):
    mit = dict(license_texts.KNOWN_LICENSES[:1])["MIT"]
    documents = table((1, "Copyright (c) 2020 Someone\n\n" + re.sub(r" ", "\n  ", mit).upper().replace("SUBLICENSE", "sublicence")),
                      (2, "text\nreleased under the MIT licence!\nmore"), (3, None), (4, "?!"), (2, "other"))
    found = license_scan.find_licenses(documents, license_scan.known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.license_id, tuple(r.notices)) for r in found if r.license_id or r.notices) == [(1, "MIT", ()), (2, None, ("MIT",))]
    assert len(found) == 5


def test_licences_without_line_breaks(spark, table):
    known = dict(reversed(license_texts.KNOWN_LICENSES))  # the first of each is its plain terms
    one_line = {name: " ".join(known[name].split()) for name in ("MIT", "ISC", "BSD-3-Clause")}
    documents = table(*[(i, f"The licence Copyright (c) 2020 Some One {text[text.index(start):]}") for i, (text, start) in enumerate(
        zip(one_line.values(), ("Permission is hereby", "Permission to use", "Redistribution and use")))], (9, one_line["MIT"][:-40] + " unless otherwise stated"))
    found = license_scan.find_licenses(documents, license_scan.known_licenses(spark)).collect()
    assert {row.doc_id: row.license_id for row in found} == {0: "MIT", 1: "ISC", 2: "BSD-3-Clause", 9: None}


def test_whole_licence_texts_in_any_width(spark, table):
    folder = Path(license_texts.__file__).parent / "licenses"
    texts = {path.stem: path.read_text("utf-8") for path in folder.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    # Paragraphs that name a holder keep their lines.
    wrap = lambda text, width: "\n\n".join(
        part if re.search(r"(?i)copyright \(c\)|copyright \[", part) else textwrap.fill(" ".join(part.split()), width, break_on_hyphens=False, break_long_words=False)
        for part in re.split(r"\n\s*\n", text)
    )
    notice = "SPDX-License-Identifier: GPL-3.0-or-later"
    rows = [(name, form) for name, text in texts.items() for form in (text, wrap(text, 50), wrap(text, 97), text.split("END OF TERMS")[0])]
    rows += [("GPL-3.0", notice), ("MPL-2.0", "This project is licensed under the Mozilla Public License 2.0"), (None, texts["GPL-3.0"][:9000])]
    found = license_scan.find_licenses(table(*[(i, text) for i, (_, text) in enumerate(rows)]), license_scan.known_licenses(spark)).collect()
    assert {row.doc_id: row.license_id for row in found} == {i: name for i, (name, _) in enumerate(rows)}
