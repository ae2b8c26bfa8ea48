"""Lexical search against scores computed for every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from conftest import prose

from trackside.llm import lexical_search
from trackside.llm.term_grid import TermGrid

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def ranked(documents: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in documents]
    n_documents, all_terms = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts)
    holders = Counter(term for _, own in counts for term in own)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            length = 100 - 50 + 50 * own.total() * n_documents // all_terms if all_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[term] + 1))) * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * length))
                for term in set(plain_terms(text)) if own[term]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("grid_documents", [16_384, 7])
def test_ranks_equal_plain_scores(spark, table, monkeypatch, grid_documents):
    texts = [prose(i, 5 + i * 7 % 90) for i in range(90)] + ["ba ko É é_x " * 9, "BA, ko!", None, "", "...", prose(0, 3000)]
    documents = [*enumerate(texts + texts[:30]), (3, texts[3]), (500, texts[5])]
    items = [(1, prose(1, 30) + " É"), (2, "ba-KO ba"), (3, None), (4, "unheardof"), (5, prose(5, 40)), (6, "?")]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 25)
    found = lexical_search.search(table(*documents).repartition(3), benchmark, 10, grid_documents)
    assert sorted(tuple(row) for row in found.collect()) == ranked(documents, items, 10)
    assert lexical_search.search(table(*documents).limit(0), benchmark).count() == 0
    assert lexical_search.search(table(*documents), benchmark.limit(0)).count() == 0


def test_grid_finds_the_best_sums_and_packs():
    rng = np.random.default_rng(5)
    for n_terms, n_documents in ((1, 1), (3, 200), (90, 5), (60, 700)):
        cells = np.flatnonzero(rng.random(n_terms * n_documents) < 0.3) if n_documents > 1 else np.zeros(1, np.int64)
        rows, columns = cells // n_documents, cells % n_documents
        impacts = rng.integers(1, 9, len(cells))  # many equal sums
        doc_ids = rng.permutation(n_documents) * 3
        grid = TermGrid.build(n_terms, doc_ids, rows, columns, impacts)
        grid = TermGrid.unpacked(n_terms, doc_ids, *grid.packed())
        full = np.zeros((n_terms, n_documents), np.int64)
        full[rows, columns] = impacts
        chosen = rng.choice(n_terms, min(n_terms, 7), replace=False)
        weights = rng.integers(0, 4, len(chosen))
        sums = weights @ full[chosen]
        expected = sorted((-score, doc_id) for score, doc_id in zip(sums.tolist(), doc_ids.tolist()) if score > 0)[:20]
        nothing = np.zeros(0, np.int64)
        scores, found = grid.best(chosen, weights, 20, (nothing, nothing))
        assert list(zip((-scores).tolist(), found.tolist())) == expected
