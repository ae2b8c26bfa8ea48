"""Small made-up documents for the corpus operators; all names and secrets are invented for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"
SYLLABLES = ["ba", "ko", "mi", "ru", "te", "lo", "sa", "ne", "vi", "du"]


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture
def table(spark):
    """Documents of the given (doc_id, text), with nulls elsewhere and a column named like one of the operators' own."""
    return lambda *rows: spark.createDataFrame([(i, text, None, None, None, "x") for i, text in rows], SCHEMA)
