"""The manifest against trees built plainly, node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trackside.llm import merkle_manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], place: int) -> tuple[str, str]:
    """The root, and the siblings of the node at `place` and above it."""
    siblings = ""
    while len(nodes) > 1:
        first = place - place % 3
        siblings += "".join(node for i, node in enumerate(nodes[first : first + 3], first) if i != place)
        nodes, place = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], place // 3
    return nodes[0], siblings


def framed(*fields) -> str:
    return "".join("-" if field is None else f"{len(str(field).encode())}:{field}" for field in fields)


@pytest.mark.parametrize("levels", [1, 6])
def test_proofs_equal_plain_trees(spark, levels):
    sizes = {None: 2, "": 1, "a": 31, "ä": 4, "z": 9, **{f"s{i}": 1 for i in range(8)}}
    rows = [(i if i != 3 else None, group, f"text {i}\n é", None) for group, n in sizes.items() for i in range(n)]
    rows += [(5, "a", "text 5\n é", None), (5, "a", None, None), (5, "a", "", None)]  # a repeated record, and a shared id
    rows = [(i, group, text, None if text is None else text.replace("\n", "") if (i or 1) % 2 else text) for i, group, text, _ in rows]
    frame = spark.createDataFrame(rows, "doc_id long, group string, text string, changed string")
    fields = [F.col("doc_id"), F.col("group")]
    records = frame.select(
        "doc_id", "group", merkle_manifest.record_digest([*fields, F.col("text")]).alias("digest"),
        merkle_manifest.record_digest([*fields, F.col("changed")]).alias("found"), F.lit(1).alias("size"), F.lit(1).alias("tree"),
    )
    found = sorted(tuple(row) for row in merkle_manifest.prove_records(records, levels).fillna(-1, ["doc_id"]).collect())

    groups = {}
    for doc_id, group, text, changed in rows:
        leaf = digest(framed(doc_id, group, text)), digest(framed(doc_id, group, changed))
        groups.setdefault(group, []).append((doc_id is not None, doc_id or 0, *leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    leaves = [sorted(groups[name]) for name in names]
    roots = [climb([leaf for *_, leaf, _ in group], 0)[0] for group in leaves]
    expected = []
    for at, group in enumerate(leaves):
        for place, (has_id, doc_id, leaf, changed) in enumerate(group):
            nodes = [leaf for *_, leaf, _ in group]
            group_root, low = climb(nodes, place)
            root, high = climb(roots, at)
            nodes[place] = changed
            folded = climb([*roots[:at], climb(nodes, 0)[0], *roots[at + 1 :]], 0)[0]
            expected.append((doc_id if has_id else -1, leaf, group_root, root, digest(low + high), folded, folded == root))
    assert found == sorted(expected) and len({row[3] for row in found}) == 1


def test_empty_and_single_records(spark):
    records = spark.createDataFrame([(1, None, "ab", "ab")], "doc_id long, group string, digest string, found string")
    assert merkle_manifest.prove_records(records.limit(0)).count() == 0
    assert tuple(merkle_manifest.prove_records(records).first()) == (1, "ab", "ab", "ab", digest(), "ab", True)
