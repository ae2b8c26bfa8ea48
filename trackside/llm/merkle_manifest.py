"""A Merkle manifest of a dataset: proof that a record, its group and the whole are unchanged.

Each record is a leaf, the digest of its fields.  The leaves of a group (such as a
source) form a tree in ascending order of their ids, three children to a node, and the
groups' roots form one more tree, whose root stands for the dataset.

A node's digest is the SHA-256 of its children's digests, one after the other.  While
it is computed, the hash state before each child is kept as a copy.  A record that may
have changed is then folded up to the root without hashing what stands left of it: the
state before its place is resumed with the new digest and the siblings on the right.

A tree is built in blocks of 3^`LEVELS` leaves, then blocks of their roots, and so on, so
neither a large group nor a large dataset ever meets in one task.  On the way down each
block learns the siblings above it, and rebuilds the states there once for all its leaves.

Defined cases: a null field is a field of its own kind and differs from an empty one;
records without a group form the first group, records without an id stand first in
theirs; records that share an id are ordered by their digests, so repeated records have
defined places; an empty dataset has no records to prove.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.tables import saved

CHILDREN = 3
#: Levels of a tree that a task builds at once; the nodes below them are a block.
LEVELS = 6

NODE = "tree string, position long, size long, name string, digest string"
PATH = "tree string, position long, name string, digest string, group_root string, left array<string>, right array<string>"
PROOF = "doc_id string, leaf string, group_root string, proof_sha256 string, folded_root string"


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 over the fields: each its length in bytes, a colon and its value, or a hyphen for null."""
    texts = [field.cast("string") for field in fields]
    framed = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


class Block:
    """The lowest levels above some neighbouring nodes of a tree of `size` nodes, with the hash state before each child."""

    def __init__(self, digests: Sequence[str], size: int, levels: int = LEVELS):
        self.levels, self.states = [[digest.encode() for digest in digests]], []
        for _ in range(levels):
            if size == 1:
                break
            size = -(-size // CHILDREN)
            states, parents = [], []
            for first in range(0, len(self.levels[-1]), CHILDREN):
                state = sha256()
                for child in self.levels[-1][first : first + CHILDREN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.levels.append(parents)

    @property
    def root(self) -> str:
        return self.levels[-1][0].decode()

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of a node and of each node above it, within their parents."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % CHILDREN
            found.append((b"".join(nodes[first:place]), b"".join(nodes[place + 1 : first + CHILDREN])))
            place //= CHILDREN
        return found

    def fold(self, place: int, digest: bytes, siblings: list[tuple[bytes, bytes]]) -> bytes:
        """The block's root if the node at `place` had this digest."""
        for states, (_, right) in zip(self.states, siblings):
            digest = resumed(states[place], digest, right)
            place //= CHILDREN
        return digest


def resumed(state, digest: bytes, right: bytes) -> bytes:
    """A parent's digest from the state before a child's place, the child there and its siblings on the right."""
    state = state.copy()
    state.update(digest)
    state.update(right)
    return state.hexdigest().encode()


def _placed(nodes: DataFrame, name: str) -> DataFrame:
    """`nodes` (tree, key, digest, ...) with their position by (key, digest) in their tree and its size."""
    order = ["tree", "key", "digest"]
    nodes = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    nodes = saved(nodes.withColumn("row", F.monotonically_increasing_id()), name)
    nodes = nodes.withColumn("part", F.shiftright("row", 33))
    # Rows are numbered by part and place there, so a tree's rows of one part only need one offset.
    runs = nodes.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = runs.select("tree", "part", (before - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("size"))
    nodes = nodes.join(saved(offsets, f"{name}-offsets"), ["tree", "part"])
    return nodes.withColumn("position", F.col("row") + F.col("offset")).drop("row", "part", "offset")


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {CHILDREN**levels}"))


def _tiers(nodes: DataFrame, name: str, levels: int) -> list[DataFrame]:
    """`nodes`, the roots of their blocks, the roots of blocks of those, up to one node for each tree."""

    def build(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("position"), int(block["size"].iloc[0])
        root = Block(block["digest"].tolist(), size, levels).root
        return pd.DataFrame([(key[0], key[1], -(-size // CHILDREN**levels), None, root)], columns=["tree", "position", "size", "name", "digest"])

    tiers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = _in_blocks(tiers[-1].select("tree", "position", "size", "digest"), levels)
        tiers.append(saved(below.groupBy("tree", "block").applyInPandas(build, NODE), name))
        largest = -(-largest // CHILDREN**levels)
    return tiers


def _cogrouped(nodes: DataFrame, above: DataFrame, levels: int):
    """Each block of nodes beside the path of its root."""
    above = above.withColumnRenamed("position", "block")
    return _in_blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The siblings of each node and of those above it, up to the dataset's root."""

    def trace(key: tuple, block: pd.DataFrame, root: pd.DataFrame) -> pd.DataFrame:
        block, root = block.sort_values("position"), root.iloc[0]
        built = Block(block["digest"].tolist(), int(block["size"].iloc[0]), levels)
        rows = []
        for place, node in enumerate(block.itertuples()):
            own = [(left.decode(), right.decode()) for left, right in built.siblings(place)]
            left, right = [pair[0] for pair in own] + list(root["left"]), [pair[1] for pair in own] + list(root["right"])
            rows.append((key[0], node.position, node.name, node.digest, root["group_root"], left, right))
        return pd.DataFrame(rows, columns=["tree", "position", "name", "digest", "group_root", "left", "right"])

    return _cogrouped(nodes.select("tree", "position", "size", "name", "digest"), above, levels).applyInPandas(trace, PATH)


def _proved(leaves: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """PROOF of each leaf, with `found` folded up to the dataset's root in its place."""

    def prove(key: tuple, block: pd.DataFrame, root: pd.DataFrame) -> pd.DataFrame:
        block, root = block.sort_values("position"), root.iloc[0]
        built = Block(block["digest"].tolist(), int(block["size"].iloc[0]), levels)
        higher = [(left.encode(), right.encode()) for left, right in zip(root["left"], root["right"])]
        states = [sha256(left) for left, _ in higher]
        joined = b"".join(left + right for left, right in higher)
        rows = []
        for place, (doc_id, leaf, found) in enumerate(zip(block["key"], block["digest"], block["found"])):
            siblings = built.siblings(place)
            proof = sha256(b"".join(left + right for left, right in siblings) + joined).hexdigest()
            folded = built.fold(place, found.encode(), siblings)
            for state, (_, right) in zip(states, higher):
                folded = resumed(state, folded, right)
            rows.append((doc_id, leaf, root["group_root"], proof, folded.decode()))
        return pd.DataFrame(rows, columns=[column.split()[0] for column in PROOF.split(", ")])

    # An id as text passes through pandas whole, with or without nulls beside it.
    return _cogrouped(leaves.withColumn("key", F.col("key").cast("string")), above, levels).applyInPandas(prove, PROOF)


def prove_records(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Per record: doc_id, leaf, group_root, root, proof_sha256, folded_root, verified.

    `records` has doc_id (long), group (string), digest (see `record_digest`) and found,
    the digest of the record as it is found now.  `proof_sha256` is the digest of the
    siblings from the leaf up to the root, left to right on each level.  `folded_root` is
    the root that the found record would give; it is the root itself if nothing changed.
    """
    # Groups keep their order as texts of bytes; the one without a name comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = _placed(records.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("key"), "digest", "found"), "manifest-leaves")
    groups = _tiers(leaves, "manifest-nodes", levels)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    dataset = _tiers(_placed(roots, "manifest-groups").withColumn("name", F.col("key")), "manifest-nodes", levels)
    top = dataset[-1].select("digest").first()
    root = top["digest"] if top else None

    nothing = F.array().cast("array<string>")
    above = records.sparkSession.range(1 if top else 0).select(
        F.lit("").alias("tree"), F.lit(0).cast("long").alias("position"), F.lit(None).cast("string").alias("group_root"),
        nothing.alias("left"), nothing.alias("right"),
    )
    for tier in [*reversed(dataset[1:-1]), dataset[0]]:
        above = _paths(tier, above, levels)
    above = saved(above.filter("digest is not null"), "manifest-paths")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("group_root"), "left", "right")
    for tier in reversed(groups[1:-1]):
        above = saved(_paths(tier, above, levels), "manifest-paths")
    proofs = _proved(leaves, above, levels)
    return proofs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "leaf", "group_root", F.lit(root).cast("string").alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
