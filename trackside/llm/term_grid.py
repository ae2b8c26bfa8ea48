"""A compressed quadtree (K2-treap) over a grid of terms and documents.

A cell holds the impact of a term (row) on a document (column).  The square grid is cut
into quarters again and again, and a node exists only where its part has an impact.  It
keeps four bits for its quarters that exist, and the largest impact below it; as in a
heap, no child's is larger.  Nodes lie in order of their level, so the children of a
node are found by counting the bits before it.

Term rows are spread evenly over the height of the grid: then a node that covers a few
neighbouring documents covers a single term, and its maximum is near that term's impacts.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

#: For each set of quarters (four bits) and quarter: its place among them, or -1.
PLACE = np.array([[bin(bits & (2**q - 1)).count("1") if bits >> q & 1 else -1 for q in range(4)] for bits in range(16)], np.int64)
CHILDREN = np.array([bin(bits).count("1") for bits in range(16)], np.int64)
#: Ranges of documents that are opened at once.
OPENED = 256


def _spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Each number with a zero before every bit."""
    numbers = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | numbers << np.uint64(shift)) & np.uint64(mask)
    return numbers


class TermGrid:
    """The impacts of terms on some documents, searched for the best sums."""

    def __init__(self, n_terms: int, doc_ids: np.ndarray, quarters: np.ndarray, maxima: np.ndarray):
        self.doc_ids, self.quarters = doc_ids, quarters
        self.bits, self.row_shift = self._sides(n_terms, len(doc_ids))
        children = CHILDREN[quarters]
        self.first_child = 1 + np.cumsum(children) - children
        self.maxima = np.append(maxima, 0).astype(np.float64)  # the last is for quarters that don't exist

    @staticmethod
    def _sides(n_terms: int, n_documents: int) -> tuple[int, int]:
        row_bits = max(n_terms - 1, 1).bit_length()
        bits = max(row_bits, max(n_documents - 1, 1).bit_length())
        return bits, bits - row_bits

    @classmethod
    def build(cls, n_terms: int, doc_ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> TermGrid:
        """The grid of at least one impact above 0 at each (row, column) given, each pair once."""
        bits, row_shift = cls._sides(n_terms, len(doc_ids))
        codes = _spread_bits(rows.astype(np.int64) << row_shift) << np.uint64(1) | _spread_bits(columns)
        order = np.argsort(codes)
        codes, maxima = codes[order], [impacts[order]]
        quarters = []
        for _ in range(bits):
            parents = codes >> np.uint64(2)
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            quarters.append(np.bitwise_or.reduceat(np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8)).astype(np.uint8), first))
            maxima.append(np.maximum.reduceat(maxima[-1], first))
            codes = parents[first]
        return cls(n_terms, doc_ids, np.concatenate(quarters[::-1]), np.concatenate(maxima[::-1]))

    def packed(self) -> tuple[bytes, bytes]:
        """The nodes' quarters, two to a byte, and how far each maximum lies below its parent's."""
        even = np.append(self.quarters, np.zeros(len(self.quarters) % 2, np.uint8)).reshape(-1, 2)
        maxima = self.maxima[:-1].astype(np.int64)
        below = np.append(-maxima[0], np.repeat(maxima[: len(self.quarters)], CHILDREN[self.quarters]) - maxima[1:])
        return (even[:, 0] | even[:, 1] << 4).tobytes(), below.astype("<i4").tobytes()

    @classmethod
    def unpacked(cls, n_terms: int, doc_ids: np.ndarray, quarters: bytes, below: bytes) -> TermGrid:
        bits, _ = cls._sides(n_terms, len(doc_ids))
        pairs = np.frombuffer(quarters, np.uint8)
        quarters = np.stack([pairs & 15, pairs >> 4], axis=1).ravel()
        below = np.frombuffer(below, "<i4").astype(np.int64)
        maxima, first, level, inner = [-below[:1]], 0, 1, 0
        for _ in range(bits):  # a level's children follow it
            children = CHILDREN[quarters[first : first + level]]
            first, level, inner = first + level, int(children.sum()), inner + level
            maxima.append(np.repeat(maxima[-1], children) - below[first : first + level])
        return cls(n_terms, doc_ids, quarters[:inner], np.concatenate(maxima))

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The `k` best of `known` (scores, doc_ids) and this grid's documents, equal scores by doc_id.

        A document's score is the weighted sum of the given rows' impacts.  The rows are
        followed down together over ever smaller ranges of documents, those first whose
        maxima allow the best score, until no range left can reach the k-th best.  All sums
        are whole numbers below 2^53, so floating point keeps them exact.
        """
        rows, weights, absent = rows.astype(np.int64) << self.row_shift, weights.astype(np.float64), len(self.maxima) - 1
        scores, doc_ids = known
        least = max(scores[-1], 1) if len(scores) == k else 1
        numbers = count()
        ranges = [(-np.inf, next(numbers), 0, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), np.full(1, np.inf))]
        while ranges and -ranges[0][0] >= least:
            _, _, level, starts, nodes, bounds = heapq.heappop(ranges)
            if len(starts) > OPENED:
                rest = (-bounds[OPENED], next(numbers), level, starts[OPENED:], nodes[OPENED:], bounds[OPENED:])
                heapq.heappush(ranges, rest)
                starts, nodes = starts[:OPENED], nodes[:OPENED]
            level += 1
            quarter = (rows >> (self.bits - level) & 1) * 2
            open_nodes = np.minimum(nodes, len(self.quarters) - 1)
            kinds, first = self.quarters[open_nodes], self.first_child[open_nodes]
            halves = []
            for half in (0, 1):
                place = PLACE[kinds, quarter + half]
                halves.append(np.where((place < 0) | (nodes == absent), absent, first + place))
            starts, nodes = np.concatenate([starts * 2, starts * 2 + 1]), np.concatenate(halves)
            bounds = self.maxima[nodes] @ weights
            reach = np.flatnonzero(bounds >= least)
            if level < self.bits:
                if len(reach):
                    reach = reach[np.argsort(-bounds[reach])]
                    heapq.heappush(ranges, (-bounds[reach[0]], next(numbers), level, starts[reach], nodes[reach], bounds[reach]))
            elif len(reach):
                scores, doc_ids = np.append(scores, bounds[reach].astype(np.int64)), np.append(doc_ids, self.doc_ids[starts[reach]])
                order = np.lexsort((doc_ids, -scores))[:k]
                scores, doc_ids = scores[order], doc_ids[order]
                least = max(scores[-1], 1) if len(scores) == k else 1
        return scores, doc_ids
