"""A lexicon as a trie that also accepts words with one letter wrong.

The trie is walked with a Levenshtein automaton: a state is a set of (node,
errors so far), and one letter moves it along matching branches or spends an
error on a changed, missing or extra letter or two swapped ones.  States and moves are worked out
when a word first needs them and remembered, so that most words cost a few
lookups and end as soon as no entry is near.
"""

from __future__ import annotations

#: Entries shorter than this must be spelled exactly.
LEAST_FUZZY = 5


class LexiconTrie:
    """Entries with weights; an entry that ends in `*` is a stem and matches any ending.

    Stems and the entries in `exact` must be spelled exactly.
    """

    def __init__(
        self, entries: dict[str, float], errors: int = 1, least_fuzzy: int = LEAST_FUZZY, exact: frozenset[str] = frozenset()
    ):
        self.errors = errors
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.fuzzy: set[int] = set()  # ends of entries that may have errors, and all nodes on the way there
        self.fuzzy_ends: set[int] = set()
        for entry, weight in sorted(entries.items()):
            letters, path = entry.rstrip("*"), [0]
            for letter in letters:
                if letter not in self.children[path[-1]]:
                    self.children[path[-1]][letter] = len(self.children)
                    self.children.append({})
                path.append(self.children[path[-1]][letter])
            if len(letters) >= least_fuzzy and not entry.endswith("*") and entry not in exact:
                self.fuzzy.update(path)
                self.fuzzy_ends.add(path[-1])
            (self.stem if entry.endswith("*") else self.word)[path[-1]] = weight
        self.start = self._closed({(0, 0, "")})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, state: set[tuple[int, int, str]]) -> frozenset:
        """Adds what is reached by leaving out letters of an entry."""
        todo = list(state)
        while todo:
            node, wrong, awaited = todo.pop()
            if wrong < self.errors and not awaited:
                for child in self.children[node].values():
                    if child in self.fuzzy and (child, wrong + 1, "") not in state:
                        state.add((child, wrong + 1, ""))
                        todo.append((child, wrong + 1, ""))
        return frozenset(state)

    def _move(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, wrong, awaited in state:
            if awaited:  # the first of two swapped letters, which has to come second
                if letter == awaited:
                    reached.add((node, wrong, ""))
                continue
            if letter in self.children[node]:
                reached.add((self.children[node][letter], wrong, ""))
            if wrong < self.errors and node in self.fuzzy:
                reached.add((node, wrong + 1, ""))
                for first, child in self.children[node].items():
                    if child in self.fuzzy:
                        reached.add((child, wrong + 1, ""))
                        swapped = self.children[child].get(letter)
                        if swapped in self.fuzzy:
                            reached.add((swapped, wrong + 1, first))
        return self._closed(reached)

    def near(self, word: str) -> list[tuple[int, float]]:
        """Errors and negative weight of all entries near the word; one entry may come several times."""
        state, found = self.start, []
        for letter in word:
            key = (state, letter)
            if key not in self.moves:
                self.moves[key] = self._move(state, letter)
            state = self.moves[key]
            if not state:
                break
            if self.stem:
                found += [(wrong, -self.stem[node]) for node, wrong, awaited in state if not wrong and node in self.stem]
        ends = [(node, wrong) for node, wrong, awaited in state if node in self.word and not awaited]
        return found + [(wrong, -self.word[node]) for node, wrong in ends if not wrong or node in self.fuzzy_ends]

    def match(self, word: str) -> tuple[float, int] | None:
        """The weight of the entry nearest to the word, and its errors; None if none is near.

        Among equally near entries the heaviest counts.
        """
        found = self.near(word)
        if not found:
            return None
        wrong, weight = min(found)
        return -weight, wrong
