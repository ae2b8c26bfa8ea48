"""Token ids of whole texts, by a vocabulary file of the tokenizers library.

Both kinds of vocabulary files used here (byte-level BPE and BPE with word
ends) encode a text in pieces that do not depend on each other.  A space opens
a new piece unless it stands between other white space, and so does a mark of
punctuation after a letter or digit.  Corpora repeat their words, so each
worker encodes a word once and then looks it up.

New words of common characters are split here and given to the library's BPE model
directly, which takes a third of the time of its whole way from text to ids.  Words
with any other character go that whole way.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice, pairwise

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: A space between other white space, or between that and the end of the text.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
#: Where a text with such spaces may be cut.
WORD_START = re.compile(r"(?= [^\s])")
#: Characters that every version of Unicode puts in the same classes, and that are not composed of others.
COMMON = "\n" + "".join(map(chr, [*range(0x20, 0x7F), *range(0xC0, 0x100)]))
ALL_COMMON = re.compile(f"[{re.escape(COMMON)}]*")
#: How byte-level vocabularies and those with word ends split such characters.
ENDINGS, LETTERS, MARKS = "'s|'t|'re|'ve|'m|'ll|'d", r"[^\W\d_]+", r"(?:[^\w\s]|_)+"
BYTE_LEVEL_PIECE = re.compile(rf"{ENDINGS}| ?{LETTERS}| ?\d+| ?{MARKS}|\s+(?!\S)|\s+")
WORD_END_PIECE = re.compile(rf"{ENDINGS}|{LETTERS}|\d|{MARKS}")
#: Words that a worker remembers in each of two generations (about 200 bytes each).
REMEMBERED_WORDS = 500_000
#: Texts whose words are in memory together.
TEXTS_AT_ONCE = 100


class TextEncoder:
    """Encodes texts to little-endian unsigned ids of `dtype`, each closed by `end_id`."""

    def __init__(self, vocabulary_path: str, end_id: int, dtype: str = "<u4"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_file(vocabulary_path)
        self.model = self.tokenizer.model
        self.with_word_ends = bool(self.model.end_of_word_suffix)
        #: The model's own letters for the bytes of each character.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(character): as_bytes.pre_tokenize_str(character)[0][0] for character in COMMON}
        #: Names that stand for one id wherever they occur in a text.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = dtype
        self.end = np.array([end_id], dtype).tobytes()
        #: The ids of words with the space before them; what is in use moves from older to recent.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, then the end id; a null text counts as empty."""
        texts = iter(texts)
        while block := list(islice(texts, TEXTS_AT_ONCE)):
            # A text with such a name is cut there first, so it is encoded as a whole.
            whole = {i: self._whole(text) for i, text in enumerate(block) if text and any(name in text for name in self.special)}
            for i, ids in enumerate(self._encode_block([None if i in whole else text for i, text in enumerate(block)])):
                yield whole.get(i, ids)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes() + self.end

    def _encode_block(self, texts: list[str | None]) -> Iterator[bytes]:
        heads, tails = [], []
        for text in texts:
            if text and INNER_SPACE.search(text):
                head, *tail = WORD_START.split(text)
                tail = [part[1:] for part in tail]
            else:
                head, *tail = (text or "").split(" ")
            heads.append(head)
            tails.append(tail)
        if len(self.recent) > REMEMBERED_WORDS:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        new = []
        for word in set().union(*tails).difference(recent):
            if word in older:
                recent[word] = older[word]
            else:
                new.append(word)
        recent.update(zip(new, self._codes([f" {word}" for word in new])))
        for first, tail in zip(self._codes(heads), tails):
            yield b"".join([first, *[recent[word] for word in tail], self.end])

    def _split(self, part: str) -> list[str]:
        if self.with_word_ends:
            return WORD_END_PIECE.findall(part.lower())
        return BYTE_LEVEL_PIECE.findall(part)

    def _codes(self, parts: list[str]) -> list[bytes]:
        """The ids of each part."""
        pieces = [self._split(part) if ALL_COMMON.fullmatch(part) else None for part in parts]
        distinct = list({piece for found in pieces if found for piece in found})
        other = [part for part, found in zip(parts, pieces) if found is None]
        gc.disable()  # nothing here forms cycles, and each search for them walks all that is loaded
        ids = [[token.id for token in self.model.tokenize(piece.translate(self.letters))] for piece in distinct]
        ids += [code.ids for code in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        gc.enable()
        whole = np.fromiter(chain.from_iterable(ids), self.dtype).tobytes()
        ends = list(accumulate((len(found) * len(self.end) for found in ids), initial=0))
        codes = [whole[start:end] for start, end in pairwise(ends)]
        of_piece, of_other = dict(zip(distinct, codes)), iter(codes[len(distinct) :])
        return [next(of_other) if found is None else b"".join([of_piece[piece] for piece in found]) for found in pieces]


_encoders: dict[tuple, TextEncoder] = {}


def shared_encoder(vocabulary_path: str, end_id: int, dtype: str = "<u4") -> TextEncoder:
    """One encoder per Python worker, kept from task to task."""
    key = (vocabulary_path, end_id, dtype)
    if key not in _encoders:
        _encoders[key] = TextEncoder(*key)
    return _encoders[key]
