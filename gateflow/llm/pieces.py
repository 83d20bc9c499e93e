"""Encoding texts by looking up the pieces between single spaces.

A byte-level BPE tokenizer never joins a word to the space after it, so a
space between two visible characters always starts a new token.  Texts are cut
there, and each distinct piece is encoded once and then looked up.  Words
repeat so much that this does a small part of the tokenizer's work and gives
the same ids.  (Added tokens of the tokenizer may not contain spaces.)
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_WORD = re.compile(r" ?\S+")
_WINDOW = 1 << 20  # characters of a text that are cut into pieces at a time


class _Numbers(dict):
    """Piece to its number in the table; unknown pieces are added on first use.

    With ``checked``, a piece that is empty or has white space at an end gets
    -1: the space beside it was no safe place to cut.
    """

    def __init__(self, new: list[str], lead: str, checked: bool, counter: list[int]):
        super().__init__()
        self.new, self.lead, self.checked, self.counter = new, lead, checked, counter

    def __missing__(self, piece: str) -> int:
        if self.checked and (not piece or piece[0].isspace() or piece[-1].isspace()):
            number = -1
        else:
            number = self.counter[0]
            self.counter[0] += 1
            self.new.append(self.lead + piece)
        self[piece] = number
        return number


def _windows(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _WINDOW:
        cut = _BETWEEN_WORDS.search(text, start + _WINDOW)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class PieceTable:
    """Values (token ids, or only their number) of all pieces seen so far.

    ``encode`` takes a list of strings and returns their lengths and all their
    values in a row (or None for the values).  The table starts anew when it
    holds ``most`` pieces, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray | None]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.new: list[str] = []
        self.counter = [0]
        self.heads = _Numbers(self.new, "", False, self.counter)
        self.words = _Numbers(self.new, " ", True, self.counter)
        self.others = _Numbers(self.new, " ", False, self.counter)
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.uint32)

    def _numbers(self, text: str) -> np.ndarray:
        head, *rest = text.split(" ")
        found = np.fromiter(map(self.words.__getitem__, rest), np.int64, len(rest))
        if rest and ((head and head[-1].isspace()) or found.min() < 0):
            head, *rest = _BETWEEN_WORDS.split(text)
            found = np.fromiter(map(self.others.__getitem__, rest), np.int64, len(rest))
        return np.insert(found, 0, self.heads[head])

    def _look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts' pieces in a row, and the number of pieces of each text."""
        if self.counter[0] > self.most:
            self._clear()
        found = [[self._numbers(w) for w in _windows(t or "")] for t in texts]
        if self.new:
            lengths, values = self.encode(self.new)
            ends = lengths.cumsum()
            self.starts = np.concatenate([self.starts, ends - lengths + len(self.values)])
            self.lengths = np.concatenate([self.lengths, lengths])
            if values is not None:
                self.values = np.concatenate([self.values, values])
            self.new.clear()
        flat = [x for parts in found for x in parts]
        return np.concatenate(flat) if flat else np.zeros(0, np.int64), np.array([sum(map(len, p)) for p in found], np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        numbers, pieces = self._look_up(texts)
        total = np.append(0, self.lengths[numbers].cumsum())
        ends = pieces.cumsum()
        return total[ends] - total[ends - pieces]

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        numbers, pieces = self._look_up(texts)
        lengths = self.lengths[numbers]
        total = np.append(0, lengths.cumsum())
        at = np.repeat(self.starts[numbers] - total[:-1], lengths) + np.arange(total[-1])
        return np.split(self.values[at], total[pieces.cumsum()][:-1])


@lru_cache(maxsize=1)
def library_table(tokenizer: str) -> PieceTable:
    """A table that a ``tokenizers`` tokenizer fills; ``tokenizer`` is the text of its JSON file.

    A worker process keeps it for the tasks it runs later.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()

    newline = library.encode("\n", add_special_tokens=False).ids

    def one_by_one(pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in library.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words go to the tokenizer as lines of one text, which costs less than a text each."""
        plain = np.fromiter((_WORD.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        words = [p for p, ok in zip(pieces, plain, strict=True) if ok]
        joined = np.array(library.encode_batch_fast(["\n".join([*words, ""])], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(joined == newline[0]) if len(newline) == 1 else []
        if len(ends) != len(words):  # this tokenizer has no token of its own for the line end
            plain[:], joined, ends = False, np.zeros(0, np.uint32), np.zeros(0, np.int64)
        others = one_by_one([p for p, ok in zip(pieces, plain, strict=True) if not ok])
        lengths = np.zeros(len(pieces), np.int64)
        lengths[plain] = np.diff(ends, prepend=-1) - 1
        lengths[~plain] = [len(x) for x in others]
        values = np.zeros(lengths.sum(), np.uint32)
        from_words = np.repeat(plain, lengths)
        values[from_words] = np.delete(joined, ends)
        values[~from_words] = [i for x in others for i in x]
        return lengths, values

    return PieceTable(encode)
