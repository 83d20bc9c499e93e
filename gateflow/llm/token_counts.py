"""Token counts by rank-synchronous merging of arrays.

A byte-level BPE tokenizer repeatedly joins the adjacent pair of symbols with
the lowest rank.  Here the pre-tokens of a batch lie in one ragged array, and
each step joins the lowest-ranked pair of every pre-token at once.  A pre-token
is done when no pair of it can be joined; its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.pieces import PieceTable
from gateflow.llm.tables import read_text_table, tokenizer_text

# How byte-level BPE tokenizers of this family split a text into pre-tokens.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class MergeCounter:
    """Counts tokens of strings with the merge table of a tokenizer file (its JSON text)."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.first = np.array([vocab[c] for c in _byte_letters()], np.int64)
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        joined = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.joined = keys[order], order, joined
        added = [t["content"] for t in spec["added_tokens"]]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def _surviving(self, symbols: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Symbols left of each of ``n`` pre-tokens; ``owner`` numbers the pre-token of each symbol, ascending."""
        left = np.zeros(n, np.int64)
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], _NONE), _NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(rank, starts)
            done = best == _NONE
            left[owner[starts[done]]] = sizes[done]
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < _NONE))
            # In a run like "aaa" pairs overlap: the first is joined, the next is not, and so on.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) > 1), np.arange(len(hits)), 0)) if len(hits) else hits
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.joined[rank[hits]]
            keep = np.repeat(~done, sizes)
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left

    def __call__(self, strings: list[str]) -> tuple[np.ndarray, None]:
        """Number of tokens of each string."""
        counts = np.zeros(len(strings), np.int64)
        tokens: list[str] = []
        sizes: list[int] = []
        for i, s in enumerate(strings):
            begun = len(tokens)
            if self.added and self.added.search(s):
                parts = self.added.split(s)
                counts[i] = len(parts) - 1
                for part in parts:
                    tokens += PRE_TOKEN.findall(part)
            else:
                tokens += PRE_TOKEN.findall(s)
            sizes.append(len(tokens) - begun)
        if tokens:
            number: dict[str, int] = {}
            which = np.array([number.setdefault(t, len(number)) for t in tokens])
            data = [t.encode() for t in number]
            symbols = self.first[np.frombuffer(b"".join(data), np.uint8)]
            owner = np.repeat(np.arange(len(data)), [len(d) for d in data])
            total = np.append(0, self._surviving(symbols, owner, len(data))[which].cumsum())
            ends = np.cumsum(sizes)
            counts += total[ends] - total[ends - sizes]
        return counts, None


@lru_cache(maxsize=1)
def _table(tokenizer: str) -> PieceTable:
    return PieceTable(MergeCounter(tokenizer))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the text of a byte-level BPE tokenizer's JSON file.  A
    null or empty text has 0 of both.  Repeated rows stay; other columns are
    not read.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                tokens = pa.array(table.count(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), tokens], ["doc_id", "n_bytes", "n_tokens"])

    sized = source.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return sized.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it is over ``limit`` tokens."""
    docs = read_text_table(spark, folder, "documents")
    return count_tokens(docs, tokenizer_text()).withColumn("over_limit", F.col("n_tokens") > limit)
