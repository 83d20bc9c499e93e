"""Cleaning documents line by line.

Each line is judged on its own: by its punctuation, as navigation, and as
boilerplate.  Failing lines are removed, and a document that loses too much of
its text this way is rejected.  A few measures of the whole text reject
documents that are too short or repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.tables import read_text_table

_SPACES = "\t\n\x0b\x0c\r "  # what separates words; bytes.split() separates by the same
_SYMBOLS = re.compile(r"[#*$%&|<>]")
# Phrases of page furniture.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|use of cookies|uses cookies|enable javascript"
    r"|sign up for|subscribe to our|click here|read more|share this|powered by|lorem ipsum",
    re.IGNORECASE,
)
_MENU = re.compile(r"(?<!\S)[|»›•·>/-]+(?!\S)")
# Marks at a word's end; vowel signs and joiners belong to the word.
_RUNS = regex.compile(r"[^\w\p{M}\p{Cf}\s.]{2,}(?!\S)")
# What ends a sentence in any script.  Thai and Lao write no such marks.
_SENTENCE = regex.compile(r"[\p{Sentence_Terminal}…:;؛\p{Thai}\p{Lao}]")


def line_fails(line: str) -> bool:
    """Whether a line is no running text.

    It fails if a third of its words end in two or more marks (``word!!``),
    if a fifth of its words are menu separators, if it has five words or more
    and no sentence mark, or if it is short and holds a boilerplate phrase.
    """
    n = len(line.split())
    if not n:
        return False
    return (
        3 * len(_RUNS.findall(line)) >= n
        or 5 * len(_MENU.findall(line)) >= n
        or (n >= 5 and not _SENTENCE.search(line))
        or (n <= 30 and BOILERPLATE.search(line) is not None)
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) ** 3 >= 2**63:  # number the pairs anew, so that a window still fits in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: str, most_lost: float) -> tuple:
    """All columns of ``clean_lines`` but the id."""
    words = text.encode().split()
    lines = text.split("\n")
    filled = [x for x in lines if x.strip(_SPACES)]
    repeated = repeated_words(words)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    left = [x for x in lines if not line_fails(x)]
    lost = sum(map(len, lines)) - sum(map(len, left))
    kept = not failed and lost <= most_lost * len(text)
    word_chars = len(text) - sum(map(text.count, _SPACES))
    return len(words), word_chars, len(_SYMBOLS.findall(text)), len(filled) - len(set(filled)), repeated, failed, kept, len(lines) - len(left), "\n".join(left)


def clean_lines(docs: DataFrame, most_lost: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, verdict and cleaned text of each document.

    Returns ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of the whole text; ``base_failed``
    (under 50 words, or over half of them in repeated three-word windows);
    ``kept`` (not failed, and at most the share ``most_lost`` of its text lay
    in failing lines); ``n_lines_removed``; and ``text`` without these lines.
    A null text counts as empty and is not kept.  Repeated rows stay.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    fields = {
        "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(), "kept": pa.bool_(), "n_lines_removed": pa.int64(), "text": pa.string(),
    }

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                found = zip(*(measure(t or "", most_lost) for t in rows.column("text").to_pylist()), strict=True)
                columns = [pa.array(c, t) for c, t in zip(found, fields.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", *fields])

    types = {pa.int64(): "long", pa.bool_(): "boolean", pa.string(): "string"}
    return source.mapInArrow(clean, f"doc_id {id_type}, " + ", ".join(f"{n} {types[t]}" for n, t in fields.items()))


def line_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return clean_lines(read_text_table(spark, folder, "documents")).drop("text")
