"""Removal of repeated passages of words against plain Python, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gateflow.llm import repeated_passages
from gateflow.llm.repeated_passages import cut_passages, repeated_in_tree, repeated_passages_job, segments, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, spans string, row int, passages string"


def plain_cut(texts):
    """Number of words, words removed and text left."""
    split = [WORD.findall(t or "") for t in texts]
    times = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - 34) if times[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(500)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    texts = [prose(rng.choice([5, 34, 35, 36, 300])) for _ in range(40)]
    passages = [prose(n) for n in (34, 35, 36, 90)]
    texts += [f"{prose(rng.randint(0, 40))} {p}\n\n{prose(rng.randint(0, 40))}" for p in passages * 6]
    changed = texts[4].split()
    changed[len(changed) // 2] = "changed"
    texts += [None, "", " \t", texts[3], texts[3], " ".join(changed), "a " * 35, "b " * 36, "c d " * 60, "  \x1c " * 40, prose(30_000) + " " + passages[3]]
    twice = prose(50)
    return [*texts, f"{twice} {prose(60)} {twice}", passages[2]]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def cut(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = sorted(cut_passages(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.text, r.spans, r.row) for r in rows] == [(t, "x", 1) for t in texts]
    return [(r.passages.n_words, r.passages.n_removed, bytes(r.passages.kept).decode()) for r in rows]


def test_equals_plain_python(spark, texts):
    assert cut(spark, texts) == plain_cut(texts)


def test_common_prefixes_and_large_tables_give_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 600)
    monkeypatch.setattr(repeated_passages, "BROADCAST_ROWS", 0)
    assert cut(spark, texts) == plain_cut(texts)


def test_long_texts_in_steps(texts, monkeypatch):
    words = word_hashes(texts[-3].encode())
    whole = segments(words)
    monkeypatch.setattr(repeated_passages, "_STEP", 4096)
    prefix, start, windows = segments(words)
    assert windows.sum() == whole[2].sum() == len(words) - 34
    assert set(zip(whole[0].tolist(), whole[1].tolist(), strict=True)) <= set(zip(prefix.tolist(), start.tolist(), strict=True))


def test_tree_counts_segments_that_occur_twice():
    one, other = (" ".join(map(str, range(a, a + 40))).encode() for a in (0, 3))
    assert repeated_in_tree([one, other], np.array([1, 1])) == [[(3, 40)], [(0, 37)]]
    assert repeated_in_tree([one, b"x " * 35], np.array([2, 1])) == [[(0, 40)], []]


def test_empty_table_and_given_documents(spark, sf_small):
    assert cut(spark, []) == []
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_passages_job(spark, sf_small).collect()}
    assert got == {d.doc_id: found[:2] for d, found in zip(docs, plain_cut([d.text for d in docs]), strict=True)}
