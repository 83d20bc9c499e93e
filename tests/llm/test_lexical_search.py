"""Ranked search against plain Python, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gateflow.llm import lexical_search
from gateflow.llm.lexical_search import exact_tiles, search, term_weight

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score double, item_id string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=20):
    """Scores as stated, with Python's whole numbers."""
    found = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in found]
    n, total = sum(1 for x in lengths if x), sum(lengths)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, c), length in zip(found, lengths, strict=True):
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 75 + 25 * length * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcXYZé09", k=rng.randint(1, 5))) for _ in range(200)]
    texts = [rng.choice(" -,\n\x00_").join(rng.choices(words, k=rng.choice([1, 5, 80]))) for _ in range(150)]
    texts += [None, "", " ;;\t", texts[0], texts[0], texts[0].lower(), " ".join(rng.choices(words, k=50_000)), "ＦＵＬＬ width space"]
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts)] + [(None, texts[1]), (7, texts[1])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 10, 60])))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "unknownterm"), (33, texts[0]), (34, "width width WIDTH")]
    return docs, items


def rows(df):
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in df.collect())


def test_equals_plain_python(spark, made_up):
    docs, items = made_up
    table = spark.createDataFrame([(*d, 1.0, "x", 2) for d in docs], SCHEMA).repartition(6)
    got = rows(search(table, spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, doc_id long")))
    assert got == plain_search(docs, [i for i in items if i[1]])


def test_small_tiles_and_blocks_change_nothing(spark, made_up, monkeypatch):
    docs, items = made_up
    monkeypatch.setattr(lexical_search, "TILE_ITEMS", 4)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 11)
    got = rows(search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3))
    assert got == plain_search(docs, [i for i in items if i[1]], 3)


def test_tables_without_rows_or_terms(spark):
    docs = spark.createDataFrame([(1, None), (2, "..")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "word"), ("a", "word")], "item_id string, text string")
    assert search(docs, items).collect() == []
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
    again = search(docs.unionByName(spark.createDataFrame([(3, "word"), (4, "none")], docs.schema)), items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in again] == [("a", 1, 3)]


def test_tiles_bound_every_partial_sum():
    rng = np.random.default_rng(0)
    counts, weights = rng.integers(0, 50, (5, 40)), rng.integers(0, 20, 40)
    exact = 200 * 10**6
    tiles = exact_tiles(counts, weights, exact, most_terms=7)
    total = np.zeros((5, 40))
    for chosen, matrix in tiles:
        assert len(chosen) <= 7
        assert (matrix.sum(1) * 10**6 < exact).all()
        np.add.at(total.T, chosen, matrix.T)
    assert (total == counts * weights).all()


def test_weight_of_a_term_that_all_documents_hold_is_zero():
    assert term_weight(10_000, 10_000) == 0
    assert term_weight(1, 1) == math.floor(1000 * math.log(4 / 3))
