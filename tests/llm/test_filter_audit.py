"""The filter audit against plain Python, on rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from gateflow.llm.filter_audit import audit_filters, failed_filters, filter_audit_job

DOCS = "doc_id long, text string, source string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int, text string"


def failed(text, repeated):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": repeated,
    }


def plain_audit(docs, labels):
    great = 2**63
    least = {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(least.get(text or "", great), great if doc_id is None else doc_id)
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    fails = [(s or "", i, failed(t or "", (great if i is None else i) > least[t or ""])) for i, t, s in docs]
    out, shapley = {}, Counter()
    for part in {s for s, _, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for s, i, f in fails if s == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if f[letter]]
                redundant = sum(f[letter] for _, f in gone)
                gone += removed
                left = [(i, f) for i, f in left if not f[letter]]
                alone = sum(f[letter] and sum(f.values()) == 1 for s, _, f in fails if s == part)
                shapley[part, letter] += len(removed)
                out[part, order, step] = [len(left), len(removed), redundant, alone, sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgÉ", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words[: rng.choice([40, 400])], k=rng.choice([5, 60, 90]))) for _ in range(40)]
    texts += [texts[0].upper(), texts[1] + " 5%", None, "", " \n ", "A" * 5000, "ÀÉ" * 10]
    docs = [(None if i % 41 == 40 else rng.randrange(10**15), rng.choice(texts + texts[:3] * 10), rng.choice(["a", "b", "", None])) for i in range(300)]
    docs += [docs[5], docs[5], (docs[6][0], docs[6][1], "a"), (2**60 + 1, texts[0], "a"), (-7, texts[0], "b")]
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs[:200:2]] + [(5, 1, 1), (None, 1, 1)]
    return docs, list({d[0]: d for d in labels}.values())


def rows(df):
    found = df.collect()
    assert len({(r.part, r.filter_order, r.step) for r in found}) == len(found)
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in found}


def write_files(spark, folder, docs, n_files):
    for at in range(n_files):
        spark.createDataFrame([(*d, "x", 3) for d in docs[at::n_files]], DOCS).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("largest_first", [False, True])
def test_any_order_of_files_gives_the_plain_result(spark, made_up, scratch, largest_first):
    docs, labels = made_up
    docs = sorted(docs, key=lambda d: d[0] or 0, reverse=largest_first)
    half = len(docs) // 2
    labels_table = spark.createDataFrame([(*x, "y") for x in labels], LABELS)
    write_files(spark, f"{scratch}/docs", docs[:half], 2)
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/docs")
    got = audit_filters(stream, labels_table, f"{scratch}/run", n_groups=3)
    assert rows(got) == plain_audit(docs[:half], labels)
    write_files(spark, f"{scratch}/docs", docs[half:], 2)  # later files go on where the run stopped
    assert rows(audit_filters(stream, labels_table, f"{scratch}/run", n_groups=3)) == plain_audit(docs, labels)


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/docs")
    stream = spark.readStream.schema(DOCS).parquet(f"{scratch}/docs")
    assert audit_filters(stream, spark.createDataFrame([], LABELS), f"{scratch}/run").collect() == []
    (spark.createDataFrame([(1, None, None, "", 0)], DOCS)).write.parquet(f"{scratch}/one")
    one = audit_filters(spark.readStream.schema(DOCS).parquet(f"{scratch}/one"), spark.createDataFrame([], LABELS), f"{scratch}/two")
    assert rows(one) == plain_audit([(1, None, None)], [])


def test_filters_at_their_limits():
    words = [str(i) for i in range(50)]
    assert failed_filters(" ".join(words).encode()) == 0
    assert failed_filters(" ".join(words[:49]).encode()) == 1
    assert failed_filters(" ".join([*(words * 2)[:65], *["0"] * 35]).encode()) == 2
    text = " ".join(words) + " "
    text += "é" * (380 - len(text))
    assert [failed_filters((text + capitals).encode()) for capitals in ("A" * 20, "A" * 21)] == [0, 4]


def test_single_file_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert rows(filter_audit_job(spark, sf_small)) == plain_audit([tuple(d) for d in docs], [tuple(x) for x in labels])
