"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Each hash function gives two
values of a signature, the least and the greatest hash of the set, so half as
many functions are evaluated.  Signatures are cut into bands; documents that
agree on a band may be alike.  Sets are then compared in full.

1. Documents with equal sets form a class, and only classes are compared.
2. Classes that share a band are linked to the least of them, and the
   connected clusters of these links hold all pairs that can be alike.
3. A cluster is compared within blocks and between pairs of blocks.  A task
   holds two blocks at most.  It skips pairs that are connected already and
   returns each class's root, never all pairs.
4. The components of these links give the groups.

With 66 bands of 6 values, two sets with a similarity of 0.80 share no band
with a probability of about two in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.components import components
from gateflow.llm.tables import read_text_table, written

SHINGLE = 5  # words
FUNCTIONS = 198  # hash functions, each with a least and a greatest value
BANDS = 66
BLOCK = 1000  # classes in a block of a large cluster
BROADCAST_ROWS = 500_000  # more rows than this are joined by a shuffle
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(1).integers(0, 2**63, FUNCTIONS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """64-bit hashes of a text's distinct shingles, ascending.

    A-Z count as a-z; words are separated by ASCII white space.  Fewer words
    than a shingle are one; no words, none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    known = _word_hashes()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(len(words), SHINGLE)
    n = len(words) - size + 1
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = _mixed(found + hashes[i : i + n])
    return np.unique(found)


def signature(sets: np.ndarray) -> np.ndarray:
    """Least, then greatest value of each hash function over a set."""
    least = np.full(FUNCTIONS, np.iinfo(np.uint64).max, np.uint64)
    greatest = np.zeros(FUNCTIONS, np.uint64)
    for at in range(0, len(sets), 512):
        hashes = _MULTIPLIERS * sets[at : at + 512]
        np.minimum(least, hashes.min(1), out=least)
        np.maximum(greatest, hashes.max(1), out=greatest)
    return np.concatenate([least, greatest])


def bands(values: np.ndarray) -> np.ndarray:
    """A hash of each band; a band has as many least as greatest values, of different functions."""
    least, greatest = values[:FUNCTIONS].reshape(BANDS, -1), np.roll(values[FUNCTIONS:], FUNCTIONS // 2).reshape(BANDS, -1)
    found = np.arange(BANDS, dtype=np.uint64)
    for column in np.concatenate([least, greatest], 1).T:
        found = _mixed(found + column)
    return found.view(np.int64)


class _Groups:
    """Union-find over the rows of a task."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i


def linked_roots(sets: list[np.ndarray], marks: np.ndarray, percent: int) -> list[int]:
    """Root of each set's group, where sets link if their intersection is ``percent`` of their union or more.

    ``marks`` holds a byte of each signature value.  Pairs whose signatures
    agree far less than linked ones do (by over five standard deviations) are
    not compared in full, nor are pairs in one group already.
    """
    groups = _Groups(len(sets))
    sizes = np.array([len(s) for s in sets])
    full: dict[int, frozenset[int]] = {}
    share = percent / 100
    enough = (share - 5.5 * (share * (1 - share) / marks.shape[1]) ** 0.5) * marks.shape[1]

    def elements(i: int) -> frozenset[int]:
        if i not in full:
            full[i] = frozenset(sets[i].tolist())
        return full[i]

    for i in range(1, len(sets)):
        agree = (marks[:i] == marks[i]).sum(1)
        likely = np.flatnonzero((agree >= enough) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])))
        for j in likely[np.argsort(-agree[likely], kind="stable")].tolist():
            a, b = groups.root(i), groups.root(j)
            if a != b:
                common = len(elements(i) & elements(j))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    groups.above[max(a, b)] = min(a, b)
    return [groups.root(i) for i in range(len(sets))]


def _described(docs: DataFrame) -> DataFrame:
    """Class, bands and set size of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                sizes, classes, keys = [], [], []
                for text in rows.column("text").to_pylist():
                    found = shingles(text or "")
                    sizes.append(len(found))
                    classes.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63 if len(found) else None)
                    keys.append(bands(signature(found)) if len(found) else None)
                columns = [rows.column("doc_id"), rows.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "class", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {id_type}, text_hash long, n_shingles long, class long, bands array<long>")


def _clusters(described: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the classes that share bands, the roots included."""
    keys = described.filter("class is not null").select("class", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("greatest")).filter("least != greatest")
    edges = keys.join(shared, "band").filter("class != least").select("class", "least").distinct()
    found = components(edges)
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def _links(docs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Classes and a root of theirs, from comparing whole sets in each cluster."""
    clusters = written(_clusters(described), "clusters")
    sizes = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    # One document of each class gives its set.
    chosen = described.join(clusters.join(sizes, "root"), F.col("class") == F.col("node"))
    chosen = chosen.groupBy("class", "root", "n_blocks").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    chosen = written(chosen.select("class", "root", "n_blocks", F.col("row.doc_id").alias("chosen_id"), F.col("row.text_hash").alias("chosen_hash")), "compared-classes")
    few = chosen.count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(chosen) if few else chosen, docs["doc_id"].eqNullSafe(F.col("chosen_id")) & (F.col("text_hash") == F.col("chosen_hash")))
    block = F.pmod(F.xxhash64("class"), F.col("n_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: F.struct(F.least(block, other).alias("one"), F.greatest(block, other).alias("two")))
    texts = texts.select("class", "root", "text", pairs.alias("pairs"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                sets = [shingles(t or "") for t in rows.column("text").to_pylist()]
                marks = [(signature(s) >> np.uint64(40)).astype(np.uint8).tobytes() for s in sets]
                columns = [rows.column("class"), rows.column("root"), rows.column("pairs"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(marks, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["class", "root", "pairs", "shingles", "marks"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("class")
        classes = table["class"].to_numpy()
        keep = np.append(True, classes[1:] != classes[:-1])  # rows with equal ids and texts
        table, classes = table.filter(pa.array(keep)), classes[keep]
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(sets), -1)
        roots = classes[linked_roots(sets, marks, percent)]
        return pa.table({"class": classes[roots != classes], "linked": roots[roots != classes]})

    described_texts = texts.mapInArrow(describe, "class long, root long, pairs array<struct<one: int, two: int>>, shingles binary, marks binary")
    dealt = described_texts.withColumn("pair", F.explode(F.array_distinct("pairs"))).select("class", "root", "shingles", "marks", "pair.one", "pair.two")
    return dealt.groupBy("root", "one", "two").applyInArrow(compare, "class long, linked long")


def _grouped(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Id, text hash, set size and group of each row; rows without words have no group."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    described = written(_described(docs), "shingle-classes")
    groups = components(_links(docs, described, percent))
    rows = described.select("doc_id", "text_hash", "n_shingles", "class").join(groups, F.col("class") == F.col("node"), "left")
    return rows.select("doc_id", "text_hash", "n_shingles", F.coalesce("root", "class").alias("group"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link if their shingle sets have an intersection of ``percent``
    of their union or more.  ``component_id`` is the smallest id that links
    reach.  ``kept`` marks the document with that id.  Documents without words
    or with a null text link with nothing.  A document with a null id takes
    part but never gives a group its id, unless all of its ids are null.
    Repeated rows are all returned.
    """
    rows = _grouped(docs, percent, id_col, text_col)
    first = rows.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    rows = rows.join(first, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group left; all columns stay.

    It is the row with the smallest id, and of equal ids the one with the
    smallest text hash; null ids come last.  Rows without words stay, but of
    rows with equal ids and texts only one does.
    """
    rows = _grouped(docs, percent, id_col, text_col).filter("doc_id is not null or group is not null")
    rows = rows.groupBy("doc_id", "text_hash").agg(F.first("group").alias("group"), F.count(F.lit(1)).alias("_n"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = rows.filter("group is not null").groupBy("group").agg(F.min(place).alias("first"))
    kept = F.col("first").isNull() | (F.col("first.text_hash") == F.col("text_hash")) & F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
    rows = rows.join(first, "group", "left").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), kept.alias("_kept"), "_n")
    rows = written(rows.filter("not _kept or _n > 1"), "dropped-or-repeated")
    few = rows.count() <= BROADCAST_ROWS
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    marked = whole.join(F.broadcast(rows) if few else rows, same, "left").filter("_kept is null or _kept")
    once = marked.filter("_n is null or _n = 1").select("row.*")
    if rows.filter("_kept").isEmpty():
        return once
    return once.unionByName(marked.filter("_n > 1").dropDuplicates(["_id", "_hash"]).select("row.*"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_text_table(spark, folder, "documents"))
