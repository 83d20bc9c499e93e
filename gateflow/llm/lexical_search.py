"""Ranked lexical search by dense matrix products.

Every item (a short text that is looked for) ranks all documents by the terms
they share.  A term weighs more the fewer documents hold it, and counts for
less the longer the document is.  All parts of a score are whole numbers.

1. Items are taken in blocks of bounded size.  One pass over the corpus counts,
   for a block's terms, the documents that hold them.
2. A second pass scores.  A tile of items has a compact vocabulary: only its own
   terms.  Its matrix of weights times a matrix with what each term adds to each
   document of a tile gives all scores at once.  The product runs in doubles,
   which are exact below 2**53, so vocabularies are cut where a sum could pass it.
3. Each task keeps the best documents of each item, ties by id, and a window
   over these few rows ranks them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gateflow.llm.tables import read_text_table

TOP = 20
EXACT = 2**53  # doubles hold all whole numbers below it
GREATEST_PART = 10**6  # a term adds less than this to a document, before its weight
TILE_ITEMS = 256
TILE_TERMS = 8192
TILE_DOCS = 256
BLOCK_ITEMS = 4096
BLOCK_BYTES = 1 << 23  # of item texts that one pass over the corpus looks for

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z."""
    return text.translate(_TERM_BYTES).split()


def term_weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def exact_tiles(counts: np.ndarray, weights: np.ndarray, exact: int = EXACT, most_terms: int = TILE_TERMS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cuts items' term counts (items x terms) into tiles of columns: term numbers and weighted counts.

    No item can get a sum of ``exact`` or more from one tile.  A term that an
    item repeats too often for that is spread over several columns.
    """
    tiles, chosen, columns = [], [], []
    sums = np.zeros(len(counts), object)
    for term in np.flatnonzero(weights):
        unit = int(weights[term]) * GREATEST_PART
        left = counts[:, term].astype(np.int64)
        while left.any():
            part = np.minimum(left, max((exact - 1) // unit, 1))
            added = part.astype(object) * unit
            if chosen and (len(chosen) == most_terms or (sums + added).max() >= exact):
                tiles.append((np.array(chosen), np.stack(columns, 1)))
                chosen, columns, sums = [], [], np.zeros(len(counts), object)
            chosen.append(term)
            columns.append(part * float(weights[term]))
            sums = sums + added
            left = left - part
    if chosen:
        tiles.append((np.array(chosen), np.stack(columns, 1)))
    return tiles


class _Best:
    """The ``top`` best documents of each item so far; equal scores go by ascending id, null ids last."""

    def __init__(self, n_items: int, top: int):
        self.top, self.room = top, 8 * top * n_items
        self.least = np.ones(n_items, np.int64)
        self.held: list[tuple[np.ndarray, ...]] = []
        self.n_held = 0

    def add(self, first_item: int, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self.least[first_item : first_item + len(scores), None])
        self.held.append((item + first_item, scores[item, doc], ids[doc], no_id[doc]))
        self.n_held += len(item)
        if self.n_held > self.room:
            self.rows()

    def rows(self) -> tuple[np.ndarray, ...]:
        """Item number, score, id and whether the id is null."""
        if not self.held:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        item, score, ids, no_id = map(np.concatenate, zip(*self.held, strict=True))
        order = np.lexsort((ids, no_id, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order, item = order[place < self.top], item[place < self.top]
        full = np.flatnonzero(place[place < self.top] == self.top - 1)
        self.least[item[full]] = score[order][full]
        self.held, self.n_held = [(item, score[order], ids[order], no_id[order])], len(item)
        return self.held[0]


def _term_numbers(rows: pa.RecordBatch, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each document; then document, term and count of each known term in a document."""
    n_terms, known = [], []
    for text in rows.column("text").cast(pa.binary()).to_pylist():
        found = terms(text or b"")
        n_terms.append(len(found))
        numbers = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int64, len(found))
        known.append(numbers[numbers >= 0])
    doc = np.repeat(np.arange(len(known)), [len(k) for k in known])
    pairs, counts = np.unique(doc * len(vocabulary) + np.concatenate(known), return_counts=True)
    return np.array(n_terms), pairs // len(vocabulary), pairs % len(vocabulary), counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TILE_DOCS):
            yield batch.slice(at, TILE_DOCS)


def _holding(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each term of ``vocabulary``."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 2, np.int64)
        for rows in _slices(batches):
            n_terms, _, term, _ = _term_numbers(rows, vocabulary)
            found[:size] += np.bincount(term, minlength=size)
            found[size:] += (n_terms > 0).sum(), n_terms.sum()
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["number", "n"])

    totals = np.zeros(size + 2, np.int64)
    for number, n in docs.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        totals[number] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def _ranked_block(docs: DataFrame, items: list[tuple[object, str]], item_type: pa.DataType, schema: str, top: int) -> DataFrame:
    """The best documents of each task for a block of items, still unranked."""
    counted = [Counter(terms(text.encode())) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    n_docs, n_all, holding = _holding(docs, vocabulary) if vocabulary else (0, 0, np.zeros(0, np.int64))
    weights = np.array([term_weight(n_docs, int(n)) if n else 0 for n in holding], np.int64)
    tiles = []
    for at in range(0, len(items), TILE_ITEMS):
        own = sorted({vocabulary[t] for c in counted[at : at + TILE_ITEMS] for t in c})
        place = {term: i for i, term in enumerate(own)}
        counts = np.zeros((len(counted[at : at + TILE_ITEMS]), len(own)), np.int64)
        for row, c in enumerate(counted[at : at + TILE_ITEMS]):
            for term, n in c.items():
                counts[row, place[vocabulary[term]]] = n
        own = np.array(own, np.int64)
        tiles.append((at, len(counts), [(own[chosen], matrix) for chosen, matrix in exact_tiles(counts, weights[own])]))
    ids = pa.array([i for i, _ in items], item_type)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(items), top)
        for rows in _slices(batches):
            n_terms, doc, term, count = _term_numbers(rows, vocabulary)
            length = np.array([75 + 25 * n * n_docs // n_all for n in n_terms.tolist()], np.int64)
            added = 10**9 * count // (1000 * count + 12 * length[doc])
            doc_ids = rows.column("doc_id")
            no_id, doc_ids = doc_ids.is_null().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy()
            for first, n_items, matrices in tiles:
                scores = np.zeros((n_items, rows.num_rows), np.int64)
                for chosen, matrix in matrices:
                    own = np.unique(chosen)
                    row = np.minimum(np.searchsorted(own, term), len(own) - 1)
                    here = own[row] == term
                    parts = np.zeros((len(own), rows.num_rows))
                    parts[row[here], doc[here]] = added[here]
                    scores += (matrix @ (parts if len(own) == len(chosen) else parts[np.searchsorted(own, chosen)])).astype(np.int64)
                best.add(first, scores, doc_ids, no_id)
        item, scores, doc_ids, no_id = best.rows()
        columns = [pa.array(item), ids.take(pa.array(item)), pa.array(doc_ids, pa.int64(), mask=no_id), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return docs.filter(F.lit(n_all > 0)).mapInArrow(score, schema)


def _blocks(rows: Iterable) -> Iterator[list[tuple[object, str]]]:
    block, held = [], 0
    for item_id, text in rows:
        block.append((item_id, text))
        held += len(text.encode())
        if len(block) == BLOCK_ITEMS or held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are ignored.  Documents that share
    no weighty term with an item aren't ranked for it.  Equal scores go by
    ascending ``doc_id``, null ids last.  Null and empty texts have no terms.
    Equal rows of ``items`` count once; rows with one id and different texts
    are ranked each on its own.  Repeated rows of ``docs`` are all ranked.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    id_type = items.schema["item_id"].dataType
    schema = f"item long, item_id {id_type.simpleString()}, doc_id long, score long"
    wanted = items.filter("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    found = [_ranked_block(docs, block, to_arrow_type(id_type), schema, top) for block in _blocks(wanted.toLocalIterator())]
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = [f.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top) for f in found]
    if not ranked:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked).select("item_id", "rank", "doc_id", "score")


def lexical_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, from all documents."""
    return search(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark"))
