"""Document fingerprints from closed syncmers.

A 20-byte substring is an anchor if the smallest of its 5-byte substrings lies
at one of its ends.  That depends on nothing around it, so an anchor stays one
wherever its text is copied.  A fingerprint keeps the anchors with the smallest
hashes and where they lie.  Two fingerprints are as alike as the share of
anchors that they have in common in the same order.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.tables import new_table_path, read_text_table

OUTER, INNER = 20, 5
_WIDTH = OUTER - INNER + 1  # inner substrings of an anchor: a power of two
_ANCHOR = np.dtype([("hash", "<u4"), ("place", "<u4")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def syncmers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all anchors of a text."""
    a = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = len(a) - INNER + 1
    inner = a[:n]
    for i in range(1, INNER):
        inner = inner << np.uint64(8) | a[i : i + n]
    inner = _mixed(inner)
    least, width = inner, 1
    while width < _WIDTH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    places = np.flatnonzero((inner[: len(least)] == least) | (inner[_WIDTH - 1 :] == least))
    hashes = np.zeros(len(places), np.uint64)
    for i in range(0, OUTER, INNER):
        hashes = _mixed(hashes + inner[places + i])
    return hashes.astype(np.uint32), places


def fingerprint(text: str, size: int = 64) -> str:
    """Up to ``size`` anchors in base 64: hash and place, both little-endian 32-bit, by hash.

    A short text without an anchor is one itself; an empty text has none.
    """
    data = text.encode()
    hashes, places = syncmers(data) if len(data) >= OUTER else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    if data and not len(hashes):
        hashes, places = np.array([zlib.crc32(data)], np.uint32), np.zeros(1, np.int64)
    hashes, first = np.unique(hashes, return_index=True)
    places = places[first]
    kept = np.zeros(min(size, len(hashes)), _ANCHOR)
    kept["hash"], kept["place"] = hashes[: len(kept)], places[: len(kept)]
    return base64.b64encode(kept.tobytes()).decode()


def likeness(one: str, other: str, size: int = 64) -> float:
    """How alike two fingerprints are, 0 to 1; two without anchors are alike."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), _ANCHOR) for x in (one, other))
    all_hashes = np.union1d(a["hash"], b["hash"])[:size]
    common, in_a, in_b = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    seen = common <= all_hashes[-1]
    places = b["place"][in_b[seen]][np.argsort(a["place"][in_a[seen]])]
    ends: list[int] = []  # last places of the best orders of each length
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends) / len(all_hashes)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of the following text."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


_FIELDS = {
    "doc_id": None, "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(), "near_next": pa.float64(),
}
_SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(doc_id: object, text: str, own: str, following: str, next_print: str) -> tuple:
    changed = edited(text, following)
    changed_print = fingerprint(changed)
    return doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, changed_print, likeness(own, changed_print), likeness(own, next_print)


def _one_line(data: Column) -> Column:
    return F.translate(F.base64(data), "\r\n", "")


def _stored(compared: DataFrame) -> DataFrame:
    """``compared`` from shared storage.

    The two fingerprints of a row lie side by side as bytes there: they have
    most anchors in common, so they take little room.
    """
    own, changed = (F.unbase64(F.coalesce(c, F.lit(""))) for c in ("fingerprint", "edited_fingerprint"))
    packed = compared.withColumns({"edited_sha256": F.unhex("edited_sha256"), "prints": F.concat(own, changed), "own_size": F.length(own)})
    path = new_table_path(compared.sparkSession, "fingerprints")
    packed = packed.drop("fingerprint", "edited_fingerprint")
    packed.write.option("compression", "zstd").parquet(path)
    rows = compared.sparkSession.read.schema(packed.schema).parquet(path)
    own, changed = F.substring("prints", F.lit(1), F.col("own_size")), F.substring("prints", F.col("own_size") + 1, F.length("prints"))
    columns = {"edited_sha256": F.lower(F.hex("edited_sha256")), "fingerprint": _one_line(own), "edited_fingerprint": _one_line(changed)}
    return rows.withColumns(columns).select(*compared.columns)


def fingerprint_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of each document, of an edited version of it, and their likeness to it and to the next document.

    The next document is the one with the next larger id; after the last comes
    the first.  Null ids come first, equal ids follow the hash of their texts.
    A null text is an empty one.  Each task compares the sorted documents of
    its range; a range's last document is compared afterwards with the first
    of the next range, so two texts a range are kept for it.
    """
    order = ["doc_id", "tie"]
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def batch_of(rows: list[tuple], id_arrow: pa.DataType, more: dict[str, pa.DataType]) -> pa.RecordBatch:
        fields = _FIELDS | {"doc_id": id_arrow} | more
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), fields.values(), strict=True)], list(fields))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = {"text": pa.string(), "part": pa.int32(), "edge": pa.string()}
        part, held = TaskContext.get().partitionId(), None

        def edge(which: str) -> tuple:
            doc_id, text, own = held
            return doc_id, None, None, own, None, None, None, text, part, which

        id_arrow = pa.null()
        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out = []
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True):
                    own = fingerprint(text)
                    if held:
                        out.append((*_compared(*held, text, own), None, part, None))
                        held = doc_id, text, own
                    else:
                        held = doc_id, text, own
                        out.append(edge("first"))
                if out:
                    yield batch_of(out, id_arrow, more)
        if held:
            yield batch_of([edge("last")], id_arrow, more)

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compared(r["doc_id"], r["text"], r["fingerprint"], r["next_text"], r["next_print"]) for r in batch.to_pylist()]
            if rows:
                yield batch_of(rows, batch.schema.field("doc_id").type, {})

    ranged = source.repartitionByRange(*order).sortWithinPartitions(*order)
    compared = _stored(ranged.mapInArrow(compare, f"doc_id {id_type}, {_SCHEMA}, text string, part int, edge string"))
    firsts = compared.filter("edge = 'first'")
    by_part = Window.orderBy("part")
    following = F.coalesce(F.lead("part").over(by_part), F.min("part").over(Window.partitionBy()))
    following = firsts.select("part").withColumn("next_part", following)
    starts = firsts.select(F.col("part").alias("next_part"), F.col("text").alias("next_text"), F.col("fingerprint").alias("next_print"))
    pairs = compared.filter("edge = 'last'").join(following, "part").join(starts, "next_part")
    pairs = pairs.select("doc_id", "text", "fingerprint", "next_text", "next_print")
    inside = compared.filter("edge is null").select(*_FIELDS)
    return inside.unionByName(pairs.mapInArrow(compare_pairs, f"doc_id {id_type}, {_SCHEMA}"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_neighbours(read_text_table(spark, folder, "documents"))
