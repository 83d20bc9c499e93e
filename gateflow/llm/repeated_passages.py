"""Removing passages of words that stand anywhere else in the corpus, with suffix trees.

A word goes if it lies in a window of ``WINDOW`` words whose sequence also
starts at another place, in the same text or another one.  In the suffix tree of
the corpus, these windows are the leaves below inner nodes that are at least
``WINDOW`` words deep.  No machine could hold that tree, so it is built in
parts.

1. Windows are dealt out by a prefix of a suffix: of all strings of ``PREFIX``
   words inside a window, the one with the smallest hash.  Equal windows have
   equal ones.  (By a window's own first words, each word would be sent once for
   each window around it; this way, windows in a row stay together as a
   segment.)  Prefixes that occur once are counted out before any text is sent.
2. Prefixes whose different segments are too many for one task are made longer:
   their windows are dealt out by all of their words.
3. Each block of segments gets the top of its suffix tree, from the root down.
   A level splits every node by the next words; a node with one leaf is dropped.
   What is left at the depth of a window is repeated.

A window's fate depends on its words alone, so equal texts share one result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.llm.tables import new_table_path, read_text_table

WINDOW = 35  # words
PREFIX = 8
EDGE = 5  # words by which a level of a tree is deeper; divides WINDOW
BLOCK = 1 << 23  # bytes of different segments under one tree
BROADCAST_ROWS = 2_000_000  # of numbers; longer tables are joined by a shuffle
_STEP = 1 << 20  # windows that are searched for prefixes at a time
_PLACE = np.uint64(_STEP * 2 - 1)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_TEXT = ["text_high", "text_low"]
_RUNS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _strings(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each string of ``n`` words."""
    found = np.full(max(len(words) - n + 1, 0), n, np.uint64)
    for i in range(n):
        found = _mixed(found + words[i : i + len(found)])
    return found


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_KNOWN = _WordHashes()


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of a text's words, taken in stretches so that only numbers are held for a long one."""
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(text):
        space = _SPACE.search(text, at + (1 << 22)) if len(text) - at > 1 << 22 else None
        end = space.start() if space else len(text)
        words = text[at:end].split()
        found.append(np.fromiter(map(_KNOWN.__getitem__, words), np.uint64, len(words)))
        at = end
    return np.concatenate(found)


def segments(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix, first window and number of windows of each run of windows that share a prefix at one place."""
    found = [(np.zeros(0, np.int64),) * 3]
    for at in range(0, len(words) - WINDOW + 1, _STEP):
        hashes = _strings(words[at : at + _STEP + WINDOW - 1], PREFIX)
        least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first
        span, windows, width = WINDOW - PREFIX + 1, len(hashes) - (WINDOW - PREFIX), 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:windows], least[span - width : span - width + windows])
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        found.append((hashes[(least[starts] & _PLACE).astype(np.int64)].view(np.int64), starts + at, np.diff(np.append(starts, windows))))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words that windows at these ascending places cover."""
    cuts = np.flatnonzero(np.diff(starts) > WINDOW) + 1
    return [(int(p[0]), int(p[-1]) + WINDOW) for p in np.split(starts, cuts)] if len(starts) else []


def repeated_in_tree(texts: list[bytes], times: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each segment, the stretches of repeated windows, from the top of the suffix tree of all.

    ``times`` says how often each segment occurs.
    """
    words = [word_hashes(t) for t in texts]
    sizes = np.array([len(w) for w in words])
    windows = sizes - WINDOW + 1
    segment = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    edges = _strings(np.concatenate([*words, np.zeros(EDGE, np.uint64)]), EDGE)
    leaf = offset + np.repeat(np.cumsum(sizes) - sizes, windows)
    node = np.zeros(len(leaf), np.uint64)
    for depth in range(0, WINDOW, EDGE):
        _, node = np.unique(_mixed(node + np.uint64(1)) + edges[leaf + depth], return_inverse=True)
        inner = np.bincount(node, np.minimum(times[segment], 2))[node] > 1
        leaf, segment, offset, node = leaf[inner], segment[inner], offset[inner], node[inner].astype(np.uint64)
    ends = np.searchsorted(segment, np.arange(len(texts) + 1))
    return [_runs(offset[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = new_table_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """Each text with 128 bits that stand for it."""
    return docs.select(F.xxhash64(text_col).alias("text_high"), F.xxhash64(F.lit(1), text_col).alias("text_low"), F.col(text_col).cast("binary").alias("text"))


def _slices(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def _prefixes(texts: DataFrame) -> DataFrame:
    """Prefix, text and place of each segment."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            found = [segments(word_hashes(t or b"")) for t in rows.column("text").to_pylist()]
            prefix, start, windows = map(np.concatenate, zip(*found, strict=True))
            at = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(prefix), *(rows.column(c).take(at) for c in _TEXT), pa.array(start, pa.int32()), pa.array(windows, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", *_TEXT, "start", "windows"])

    return texts.mapInArrow(find, "prefix long, text_high long, text_low long, start int, windows int")


def _cut(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The words of each segment in ``places``, which has a row per text.

    Copies of a text are counted before any is sent.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            prefix, start, parts, at = [], [], [], []
            for i, (text, found) in enumerate(zip(rows.column("text").to_pylist(), rows.column("places").to_pylist(), strict=True)):
                words = text.split()
                for p in found:
                    prefix.append(p["prefix"])
                    start.append(p["start"])
                    parts.append(b" ".join(words[p["start"] : p["start"] + p["windows"] + WINDOW - 1]))
                    at.append(i)
            ids = [rows.column(c).take(pa.array(at, pa.int64())) for c in (*_TEXT, "n")]
            columns = [pa.array(prefix, pa.int64()), *ids, pa.array(start, pa.int32()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", *_TEXT, "n", "start", "segment"])

    different = texts.groupBy(*_TEXT).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("n"))
    joined = different.join(places, _TEXT).select(*_TEXT, "n", "text", "places")
    return joined.mapInArrow(cut, "prefix long, text_high long, text_low long, n long, start int, segment binary")


def _from_trees(different: DataFrame) -> DataFrame:
    """Segments and their stretches of repeated windows; a prefix lies whole in one block."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, times, held, last = [], [], 0, None

        def settled() -> pa.RecordBatch:
            runs = repeated_in_tree(texts, np.array(times))
            some = [i for i, r in enumerate(runs) if r]
            return pa.RecordBatch.from_arrays([pa.array([texts[i] for i in some], pa.binary()), pa.array([runs[i] for i in some], _RUNS)], ["segment", "runs"])

        for rows in _slices(batches, 4096):
            for prefix, text, n in zip(*(rows.column(c).to_pylist() for c in ("prefix", "segment", "n")), strict=True):
                if held >= BLOCK and prefix != last:
                    yield settled()
                    texts, times, held = [], [], 0
                texts.append(text)
                times.append(n)
                held += len(text)
                last = prefix
        if texts:
            yield settled()

    dealt = different.repartition("prefix").sortWithinPartitions("prefix").select("prefix", "segment", "n")
    return dealt.mapInArrow(grow, "segment binary, runs array<struct<begin: int, end: int>>")


def _from_whole_windows(different: DataFrame) -> DataFrame:
    """The same for segments of very common prefixes, whose windows are dealt out by all their words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches, 1024):
            words = [word_hashes(t) for t in rows.column("segment").to_pylist()]
            windows = [np.stack([_strings(w, WINDOW), _strings(_mixed(w + np.uint64(7)), WINDOW)], 1).view(np.int64) for w in words]
            at = np.repeat(np.arange(len(words)), [len(w) for w in windows])
            offset = np.concatenate([np.arange(len(w), dtype=np.int32) for w in windows])
            high, low = np.concatenate(windows).T
            columns = [rows.column("key").take(pa.array(at)), pa.array(offset), pa.array(high.copy()), pa.array(low.copy()), rows.column("n").take(pa.array(at))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "offset", "high", "low", "n"])

    keyed = different.withColumn("key", F.xxhash64("segment"))
    windows = keyed.select("key", "segment", "n").mapInArrow(split, "key long, offset int, high long, low long, n long")
    repeated = windows.groupBy("high", "low").agg(F.sum("n").alias("times")).filter("times > 1").select("high", "low")
    hits = windows.join(repeated, ["high", "low"]).groupBy("key").agg(
        F.collect_list(F.struct(F.col("offset").alias("begin"), (F.col("offset") + WINDOW).alias("end"))).alias("runs")
    )
    return keyed.join(hits, "key").select("segment", "runs")


def _narrow(table: DataFrame, rows: int) -> DataFrame:
    """``table``, marked to be sent to all tasks if it has no more rows than this."""
    return F.broadcast(table) if table.count() <= rows else table


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``text_high``, ``text_low`` and ``spans`` (words from ``begin`` to before ``end``) of texts with repeated windows."""
    shared = _prefixes(texts).groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("prefix")
    shared = _saved(shared, "shared-prefixes")
    place = F.struct("prefix", "start", "windows")
    places = _prefixes(texts).join(_narrow(shared, BROADCAST_ROWS), "prefix").groupBy(*_TEXT).agg(F.collect_set(place).alias("places"))
    places = _saved(places, "shared-places")
    found = _saved(_cut(texts, places.hint("merge")), "shared-segments")

    different = _saved(found.groupBy("prefix", "segment").agg(F.sum("n").alias("n")), "different-segments")
    large = different.groupBy("prefix").agg(F.sum(F.length("segment")).alias("size")).filter(F.col("size") > BLOCK).select("prefix")
    large = F.broadcast(_saved(large, "large-prefixes"))  # at most a row for each BLOCK bytes of segments
    runs = _from_trees(different.join(large, "prefix", "left_anti")).unionByName(_from_whole_windows(different.join(large, "prefix")))

    key = F.xxhash64("segment").alias("key"), F.xxhash64(F.lit(1), "segment").alias("other_key")
    hits = found.select(*_TEXT, "start", *key).join(runs.select(*key, "runs"), ["key", "other_key"])
    hits = hits.select(*_TEXT, "start", F.explode("runs").alias("run"))
    span = F.struct((F.col("start") + F.col("run.begin")).alias("begin"), (F.col("start") + F.col("run.end")).alias("end"))
    return _saved(hits.groupBy(*_TEXT).agg(F.collect_set(span).alias("spans")), "repeated-spans")


def cut_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, and the struct ``passages``: ``n_words``, ``n_removed`` and ``kept``.

    Words are runs of bytes other than ASCII white space and are compared as
    they are.  ``kept`` holds the words left, joined by single spaces.  A null
    text has no words.  Repeated rows count as repeated texts.  A column of
    ``docs`` with the name ``passages`` is replaced.
    """
    names = [c for c in docs.columns if c != "passages"]
    spans = repeated_spans(_keyed(docs, text_col)).hint("merge")  # they grow with the texts
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64(text_col).alias("text_high"), F.xxhash64(F.lit(1), text_col).alias("text_low"))
    rows = rows.join(spans, _TEXT, "left").select("row", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])
        for part in _slices(batches):
            out = []
            texts = part.column("row").field(text_col).cast(pa.binary())
            for text, found in zip(texts.to_pylist(), part.column("spans").to_pylist(), strict=True):
                words = (text or b"").split()
                kept, at = [], 0
                for begin, end in sorted((s["begin"], s["end"]) for s in found or []):
                    kept += words[at:begin]
                    at = max(at, end)
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(out, result)], ["row", "passages"])

    schema = T.StructType([T.StructField("row", docs.select(*names).schema), *T.StructType.fromDDL("passages struct<n_words: long, n_removed: long, kept: binary>")])
    return rows.mapInArrow(remove, schema).select("row.*", "passages")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages of words leaves of every document."""
    cut = cut_passages(read_text_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
