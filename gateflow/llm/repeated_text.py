"""Removing passages that an earlier document holds already, with suffix arrays.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller id.  One suffix array of all texts would not fit
anywhere, so the strings are first dealt out such that equal ones meet:

1. The anchor of a window is its 16-byte substring with the smallest hash.
   Equal windows have equal anchors.  Windows in a row with one anchor make a
   segment.  Only hashes and places are sent to find segments that a smaller id
   has from end to end, which go as they are, and different segments that share
   an anchor and the 16 bytes before or after it, as all with an equal window do.
   Anchors take turns, so that only a part of all segments is on disk at a time.
   Where an anchor's segments are too many for one task, their windows are
   dealt out again by their two smallest hashes, then by more.
2. Of different segments with one anchor, the text of the smallest id's is gathered.
   Blocks of them get a suffix array, in which equal windows are neighbours,
   and so each window learns the smallest id that has it.  Stretches without a
   window of another one, by hashes, or equal to it from end to end need none.
3. Each document looks up its segments and drops the windows of smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.llm.suffix_arrays import suffix_array
from gateflow.llm.tables import read_text_table, written

WINDOW = 50  # bytes
_ANCHOR = 16
_ANCHOR_BITS = np.uint64((1 << 40) - 1)  # of an anchor's hash; different anchors with one hash only cost some time
_SIDE_BITS = 16  # of the hashes of what stands before and after an anchor
_STEP = 1 << 15  # bytes that are searched for anchors at a time: few enough for a processor's cache, and places fit in 24 bits
_PLACE = np.uint64((1 << 24) - 1)
TURNS = 3  # the segments of a third of all anchors are on disk at a time
BLOCK = 200_000  # bytes under one suffix array; one anchor has no more
BROADCAST_ANCHORS = 2_000_000  # more places of shared anchors than this are joined by a shuffle
BROADCAST_ROWS = 300_000
_ALONE = 10_000  # segments that are held back before they are sent on


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 16-byte substring."""
    eight = data.astype(np.uint64)
    for shift in (1, 2, 4):
        eight = eight[:-shift] << np.uint64(8 * shift) | eight[shift:]
    mixed = (eight[:-8] ^ (eight[:-8] >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + eight[8:]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _window_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of strings with these sizes: the string's number and the window's start in it."""
    windows = sizes - WINDOW + 1
    number = np.repeat(np.arange(len(sizes)), windows)
    return number, np.arange(len(number)) - np.repeat(np.cumsum(windows) - windows, windows)


def _segments_of_pieces(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    """The same as ``segments_of``, for pieces of texts: the text's number, where the piece starts in it, and its bytes."""
    text, offset = np.array([p[:2] for p in pieces]).T
    sizes = np.array([len(p[2]) for p in pieces])
    hashes = _hashes(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8))
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first
    width, windows = 1, len(hashes) - (WINDOW - _ANCHOR)
    while 2 * width <= WINDOW - _ANCHOR + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:windows], least[-windows:])
    number, start = _window_places(sizes)
    at = start + (np.cumsum(sizes) - sizes)[number]
    anchor_at = (least[at] & _PLACE).astype(np.int64)
    first = np.flatnonzero((start == 0) | np.append(True, anchor_at[1:] != anchor_at[:-1]))
    begins, ends = at[first], at[np.append(first[1:], len(at)) - 1] + WINDOW
    strings = (ends - begins).astype(np.uint64)
    for reach in range(0, 2 * WINDOW, _ANCHOR):  # these substrings cover the longest segment
        strings = (strings ^ (strings >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[np.minimum(begins + reach, ends - _ANCHOR)]
    number, at = number[first], anchor_at[first]
    before = np.where(at - _ANCHOR >= begins, _side(hashes[np.maximum(at - _ANCHOR, 0)]), 0)
    after = np.where(at + 2 * _ANCHOR <= ends, _side(hashes[np.minimum(at + _ANCHOR, len(hashes) - 1)]), 0)
    strings = strings << np.uint64(_SIDE_BITS) | before.astype(np.uint64)
    anchors = (hashes[at] & _ANCHOR_BITS).view(np.int64)
    return text[number], anchors, strings.view(np.int64), after, start[first] + offset[number], ends - begins


def _side(hashes: np.ndarray) -> np.ndarray:
    """Some bits of hashes, never 0, which stands for bytes that are not in the segment."""
    return np.maximum((hashes >> np.uint64(64 - _SIDE_BITS)).astype(np.int64), 1)


def _hashed_segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Each run of windows with one anchor: the text's number, three hashes, start and size.

    The hashes are those of the anchor, of the whole run, and of the 16 bytes
    after the anchor.  The last bits of the second are a hash of the 16 bytes
    before the anchor.
    """
    found, block, held = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - WINDOW + 1, _STEP):
            block.append((i, at, text[at : at + _STEP + WINDOW - 1]))
            held += len(block[-1][2])
            if held >= _STEP:
                found.append(_segments_of_pieces(block))
                block, held = [], 0
    if block:
        found.append(_segments_of_pieces(block))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 6


def segments_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Each run of windows with one anchor: the text's number, hashes of the anchor and of the whole run, start and size."""
    number, anchors, strings, _, starts, sizes = _hashed_segments(texts)
    return number, anchors, strings, starts, sizes


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and end of each run of windows with one anchor."""
    _, anchors, _, starts, sizes = segments_of([data])
    return anchors, starts, starts + sizes


def first_owners(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each window of each text, the least owner of a text that has it.

    All texts lie under one suffix array, where equal windows are neighbours.
    """
    joined = b"\0".join(texts)
    sizes = np.array([len(t) for t in texts])
    windows = sizes - WINDOW + 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    order = np.array(suffix_array([b + 1 for b in joined] + [0]))
    owner = np.full(len(order), -1, np.int64)
    at = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    owner[at] = np.repeat(owners, windows)
    order = order[owner[order] >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), WINDOW)[order]
    runs = np.flatnonzero(np.append(True, (strings[1:] != strings[:-1]).any(1)))
    least = np.minimum.reduceat(owner[order], runs)
    owner[order] = np.repeat(least, np.diff(np.append(runs, len(order))))
    return np.split(owner[at], np.cumsum(windows)[:-1])


def _met_twice(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, start and whether its hash occurs twice, of each window of the strings."""
    sizes = np.array([len(s) for s in strings])
    number, start = _window_places(sizes)
    parts = _hashes(np.frombuffer(b"".join(strings), np.uint8))
    at = start + (np.cumsum(sizes) - sizes)[number]
    hashes = parts[at]
    for offset in (_ANCHOR, 2 * _ANCHOR, WINDOW - _ANCHOR):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + parts[at + offset]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    return number, start, twice


def least_owners(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """The same as ``first_owners``, with a suffix array only of the stretches that overlap others.

    Most texts meet by chance and have no window in common, and most stretches
    that two texts share are equal from end to end.
    """
    number, start, twice = _met_twice(texts)
    result = owners[number]
    begins = np.flatnonzero(twice & ((start == 0) | ~np.append(False, twice[:-1])))
    ends = np.flatnonzero(twice & np.append((start[1:] == 0) | ~twice[1:], True)) + 1
    if len(begins):
        places = zip(number[begins].tolist(), start[begins].tolist(), (ends - begins).tolist(), strict=True)
        stretches = [texts[i][a : a + n + WINDOW - 1] for i, a, n in places]
        known: dict[bytes, int] = {}
        which = np.array([known.setdefault(s, len(known)) for s in stretches])
        least = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(least, which, result[begins])
        different = list(known)
        inner, _, again = _met_twice(different)
        found: list = least.tolist()
        overlapping = np.unique(inner[again])
        if len(overlapping):
            for i, x in zip(overlapping.tolist(), first_owners([different[i] for i in overlapping], least[overlapping]), strict=True):
                found[i] = x
        for a, b, i in zip(begins.tolist(), ends.tolist(), which.tolist(), strict=True):
            result[a:b] = found[i]
    return np.split(result, np.flatnonzero(start == 0)[1:])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole rows, their text and rank, and a hash of the text that tells rows with equal ids apart."""
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    return docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), rank.alias("_rank"), F.xxhash64(text_col).alias("_row"))


def _places_of(docs: DataFrame, text_col: str, turn: int | None) -> DataFrame:
    """Place of each segment, with hashes of its anchor, of the whole segment and of what follows the anchor.

    With a ``turn``, only of the anchors that have it.
    """
    names = ["_rank", "_row", "start", "tail", "anchor", "string"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                rows = batch.slice(at, 128)
                found = _hashed_segments([(t or "").encode() for t in rows.column("text").to_pylist()])
                if turn is not None:
                    found = tuple(x[found[1] % TURNS == turn] for x in found)
                number, anchors, strings, after, starts, sizes = found
                ids = [rows.column(c).take(pa.array(number)) for c in ("_rank", "_row")]
                tails = pa.array(after << 8 | sizes, pa.int32())  # one number of both, as all segments are sent
                yield pa.RecordBatch.from_arrays([*ids, pa.array(starts, pa.int32()), tails, pa.array(anchors), pa.array(strings)], names)

    source = docs.select("_rank", "_row", F.col(text_col).alias("text"))
    return source.mapInArrow(find, "_rank long, _row long, start int, tail int, anchor long, string long")


def _shared_places(docs: DataFrame, text_col: str, turn: int | None = None) -> DataFrame:
    """For each row, its segments that need a closer look.  Only numbers are sent.

    ``copies`` has the stretches of segments that a smaller id has from end to
    end, as ``start * 256 + size``.  ``places`` has those that no smaller id has,
    but whose anchor stands, after or before the same bytes, in a different
    segment of another row, so that some of their windows may be there.
    """
    same, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "string")
    found = _places_of(docs, text_col, turn).withColumns({"first": F.min("_rank").over(same), "last": F.max("_rank").over(same)}).filter("first < last")
    found = found.withColumn("least", F.min("_rank").over(equal))  # the rows of an anchor are together already
    found = found.withColumn("several", F.min("string").over(same) < F.max("string").over(same))
    copied = F.col("_rank") > F.col("least")
    found = found.filter(copied | F.col("several"))
    sides = {"before": F.col("string").bitwiseAND((1 << _SIDE_BITS) - 1), "after": F.shiftright("tail", 8)}
    found = found.withColumns(sides | {"size": F.col("tail").bitwiseAND(255)})
    for side in sides:
        alike = Window.partitionBy("anchor", side)
        met = (F.min("string").over(alike) < F.max("string").over(alike)) & (F.min("_rank").over(alike) < F.max("_rank").over(alike))
        found = found.withColumn(f"met_{side}", (F.col(side) != 0) & met)
    found = found.filter(copied | F.col("met_before") | F.col("met_after"))
    return found.groupBy("_rank", "_row").agg(
        F.collect_set(F.when(copied, F.col("start").cast("long") * 256 + F.col("size"))).alias("copies"),
        F.collect_set(F.when(~copied, F.struct("anchor", "start", "size"))).alias("places"),
    )


def _segments_at(docs: DataFrame, places: DataFrame, text_col: str) -> DataFrame:
    """The segments at given places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                rows = batch.slice(at, 128)
                texts = [(t or "").encode() for t in rows.column("text").to_pylist()]
                lengths, counts = np.array([len(t) for t in texts]), np.diff(rows.column("places").offsets.to_numpy())
                number = np.repeat(np.arange(len(texts)), counts)
                anchors, starts, sizes = (rows.column("places").flatten().field(c).to_numpy() for c in ("anchor", "start", "size"))
                inside = starts + sizes <= lengths[number]
                number, anchors, starts, sizes = number[inside], anchors[inside], starts[inside], sizes[inside]
                offsets = np.append(0, sizes.cumsum()).astype(np.int32)
                begins = np.cumsum(lengths)[number] - lengths[number] + starts
                taken = np.repeat((begins - offsets[:-1]).astype(np.int32), sizes) + np.arange(offsets[-1], dtype=np.int32)
                data = np.frombuffer(b"".join(texts), np.uint8)[taken]
                strings = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                ids = [rows.column(c).take(pa.array(number)) for c in ("_rank", "_row")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(anchors), pa.array(starts, pa.int64()), strings], ["_rank", "_row", "anchor", "start", "segment"])

    source = docs.select("_rank", "_row", F.col(text_col).alias("text")).join(places, ["_rank", "_row"])
    return source.select("_rank", "_row", "text", "places").mapInArrow(cut, "_rank long, _row long, anchor long, start long, segment binary")


def split_segments(strings: list[bytes], n_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same ``n_least`` smallest hashes: the string's number, a key of the hashes, start and end."""
    sizes = np.array([len(s) for s in strings])
    number, start = _window_places(sizes)
    hashes = _hashes(np.frombuffer(b"".join(strings), np.uint8)).view(np.uint64)
    of_window = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW - _ANCHOR + 1)[start + (np.cumsum(sizes) - sizes)[number]]
    keys = np.full(len(number), n_least, np.uint64)
    for column in np.sort(of_window, 1)[:, :n_least].T:
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + column
    first = np.flatnonzero((start == 0) | np.append(True, keys[1:] != keys[:-1]))
    last = np.append(first[1:], len(number)) - 1
    return number[first], keys[first].view(np.int64), start[first], start[last] + WINDOW


def _dealt_again(found: DataFrame, n_least: int) -> DataFrame:
    """The windows of segments in shorter segments, whose anchors are keys of several hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                strings = rows.column("segment").to_pylist()
                number, keys, starts, ends = split_segments(strings, n_least)
                parts = [strings[i][a:b] for i, a, b in zip(number.tolist(), starts.tolist(), ends.tolist(), strict=True)]
                ids = [rows.column(c).take(pa.array(number)) for c in ("_rank", "_row")]
                begins = rows.column("start").to_numpy()[number] + starts
                yield pa.RecordBatch.from_arrays([*ids, pa.array(keys), pa.array(begins), pa.array(parts, pa.binary())], ["_rank", "_row", "anchor", "start", "segment"])

    return found.select("_rank", "_row", "start", "segment").mapInArrow(split, "_rank long, _row long, anchor long, start long, segment binary")


def fitting_segments(found: DataFrame) -> DataFrame:
    """``found`` with the segments of every anchor dealt out until the different ones fit in a block.

    The last keys hold all hashes of a window, so only equal windows, or
    turns of one periodic text, are left together.
    """
    fitting, rest = None, found
    for n_least in (2, 4, 8, 16, WINDOW - _ANCHOR + 1):
        size = F.sum(F.length("segment"))
        many = rest.groupBy("anchor").agg(size.alias("size")).filter(F.col("size") > BLOCK).select("anchor")
        different = rest.join(F.broadcast(written(many, "common-anchors")), "anchor").groupBy("anchor", "segment").agg(F.min("_rank").alias("least"), F.max("_rank").alias("greatest"))
        large = different.groupBy("anchor").agg(size.alias("size"), (F.min("least") < F.max("greatest")).alias("shared"))
        large = written(large.filter(F.col("size") > BLOCK).select("anchor", "shared"), "large-anchors")
        if large.isEmpty():
            break
        small = rest.join(F.broadcast(large), "anchor", "left_anti").select(*found.columns)
        fitting = small if fitting is None else fitting.unionByName(small)
        rest = written(_dealt_again(rest.join(F.broadcast(large.filter("shared")), "anchor"), n_least), "segments-dealt-again")
    return rest if fitting is None else fitting.unionByName(rest.select(*found.columns))


def _owned(distinct: DataFrame) -> DataFrame:
    """Runs of windows of each different segment that a smaller id has than the largest with that segment."""
    names = ["segment", "runs"]
    run = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("owner", pa.int64())]))

    def settle(rows: list[tuple], alone: list[tuple]) -> pa.RecordBatch:
        """``alone``: segments without another at their anchor, whose windows are all their own."""
        texts, found = [r[1] for r in alone], [[(0, len(r[1]), r[2])] for r in alone]
        if rows:
            _, several, least, greatest = zip(*rows, strict=True)
            for text, owners, most in zip(several, least_owners(list(several), np.array(least)), greatest, strict=True):
                if owners.min() >= most:
                    continue
                cuts = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
                runs = [(int(a), int(b) - 1 + WINDOW, int(owners[a])) for a, b in zip(cuts, cuts[1:], strict=False) if owners[a] < most]
                if runs:
                    texts.append(text)
                    found.append(runs)
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(found, run)], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple] = []
        alone: list[tuple] = []
        held = 0
        for _, rows in groupby((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)), itemgetter(0)):
            group = list(rows)
            if min(r[2] for r in group) == max(r[3] for r in group):  # one document has the anchor
                continue
            if len(group) == 1:
                alone += group
            else:
                block += group
                held += sum(len(r[1]) for r in group)
            if held >= BLOCK or len(alone) >= _ALONE:
                yield settle(block, alone)
                block, alone, held = [], [], 0
        yield settle(block, alone)

    dealt = distinct.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "segment", "least", "greatest")
    return dealt.mapInArrow(sort, "segment binary, runs array<struct<begin: int, end: int, owner: long>>")


def _united(number: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal stretches that spans of numbered texts cover: the text's number, start and end."""
    base = number.astype(np.int64) << 32  # texts in a row, too far apart to touch
    order = np.argsort(base + starts)
    starts, ends = (base + starts)[order], np.maximum.accumulate((base + ends)[order])
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    number = starts[first] >> 32
    return number, starts[first] - (number << 32), ends[last] - (number << 32)


def _repeats(docs: DataFrame, text_col: str) -> DataFrame:
    """``_rank``, ``_row`` and ``_edges``: start and end of each stretch to remove, for documents that have any."""
    places = reduce(DataFrame.unionByName, [written(_shared_places(docs, text_col, turn), "shared-places") for turn in range(TURNS)])
    unsettled = places.filter(F.size("places") > 0).groupBy("_rank", "_row").agg(F.flatten(F.collect_list("places")).alias("places"))
    few = places.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0] <= BROADCAST_ANCHORS
    found = _segments_at(docs, F.broadcast(unsettled) if few else unsettled.hint("merge"), text_col)
    found = written(found, "shared-segments")
    found = fitting_segments(found)
    distinct = found.groupBy("anchor", "segment").agg(F.min("_rank").alias("least"), F.max("_rank").alias("greatest"))
    key = F.xxhash64("segment").alias("key")
    owned = _owned(distinct).select(key, "runs")
    hits = found.select("_rank", "_row", F.col("start").cast("int").alias("start"), key).join(owned, "key")
    hits = hits.select("_rank", "_row", "start", F.explode("runs").alias("run")).filter("run.owner < _rank")
    span = (F.col("start") + F.col("run.begin")).cast("long") * 256 + F.col("run.end") - F.col("run.begin")
    spans = hits.groupBy("_rank", "_row").agg(F.collect_set(span).alias("_spans"))
    spans = spans.unionByName(places.filter(F.size("copies") > 0).select("_rank", "_row", F.col("copies").alias("_spans")))
    spans = spans.groupBy("_rank", "_row").agg(F.flatten(F.collect_list("_spans")).alias("_spans"))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                counts = np.diff(rows.column("_spans").offsets.to_numpy())
                spans = rows.column("_spans").flatten().to_numpy()
                number, starts, ends = _united(np.repeat(np.arange(len(counts)), counts), spans >> 8, (spans >> 8) + (spans & 255))
                offsets = np.searchsorted(number, np.arange(len(counts) + 1)) * 2
                edges = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.column_stack([starts, ends]).ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("_rank"), rows.column("_row"), edges], ["_rank", "_row", "_edges"])

    return written(spans.mapInArrow(unite, "_rank long, _row long, _edges array<int>"), "repeats")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "cut") -> DataFrame:
    """All columns of ``docs``, and the struct ``name``: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the bytes left of the UTF-8 text, in order; ``n_spans``
    counts the maximal stretches removed.  ``id_col`` is a whole number; a
    null id comes after all others.  Rows with equal ids take nothing from each other.
    A null text is an empty one.  A column of ``docs`` called ``name`` is replaced.
    """
    docs = docs.drop(name)
    rows = _keyed(docs, id_col, text_col)
    spans = _repeats(rows, "text")
    few = spans.count() <= BROADCAST_ROWS
    rows = rows.join(F.broadcast(spans) if few else spans, ["_rank", "_row"], "left").select("doc", "_edges")
    cut = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                out = []
                for text, found in zip(part.column("doc").field(text_col).to_pylist(), part.column("_edges").to_pylist(), strict=True):
                    data = (text or "").encode()
                    edges = [0, *(found or []), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    out.append((len(data), len(data) - len(kept), len(edges) // 2 - 1, kept))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(out, cut)], ["doc", "cut"])

    schema = T.StructType([T.StructField("doc", docs.select("*").schema), *T.StructType.fromDDL("cut struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")])
    return rows.mapInArrow(remove, schema).select("doc.*", F.col("cut").alias(name))


def kept_text(cut: str = "cut") -> Column:
    """The text left by ``cut_repeats``; characters that lost some of their bytes go."""
    return F.regexp_replace(F.make_valid_utf8(F.col(f"{cut}.kept").cast("string")), "\ufffd", "")


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    cut = cut_repeats(read_text_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
