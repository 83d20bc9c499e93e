"""What each of several filters removes from a corpus, alone and after the others.

Five filters look at every document.  In which order they run decides which one
gets the blame, so all 120 orders are reported for every part of the corpus.

The documents' files are read as a stream of micro-batches.  Four filters see
only the text.  The fifth fails a text that a smaller id has, which a later
file may still bring: the stream keeps, for each different text, the smallest id
so far.  When a smaller one comes, the document that had passed is taken back
from its part's counters and counted again as a repeat.  The counters are the
sums of all changes, so they are right after every micro-batch.

Texts are known by 128-bit hashes.  A state group holds several hundred of them,
since a call for each text would cost more than reading it.  Documents that are
repeats within their own task never touch the state, so a text that a large
share of all documents has sends one row per task there, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from gateflow.llm.tables import new_table_path, read_text_table
from gateflow.streaming.common import batch_path, read_batches

FILTERS = "ABCDE"
REPEATED = 16  # the bit of filter E
MICRO_BATCHES = 4
GROUP_TEXTS = 500  # texts in a state group, on average
_TASK_ROWS = 100_000  # documents whose repeats a task looks for at a time

_KEY = ["high", "low"]
_ROW = [*_KEY, "no_id", "doc_id", "part", "mask"]
_CHANGE = "no_id boolean, doc_id long, part string, mask int, change long"
_UPPER = bytes(range(65, 91))
_INNER = bytes(range(128, 192))  # bytes of a character after its first


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text fails.

    A: under 50 words; B: under 65% of the words are different; C: over 5% of
    the characters are A-Z; D: holds one of ``#$%&*|``.
    """
    words, size = text.split(), len(text)
    upper = size - len(text.translate(None, _UPPER))
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * upper > 5 * len(text.translate(None, _INNER))) << 2
        | (len(text.translate(None, b"#$%&*|")) < size) << 3
    )


def _first_ids(rows: pd.DataFrame) -> np.ndarray:
    """Whether each row has the smallest id of its text; null ids are the greatest."""
    order = np.lexsort((rows["doc_id"], rows["no_id"], rows["low"], rows["high"]))
    high, low, no_id, ids = (rows[c].to_numpy()[order] for c in ("high", "low", "no_id", "doc_id"))
    new_text = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(order)]
    start = np.flatnonzero(new_text)[np.cumsum(new_text) - 1] if len(order) else order
    first = np.empty(len(order), bool)
    first[order] = (no_id == no_id[start]) & (ids == ids[start])
    return first


def settle(known: pd.DataFrame | None, new: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Folds new documents into the known smallest ids of texts.

    Both tables have the columns of ``_ROW`` and ``n``, equal documents.
    Returns the changes to the counters, and the documents with the smallest
    ids now.
    """
    rows = new if known is None else pd.concat([known, new], ignore_index=True)
    is_new = np.arange(len(rows)) >= len(rows) - len(new)
    first = _first_ids(rows)
    lost, repeats = rows[~is_new & ~first], rows[~first]
    changes = [
        rows[is_new & first].assign(change=lambda r: r["n"]),
        lost.assign(change=lambda r: -r["n"]),
        repeats.assign(change=lambda r: r["n"], mask=lambda r: r["mask"] | REPEATED),
    ]
    changes = pd.concat(changes, ignore_index=True)
    return changes[["no_id", "doc_id", "part", "mask", "change"]], rows[first].groupby(_ROW, as_index=False, sort=False)["n"].sum()


def _masked(docs: DataFrame, n_groups: int) -> DataFrame:
    """State group, text hash, failed filters and id of each document.

    Repeats within a task are ``settled``; they go to any group.
    """

    def settled(parts: list[pd.DataFrame]) -> pa.RecordBatch:
        rows = pd.concat(parts, ignore_index=True)
        repeat = ~_first_ids(rows)
        group = np.where(repeat, rows["doc_id"], rows["low"]).astype(np.int64) % n_groups
        rows = rows.assign(settled=repeat, group=group.astype(np.int32))
        return pa.RecordBatch.from_pandas(rows[["group", "settled", *_ROW]], preserve_index=False)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()]
                keys = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), "<i8").reshape(-1, 2)
                ids = rows.column("doc_id")
                columns = {
                    "high": keys[:, 0],
                    "low": keys[:, 1],
                    "no_id": ids.is_null().to_numpy(zero_copy_only=False),
                    "doc_id": ids.fill_null(0).to_numpy(),
                    "part": rows.column("part").to_pylist(),
                    "mask": np.array([failed_filters(t) for t in texts], np.int32),
                }
                parts.append(pd.DataFrame(columns))
                held += len(texts)
            if held >= _TASK_ROWS:
                yield settled(parts)
                parts, held = [], 0
        if parts:
            yield settled(parts)

    schema = "group int, settled boolean, high long, low long, no_id boolean, doc_id long, part string, mask int"
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("source", F.lit("")).alias("part"))
    return source.mapInArrow(evaluate, schema)


def _update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counter changes that a micro-batch's documents of a state group make."""
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
    for chunk in chunks:
        chunk = chunk.assign(n=1)
        repeats = chunk[chunk["settled"]]
        changes, known = settle(known, chunk.loc[~chunk["settled"], [*_ROW, "n"]])
        yield changes
        yield repeats.assign(change=1, mask=repeats["mask"] | REPEATED)[changes.columns]
    table = pa.Table.from_pandas(known, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))


def stream_changes(docs: DataFrame, run_path: str, n_groups: int) -> DataFrame:
    """Runs through all files of the stream ``docs``; returns the changes to the counters.

    Each micro-batch writes its changes to a folder of its own, so one that is
    run again after a failure replaces them.  With the same ``run_path`` and
    ``n_groups``, a later call takes in only new files.
    """
    spark = docs.sparkSession

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(batch_path(f"{run_path}/changes", batch_id))

    changes = _masked(docs, n_groups).groupBy("group").applyInPandasWithState(
        _update, _CHANGE, "texts binary", "update", GroupStateTimeout.NoTimeout
    )
    query = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{run_path}/progress")
    query.trigger(availableNow=True).start().awaitTermination()
    written = read_batches(spark, f"{run_path}/changes", StructType.fromDDL(_CHANGE))
    return spark.createDataFrame([], _CHANGE) if written is None else written.drop("batch_id")


def report(changes: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does in each order, from changes to the counters; see ``audit_filters``."""
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("int").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int").alias("toxic"),
    )
    rows = changes.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).join(marks, "doc_id", "left")
    count = [F.sum(F.col("change") * F.coalesce(c, F.lit(0))).alias(name) for name, c in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))]
    cells = rows.groupBy("part", "mask").agg(*count).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    orders = ["".join(p) for p in permutations(FILTERS)]
    own = np.array([1 << FILTERS.index(f) for order in orders for f in order])[:, None]
    before = np.array([sum(1 << FILTERS.index(f) for f in order[:at]) for order in orders for at in range(5)])[:, None]
    mask = np.arange(32)
    fails, earlier = (mask & own) > 0, (mask & before) > 0
    removes = fails & ~earlier
    columns = {"kept": ~fails & ~earlier, "removed": removes, "redundant": fails & earlier, "unique_fails": mask == own, "good_lost": removes, "toxic_lost": removes}
    source = {"good_lost": 1, "toxic_lost": 2}
    over_orders = np.array([removes[own[:, 0] == o].sum(0) for o in own[:, 0]])

    def count_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                counts = np.zeros((32, 3), np.int64)
                for c in found:
                    counts[c["mask"]] = c["n"], c["good"], c["toxic"]
                out = {name: which @ counts[:, source.get(name, 0)] for name, which in columns.items()}
                names = {"part": [part] * 600, "filter_order": np.repeat(orders, 5), "step": np.tile(np.arange(1, 6, dtype=np.int32), 120)}
                yield pa.RecordBatch.from_pydict(names | out | {"shapley": over_orders @ counts[:, 0]})

    numbers = ", ".join(f"{name} long" for name in [*columns, "shapley"])
    return cells.mapInArrow(count_orders, f"part string, filter_order string, step int, {numbers}")


def audit_filters(docs: DataFrame, labels: DataFrame, run_path: str, n_groups: int = 1000) -> DataFrame:
    """600 rows for each part: what the filter of each step does in each of the 120 orders.

    ``docs`` is a stream with ``doc_id``, ``text`` and ``source``, ``labels`` a
    table with ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.
    A part is a value of ``source``; null counts as the empty string.  A null text is
    an empty one.  A null id is greater than all others.  Documents with
    equal texts and equal smallest ids are no repeats of each other.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (it would remove them, but an earlier
    filter did), ``unique_fails`` (no other filter removes them), good and
    toxic documents removed (``good_lost``, ``toxic_lost``), and ``shapley``,
    what the filter removes in all orders together.
    """
    return report(stream_changes(docs, run_path, n_groups), labels)


def stream_text_table(spark: SparkSession, folder: str, name: str, micro_batches: int) -> DataFrame:
    """A table's files as a stream that takes about ``micro_batches`` steps."""
    table = read_text_table(spark, folder, name)
    files = table.inputFiles()
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", -(-len(files) // micro_batches) or 1)
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):  # a stream reads folders only
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return stream.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters interact on all documents, per source."""
    n_groups = read_text_table(spark, folder, "documents").count() // GROUP_TEXTS + 1
    docs = stream_text_table(spark, folder, "documents", MICRO_BATCHES)
    return audit_filters(docs, read_text_table(spark, folder, "labels"), new_table_path(spark, "filter-audit"), n_groups)
