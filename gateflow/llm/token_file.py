"""Token ids as directly addressable codes.

Ids are split into 8-bit chunks.  Level 0 holds the lowest chunk of every id;
a bit per id says whether it goes on in the next level, and a directory holds
the number of such bits before each block of 512.  Any id is found by one
directory entry and one partial block of bits per level, so no block of ids is
ever decoded to read one of them.

A token file is a Parquet folder with one row per segment of about a million
ids, in ascending document order:

* ``part``, ``first_token``: the writing task and the place of the segment's first id in it;
* ``doc_ids``, ``doc_ends``: the documents, and where each ends in the segment;
* ``levels``: per level ``chunks`` (a byte per id), ``more`` (bits, highest first) and ``ranks`` (32-bit little-endian).

Parquet lets Spark write it to any store and replace the output of lost tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.pieces import library_table
from gateflow.llm.tables import new_table_path, read_text_table, tokenizer_text

BLOCK = 512  # ids per directory entry
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned ids."""
    levels = []
    while True:
        more = ids > 0xFF
        blocks = np.add.reduceat(more, np.arange(0, len(ids), BLOCK), dtype=np.int64) if len(ids) else np.zeros(0, np.int64)
        ranks = (blocks.cumsum() - blocks).astype("<u4")
        levels.append({"chunks": (ids & 0xFF).astype(np.uint8).tobytes(), "more": np.packbits(more).tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        ids = ids[more] >> 8


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    above = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids)).astype(bool)
        ids[more] |= above << 8
        above = ids
    return above


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place of a segment, without decoding others."""
    value = shift = 0
    for level in levels:
        value |= level["chunks"][place] << shift
        if not level["more"][place >> 3] >> (7 - (place & 7)) & 1:
            break
        block = place // BLOCK
        before = np.frombuffer(level["more"], np.uint8, (place >> 3) - block * BLOCK // 8, block * BLOCK // 8)
        within = int(np.unpackbits(before).sum()) + (level["more"][place >> 3] >> (8 - (place & 7))).bit_count()
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + within
        shift += 8
    return value


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, segment_ids: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending id order.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file.  A null text is
    an empty one.  Null ids come first; rows with equal ids follow the hash of
    their texts.  An empty table gives a file without segments.
    """
    order = ["doc_id", "tie"]
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    source = source.withColumn("tie", F.xxhash64("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"part int, first_token long, n_tokens long, doc_ids array<{id_type}>, doc_ends array<long>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, first = library_table(tokenizer), TaskContext.get().partitionId(), 0
        names: list = []
        ids: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in ids])
            columns = [pa.array([part], pa.int32()), pa.array([first]), pa.array([held]), pa.array([names], pa.list_(id_arrow)), pa.array([ends.tolist()]), pa.array([to_levels(np.concatenate(ids))], pa.list_(_LEVEL))]
            return pa.RecordBatch.from_arrays(columns, ["part", "first_token", "n_tokens", "doc_ids", "doc_ends", "levels"])

        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type  # read by segment()
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                for name, x in zip(rows.column("doc_id").to_pylist(), table.ids(rows.column("text").to_pylist()), strict=True):
                    names.append(name)
                    ids.append(np.append(x, np.uint32(end_id)))
                    held += len(ids[-1])
                    if held >= segment_ids:
                        yield segment()
                        first, held = first + held, 0
                        names.clear()
                        ids.clear()
        if ids:
            yield segment()

    source.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, schema).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids in all documents before it, ``ids`` the
    ids as little-endian unsigned 32-bit integers.  The starts need the sizes
    of the file's parts: one row for each task that wrote it.
    """
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = from_levels(row["levels"]).astype("<u4").tobytes()
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                        pa.array(starts + row["first_token"]),
                        pa.array(ends - starts),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )

    rows = segments.mapInArrow(decode, f"part int, doc_id {id_type}, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token file and check-sum what is read back."""
    path = new_table_path(spark, "token-file")
    write_token_file(read_text_table(spark, folder, "documents"), path, tokenizer_text())
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
