"""Packing documents into fixed-length training sequences by bounded-space best fit.

Each document goes to the open sequence that it fills best.  The open
sequences are kept by free space, with a bit set for every free space that some
sequence has, so the best one is found with a few operations on one integer.
Their number is fixed: when another is needed, the fullest is closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.pieces import library_table
from gateflow.llm.tables import read_text_table, tokenizer_text


class OpenSequences:
    """Open sequences of ``size`` tokens, at most ``most`` at a time."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free = 0  # bit f: some open sequence has f free places
        self.with_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.n_open = self.n_begun = 0

    def _take(self, free: int) -> int:
        sequence = self.with_free[free].pop()
        if not self.with_free[free]:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of 1 to ``size`` tokens."""
        fitting = self.free >> length << length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.size, self.n_begun
            self.n_begun += 1
        if free > length:
            self.with_free[free - length].append(sequence)
            self.free |= 1 << free - length
            self.n_open += 1
        return sequence, self.size - free


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, most_open: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all documents' tokens in sequences of at most ``size`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (of the piece in
    its document), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``.  ``end_id`` ends every document, also one
    with a null or empty text.  Only documents over ``size`` are cut; their
    first piece takes what full pieces leave over.  Tasks pack on their own,
    without a shuffle.  An empty table gives no rows.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, first_id = library_table(tokenizer), TaskContext.get().partitionId() << 40
        sequences = OpenSequences(size, most_open)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out: list[tuple] = []
                for name, x in zip(rows.column("doc_id").to_pylist(), table.ids(rows.column("text").to_pylist()), strict=True):
                    data = np.append(x, end_id).astype("<u4").tobytes()
                    n = len(x) + 1
                    cuts = [0, *range(n % size or size, n + 1, size)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        sequence, offset = sequences.place(end - start)
                        out.append((name, piece, start, end - start, data[4 * start : 4 * end], first_id + sequence, offset))
                types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return source.mapInArrow(pack, f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    packed = pack_documents(read_text_table(spark, folder, "documents"), tokenizer_text())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
