"""Table readers.

A table is a parquet file or folder ``{folder}/{name}.parquet`` read with its
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.schemas import EXPORT_HEADERS, EXPORT_ROWS, EXPORT_TEXT_FIELDS, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a whole table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def scan_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table; a path that does not exist reads as an empty table."""
    try:
        return scan_table(spark, path, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, folder: str, name: str, optional: bool = False) -> DataFrame:
    """Read a named table of the shop from a folder of tables."""
    schema = TABLES[name]
    path = table_path(folder, name)
    return scan_optional(spark, path, schema) if optional else scan_table(spark, path, schema)


# Options under which quotes, line ends and outer spaces survive writing and reading.
CSV_TEXT = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written with ``CSV_TEXT``: a quoted empty cell is empty text, an unquoted one null."""
    marker = "\x01"
    cells = spark.read.options(**CSV_TEXT, emptyValue=marker).schema(schema).csv(path)
    return cells.select(
        *[F.when(F.col(f.name) == marker, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name for f in schema]
    )


def export_lines(name: str, content: bytes) -> Iterator[tuple]:
    """File name, line number and export columns of each data line of a CSV file with a header."""
    csv.field_size_limit(2**31 - 1)
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
    header = [cell.strip() for cell in next(lines, [])]
    places = [next((header.index(h) for h in (EXPORT_HEADERS[c], c) if h in header), None) for c in EXPORT_TEXT_FIELDS]
    for number, cells in enumerate(filter(None, lines), 1):
        yield name, number, *[cells[i] or None if i is not None and i < len(cells) else None for i in places]


def parse_exports(files: DataFrame) -> DataFrame:
    """Lines of CSV exports, read as ``path`` and ``content``; see ``scan_export_csv``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                lines = export_lines(unquote(path.as_py().rsplit("/", 1)[-1]), content.as_py())
                while some := list(islice(lines, 10_000)):
                    columns = zip(*some, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if f.name == "line_no" else pa.string()) for c, f in zip(columns, EXPORT_ROWS, strict=True)], EXPORT_ROWS.fieldNames())

    return files.select(F.col("_metadata.file_path").alias("path"), "content").mapInArrow(parse, EXPORT_ROWS)


def scan_export_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read production-system CSV exports (header row, all text).

    Columns are found by their header in each file, in any order and among
    any number of others; a file may also carry the names of the export table.  A
    missing column is null, and so is an empty cell; all other text comes back as
    it is.  Returns the export columns plus ``file_name`` (base name of the
    file) and ``line_no``, the 1-based data line within its file.  A cell with
    line breaks counts as one line.  Each file is parsed whole by one task, so it
    has to fit there, and can have 2 GB at most.
    """
    return parse_exports(spark.read.format("binaryFile").load(paths))
