"""Shared pieces of the streaming jobs.

Sources are folders of parquet (or CSV) files that grow by new files.  Each
job keeps its progress in a Structured Streaming checkpoint and writes each
micro-batch's output under a folder named by the batch id, overwriting it.
A batch that is replayed after a failure therefore rewrites the same folder
with the same rows: nothing is lost and nothing is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gateflow.session import checkpoint_dir
from gateflow.sources.tables import table_path


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream over the files of a folder, oldest first."""
    r = spark.readStream.schema(schema).format(fmt)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        r = r.option("header", True).option("multiLine", True).option("encoding", "UTF-8")
    return r.load(source_dir)


def table_files(folder: str, name: str) -> str:
    """Where a stream finds the files of a table, be it one file or a folder of them.

    A pattern, since a stream can't start from the plain path of one file.
    """
    return table_path(folder, name).removesuffix(".parquet") + "[.]parquet"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All batch folders under ``base`` as one table with a ``batch_id`` column, or None."""
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
        return r.parquet(base)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_batch(spark: SparkSession, base: str) -> DataFrame | None:
    """Rows of the highest batch folder under ``base``."""
    df = read_batches(spark, base)
    if df is None:
        return None
    top = df.agg(F.max("batch_id").alias("_top"))
    return df.join(F.broadcast(top), F.col("batch_id") == F.col("_top")).drop("_top", "batch_id")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
