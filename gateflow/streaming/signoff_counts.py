"""Hourly sign-off counts per sheet while checklist rows arrive.

A streaming aggregation keyed by (sheet, hour) keeps one counter per key
in the state store; the key space is five sheets times the hours covered,
independent of row volume, so late rows (rows whose time is older than
rows already seen) are counted in their own hour without a watermark.
Pass ``watermark`` to bound state when very old rows may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.functions.dates import parse_sheet_time
from gateflow.schemas import GATE_CHECKS
from gateflow.streaming.common import batch_path, file_stream, latest_batch, new_run_dir, run_available, table_files


def hourly_counts(rows: DataFrame, watermark: str | None = None) -> DataFrame:
    """(sheet, hour, n_signoffs) over rows with a readable time."""
    t = rows.withColumn("t", parse_sheet_time("logged_at")).filter(F.col("t").isNotNull())
    if watermark:
        t = t.withWatermark("t", watermark)
    g = t.groupBy("sheet", F.window("t", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_signoffs"))
    return g.select("sheet", F.col("w.start").cast("timestamp_ntz").alias("hour"), "n_signoffs")


def start_signoff_counts(
    spark: SparkSession,
    source_dir: str,
    run_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    watermark: str | None = None,
):
    """Start the stream; each batch writes the full current counts to its own folder."""
    rows = file_stream(spark, source_dir, GATE_CHECKS, glob, max_files_per_trigger)
    counts = hourly_counts(rows, watermark)

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_path(f"{run_dir}/counts", batch_id))

    w = counts.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", f"{run_dir}/checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def signoff_counts_result(spark: SparkSession, run_dir: str) -> DataFrame:
    """The counts after the last processed batch."""
    return latest_batch(spark, f"{run_dir}/counts")


def stream_signoff_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "signoff-counts")
    run_available(start_signoff_counts(spark, table_files(folder, "gate_checks"), run))
    return signoff_counts_result(spark, run)


def _hourly_counts_sql() -> str:
    from gateflow.plans import sqlparts as Q

    return f"""
WITH s AS (SELECT sheet, {Q.sheet_time('logged_at')} AS t FROM gate_checks)
SELECT sheet, date_trunc('hour', t) AS hour, count(*) AS n_signoffs FROM s WHERE t IS NOT NULL GROUP BY 1, 2
"""


# Hourly counts over all rows: what the stream converges to.
STREAM_SIGNOFF_COUNTS_SQL = _hourly_counts_sql()
