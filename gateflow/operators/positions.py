"""Dense, ordered row positions for rows appended to a sheet.

A sheet position is 1, 2, 3, ... in sheet order.  ``row_number()`` over an
unpartitioned window would number every row in one task, so positions are
computed the way a distributed sort numbers rows: range-partition by the
order, count each partition, and add the running total of the partitions
before it.  Only the per-partition counts (one row per partition) meet in
one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_seq", start_after: Column | int = 0
) -> DataFrame:
    """Add ``name`` = start_after + 1..n following ``order`` (which must be a total order).

    The numbered rows are checkpointed (reliably, to the session's
    checkpoint folder) so both uses of them see the same partitioning.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    from gateflow.session import checkpoint_dir

    checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    base = F.lit(start_after) if isinstance(start_after, int) else start_after
    out = tagged.withColumn("_p", part).join(F.broadcast(offsets.select("_p", "_off")), "_p")
    return out.withColumn(name, (base + F.col("_off") + local + 1).cast("long")).drop("_mid", "_p", "_off")


def max_position(df: DataFrame, name: str = "row_seq") -> DataFrame:
    """One-row DataFrame with the largest position (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(name), F.lit(0)).cast("long").alias("_base"))


def append_after(old: DataFrame, new: DataFrame, order: Sequence[Column | str], name: str = "row_seq") -> DataFrame:
    """Positions for ``new`` rows after the largest position of ``old``.

    Returns only the new rows, numbered; the caller appends them.
    """
    numbered = with_positions(new, order, name)
    return numbered.withColumn(name, F.col(name) + max_position(old, name).scalar())


def number_within(
    df: DataFrame, key: str, order: Sequence[Column | str], name: str = "seq", hot_rows: int | None = None
) -> DataFrame:
    """Number rows 1..n within each ``key`` following ``order`` (a total order within a key).

    Equivalent to ``row_number()`` over ``Window.partitionBy(key).orderBy(order)``,
    but a key holding a large share of all rows is not numbered by one task.

    Keys with more than ``hot_rows`` rows (default: one shuffle partition's
    fair share of the table) are hot.  There can be at most
    total / ``hot_rows`` of them, so their list is bounded by the partition
    count and is broadcast.  Other keys are numbered by an ordinary window.
    Hot keys' rows are range-partitioned on (key, order), so each spans many
    partitions; every (partition, key) piece is numbered locally and shifted
    by the sizes of the same key's pieces in earlier partitions.
    """
    spark = df.sparkSession
    if hot_rows is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        hot_rows = max(1, df.count() // max(parts, 1))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    hot_keys = [r[0] for r in counts.filter(F.col("_c") > hot_rows).select(key).collect()]
    plain = Window.partitionBy(key).orderBy(*order)
    if not hot_keys:
        return df.withColumn(name, F.row_number().over(plain).cast("long"))

    key_type = df.schema[key].dataType
    hot = spark.createDataFrame([(k,) for k in hot_keys], T.StructType([T.StructField("_hk", key_type)]))
    is_hot = df[key].eqNullSafe(hot["_hk"])
    cold = df.join(F.broadcast(hot), is_hot, "left_anti")
    hot_rows_df = df.join(F.broadcast(hot), is_hot, "left_semi")

    from gateflow.session import checkpoint_dir

    checkpoint_dir(spark)
    cols = [F.col(key), *[F.col(o) if isinstance(o, str) else o for o in order]]
    spread = hot_rows_df.repartitionByRange(*cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_part", key).orderBy(*order)
    numbered = spread.withColumn("_local", F.row_number().over(local))
    pieces = spread.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col(key).alias("_k"), F.col("_part").alias("_p"), "_off"
    )
    cond = numbered[key].eqNullSafe(offsets["_k"]) & (numbered["_part"] == offsets["_p"])
    hot_numbered = numbered.join(offsets, cond).withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
    hot_numbered = hot_numbered.drop("_part", "_local", "_off", "_k", "_p")
    return cold.withColumn(name, F.row_number().over(plain).cast("long")).unionByName(hot_numbered)


def running_max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = the largest ``value`` among rows strictly before each row in ``order``.

    A running maximum over the whole table, computed without one task
    seeing every row: rows are range-partitioned on ``order``; each
    partition's maximum is combined across earlier partitions in a table of
    one row per partition (broadcast, its size bounded by the partition
    count); within a partition a framed window does the rest.  Null values
    are ignored.
    """
    from gateflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    spread = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    part_max = spread.groupBy("_part").agg(F.max(value).alias("_pm"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select("_part", F.max("_pm").over(earlier_parts).alias("_before"))
    earlier_rows = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = spread.withColumn("_local", F.max(value).over(earlier_rows))
    out = local.join(F.broadcast(prefix), "_part")
    return out.withColumn(name, F.greatest("_local", "_before")).drop("_part", "_local", "_before")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = the ``value`` of the row before, among rows with equal ``keys`` in ``order`` (a total order).

    Like ``lag`` over a window per key, but a key with a large share of all
    rows is spread over many partitions: rows are sorted by range, and the
    last row of each partition is handed on to the next one.  Keys aren't null.
    """
    from gateflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    spread = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    row = F.struct(*keys, F.col(value).alias("_value"))
    last = spread.groupBy("_part").agg(F.max_by(row, F.struct(*keys, *order)).alias("_last"))
    edge = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_edge"))
    within = Window.partitionBy("_part").orderBy(*keys, *order)
    out = spread.withColumn("_before", F.lag(row).over(within)).join(F.broadcast(edge), "_part")
    before = F.coalesce("_before", "_edge")
    same = F.struct(*[before[k].alias(k) for k in keys]) == F.struct(*keys)
    return out.withColumn(name, F.when(same, before["_value"])).drop("_part", "_before", "_edge")
