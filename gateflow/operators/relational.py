"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_facets(df: DataFrame, **lists: Iterable[str] | None) -> DataFrame:
    """Optional IN-list filters combined with AND.

    An empty or missing list means no filter (``isin([])`` would drop every
    row); a single string means a one-value list.  Matching is exact and
    case-sensitive.
    """
    for name, values in lists.items():
        if isinstance(values, str):
            values = [values]
        vals = list(values) if values is not None else []
        if vals:
            df = df.filter(F.col(name).isin(vals))
    return df


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Inequality that keeps null rows."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key by ``order``; a null key forms one group.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a key repeated on many rows is cut down map-side and a
    hot key never reaches one task whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def update_where(df: DataFrame, keys: DataFrame, key: str, **values: Column) -> DataFrame:
    """Set columns on rows whose key is in ``keys``; other rows unchanged.

    ``keys`` is de-duplicated first, so the left join never multiplies rows.
    """
    marks = keys.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(marks, df[key] == marks["_k"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = joined
    for name, value in values.items():
        out = out.withColumn(name, F.when(hit, value).otherwise(F.col(name)))
    return out.drop("_k", "_hit")


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert or update ``target`` rows from ``source`` by key; never deletes.

    Columns present in ``source`` overwrite the target's (nulls included);
    target columns the source does not carry are kept for updated rows and
    null for inserted ones.  ``source`` must hold one row per key.
    """
    src_cols = [c for c in source.columns if c != key]
    s = source.select(F.col(key).alias("_sk"), *[F.col(c).alias("_s_" + c) for c in src_cols]).withColumn(
        "_sp", F.lit(True)
    )
    j = target.join(s, target[key] == s["_sk"], "full_outer")
    present = F.coalesce(F.col("_sp"), F.lit(False))
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.coalesce(F.col("_sk"), F.col(key)).alias(key))
        elif c in src_cols:
            cols.append(F.when(present, F.col("_s_" + c)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
