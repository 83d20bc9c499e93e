"""One-row indicator panel: items waiting at each gate, rework entries in a
period, delivery totals and the on-time rate."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.operators.relational import filter_facets
from gateflow.plans import sqlparts as Q
from gateflow.plans.archive import on_time_rate
from gateflow.plans.items import active_items
from gateflow.plans.rework import rework_in_period
from gateflow.sources.tables import read_table

Names = Iterable[str] | None


def kpi_summary(
    items: DataFrame,
    archive: DataFrame,
    rework: DataFrame,
    as_of: str = C.DEFAULT_AS_OF,
    start: str | None = None,
    end: str | None = None,
    owners: Names = None,
) -> DataFrame:
    """Gate counts, rework entries in the period and delivery totals, as one row.

    Each part is a global aggregate (partial aggregates, then one row); the
    rework count and the delivery totals join the gate counts as scalar
    subqueries.
    """
    s = F.col("status")
    gates = filter_facets(items, owner=owners).agg(
        *[F.count_if(s == row[1]).alias(f"g{i}") for i, row in enumerate(C.GATE_TABLE, start=1)]
    )
    rw = rework_in_period(rework, as_of, start, end, owners).agg(F.count(F.lit(1)))
    perf = on_time_rate(archive, owners).select(F.struct("total", "on_time", "late", "rate")).scalar()
    return gates.select(
        "g1",
        "g2",
        "g3",
        "g4",
        rw.scalar().alias("rework"),
        *[perf.getField(c).alias(c) for c in ("total", "on_time", "late", "rate")],
    )


def kpi_summary_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return kpi_summary(
        active_items(read_table(spark, folder, "order_items")),
        read_table(spark, folder, "finished_items", optional=True),
        read_table(spark, folder, "rework_entries"),
        as_of,
    )


KPI_SUMMARY_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS}),
g AS (SELECT {", ".join(f"count(*) FILTER (WHERE status = {Q.quote(r[1])}) AS g{i}"
                        for i, r in enumerate(C.GATE_TABLE, start=1))} FROM a),
r AS (SELECT count(*) AS rework FROM rework_entries
      WHERE CAST({Q.sheet_time('logged_at')} AS DATE) BETWEEN DATE '{C.DEFAULT_AS_OF}' - 30
            AND DATE '{C.DEFAULT_AS_OF}'),
p AS (SELECT count(*) AS total, count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') AS on_time,
        count(*) FILTER (WHERE performance = '{C.PERF_LATE}') AS late,
        coalesce((count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}'))::DOUBLE * 100 / nullif(count(*), 0), 0.0)
          AS rate FROM finished_items)
SELECT g1, g2, g3, g4, rework, total, on_time, late, rate FROM g, r, p
"""
