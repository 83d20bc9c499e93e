"""Forecasts as of a day: which items will be late, and which will enter rework.

Both learn from what had happened by that day and from the facts that the
production system records when an item is entered there: the day, the number
of pieces and the version of the drawing.  Items differ most in the time
between entry and due date (late delivery) and in the drawing version (rework).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date, parse_sheet_time
from gateflow.functions.text import strip_text
from gateflow.functions.workflow import all_ticked
from gateflow.operators.positions import with_positions
from gateflow.plans.items import active_items
from gateflow.plans.signoffs import questions_of_sheet
from gateflow.sources.tables import read_table

REWORK_DAYS = 70  # rework entries of so many days before the forecast are learnt from


def first_intake(intake: DataFrame) -> DataFrame:
    """Per item id, stripped, what its first entry in the production system says; undated entries come last."""
    undated = F.col("entered_on").isNull()
    return (
        intake.filter(F.col("item_id").isNotNull())
        .groupBy(strip_text("item_id").alias("item_id"))
        .agg(F.min_by(F.struct("entered_on", "n_parts", "drawing_version"), F.struct(undated, "entered_on", "intake_id")).alias("first"))
        .select("item_id", "first.*")
    )


def _known(name: str, value: Column) -> list[Column]:
    """A feature and whether it is known."""
    value = value.cast("double")
    return [F.coalesce(value, F.lit(0.0)).alias(name), value.isNotNull().cast("double").alias(f"{name}_known")]


def _with_probability(rows: DataFrame, taught: DataFrame, features: list[str], name: str) -> DataFrame:
    """``rows`` with the probability that their ``label`` is 1, learnt from ``taught``.

    Where ``taught`` has one label only, or no rows, all get the share of ones in it (0 without rows).
    """
    taught = taught.select("label", *features).persist()
    share = taught.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        taught.unpersist()
        return rows.withColumn(name, F.lit(share))
    vector = VectorAssembler(inputCols=features, outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_probability", regParam=0.001)
    model = Pipeline(stages=[vector, regression]).fit(taught)
    taught.unpersist()
    return model.transform(rows).withColumn(name, vector_to_array("_probability")[1])


# --------------------------------------------------------------------------
# Late delivery

LATE_FEATURES = ["lead", "lead_known", "log_lead", "parts", "parts_known"]


def _delivery_features(rows: DataFrame, intake: DataFrame) -> DataFrame:
    """Days from entry to due date (unknown where the due date is earlier, hence misread), and pieces."""
    rows = rows.withColumn("item_id", strip_text("item_id")).withColumn("due_date", parse_due_date("due_raw"))
    days = F.date_diff("due_date", "entered_on")
    lead = F.when(days >= 0, F.least(days, F.lit(180)))
    joined = rows.join(intake, "item_id", "left")
    return joined.select(
        *rows.columns, *_known("lead", lead), F.coalesce(F.log1p(lead), F.lit(0.0)).alias("log_lead"), *_known("parts", F.log1p("n_parts"))
    )


def late_delivery_scores(items: DataFrame, archive: DataFrame, intake: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Probability of late delivery for each active item, and for each archived row that was finished after ``as_of``.

    The latter (``population`` 'check') show how good the scores are.  The
    model learns from rows that were finished and due by ``as_of``: among
    those due later, only the early ones are finished yet.
    """
    day = F.lit(as_of).cast("date")
    intake = first_intake(intake)
    finished = _delivery_features(archive, intake).withColumn("finished_on", F.to_date(parse_sheet_time("finished_at")))
    taught = finished.filter((F.col("finished_on") <= day) & (F.col("due_date") <= day) & F.col("performance").isin(C.PERF_ON_TIME, C.PERF_LATE))
    taught = taught.withColumn("label", (F.col("performance") == C.PERF_LATE).cast("double"))
    columns = ["population", "row_seq", "item_id", *LATE_FEATURES]
    active = _delivery_features(items, intake).withColumn("population", F.lit("active")).select(*columns)
    check = finished.filter(F.col("finished_on") > day).withColumn("population", F.lit("check")).select(*columns)
    scored = _with_probability(active.unionByName(check), taught, LATE_FEATURES, "p_late")
    return scored.select("population", "row_seq", "item_id", "p_late")


def late_delivery_scores_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return late_delivery_scores(
        active_items(read_table(spark, folder, "order_items")),
        read_table(spark, folder, "finished_items", optional=True),
        read_table(spark, folder, "item_intake", optional=True),
        as_of,
    )


# --------------------------------------------------------------------------
# Entry into rework

REWORK_FEATURES = ["version", "version_known", "parts", "parts_known", "earlier_rework", "signoffs", "unticked"]


def _dated(sheet: DataFrame) -> DataFrame:
    """Rows of a sheet that name an item and have a readable time."""
    rows = sheet.withColumn("item_id", strip_text("item_id")).withColumn("day", F.to_date(parse_sheet_time("logged_at")))
    return rows.filter(F.col("item_id").isNotNull() & F.col("day").isNotNull())


def _rework_features(ids: DataFrame, intake: DataFrame, rework: DataFrame, checks: DataFrame, day: Column) -> DataFrame:
    """What was known of the items ``ids`` at the end of ``day``; counts as logarithms."""
    entered = rework.filter(F.col("day") <= day).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rework"))
    unticked = ~all_ticked("answers", questions_of_sheet())
    gates = checks.filter((F.col("day") <= day) & (F.col("sheet") != C.REWORK_SHEET))
    signed = gates.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_signed"), F.count_if(unticked).alias("n_unticked"))
    joined = ids.join(intake, "item_id", "left").join(entered, "item_id", "left").join(signed, "item_id", "left")
    counts = {"earlier_rework": "n_rework", "signoffs": "n_signed", "unticked": "n_unticked"}
    return joined.select(
        "item_id",
        *_known("version", F.least("drawing_version", F.lit(6))),
        *_known("parts", F.log1p("n_parts")),
        *[F.log1p(F.coalesce(F.col(count), F.lit(0))).alias(name) for name, count in counts.items()],
    )


def rework_risk_scores(
    items: DataFrame, intake: DataFrame, rework: DataFrame, checks: DataFrame, as_of: str = C.DEFAULT_AS_OF
) -> DataFrame:
    """Active items that aren't in rework, by the risk that they enter it after ``as_of``; ``rank`` 1 is the likeliest.

    The model takes the items that had been entered ``REWORK_DAYS`` before, with what was known of
    them then, and learns which of them entered rework since.
    """
    day = F.lit(as_of).cast("date")
    before = F.date_sub(day, REWORK_DAYS)
    intake, rework, checks = first_intake(intake), _dated(rework), _dated(checks)
    since = rework.filter((F.col("day") > before) & (F.col("day") <= day)).select("item_id").distinct().withColumn("label", F.lit(1.0))
    known = intake.filter(F.col("entered_on") <= before).select("item_id")
    taught = _rework_features(known, intake, rework, checks, before).join(since, "item_id", "left").fillna(0.0, ["label"])
    able = items.filter(~F.col("status").eqNullSafe(F.lit(C.STATUS_REWORK))).select("item_id")
    scored = _with_probability(_rework_features(able, intake, rework, checks, day), taught, REWORK_FEATURES, "risk")
    return with_positions(scored.select("item_id", "risk"), [F.col("risk").desc(), F.col("item_id")], "rank")


def rework_risk_scores_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return rework_risk_scores(
        active_items(read_table(spark, folder, "order_items")),
        read_table(spark, folder, "item_intake", optional=True),
        read_table(spark, folder, "rework_entries"),
        read_table(spark, folder, "gate_checks"),
        as_of,
    )
