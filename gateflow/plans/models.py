"""Learned risk scores: late delivery and entry into rework.

Both are Spark ML pipelines (hashed features, logistic regression) trained
on features built with DataFrame operations.  Owners, units and product words
are hashed to a fixed number of features, so no list of them is gathered;
training and scoring are distributed, and only the fitted coefficients reach
the driver.  ``evaluate_*`` fit on one random part and
report the area under the ROC curve on the held-out rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date
from gateflow.functions.text import has_keyword, strip_text
from gateflow.functions.workflow import all_ticked
from gateflow.operators.positions import with_positions
from gateflow.plans.items import active_items
from gateflow.plans.mirror import latest_archive_rows
from gateflow.sources.tables import read_table

HASHED_FEATURES = 1 << 12
CATEGORICAL = ("owner_key", "unit_key", "due_month")
NUMERIC = ("log_quantity", "due_weekday", "has_due")


def _lower_key(c: Column) -> Column:
    return F.coalesce(F.lower(strip_text(c)), F.lit("?"))


def item_features(rows: DataFrame) -> DataFrame:
    """Features every item row carries, active or archived."""
    due = parse_due_date("due_raw")
    return rows.select(
        "*",
        _lower_key(F.col("owner")).alias("owner_key"),
        F.split(_lower_key(F.col("product")), r"\s+").alias("product_words"),
        _lower_key(F.col("unit")).alias("unit_key"),
        F.coalesce(F.month(due).cast("string"), F.lit("none")).alias("due_month"),
        F.log1p(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("log_quantity"),
        F.coalesce(F.dayofweek(due), F.lit(0)).cast("double").alias("due_weekday"),
        due.isNotNull().cast("double").alias("has_due"),
    )


def _pipeline(categorical, numeric, label: str) -> Pipeline:
    keys = FeatureHasher(inputCols=list(categorical), outputCol="hashed_keys", numFeatures=HASHED_FEATURES)
    words = HashingTF(inputCol="product_words", outputCol="hashed_words", numFeatures=HASHED_FEATURES, binary=True)
    vec = VectorAssembler(inputCols=["hashed_keys", "hashed_words", *numeric], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.05)
    return Pipeline(stages=[keys, words, vec, lr])


def _band(p: Column) -> Column:
    return F.when(p >= 0.6, "high").when(p >= 0.3, "medium").otherwise("low")


def _auc(model: PipelineModel, test: DataFrame, label: str) -> float:
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return ev.evaluate(model.transform(test))


# --------------------------------------------------------------------------
# Late delivery


def late_training_rows(archive: DataFrame) -> DataFrame:
    """Archived rows with a known outcome: label 1 when delivered late."""
    known = archive.filter(F.col("performance").isin(C.PERF_ON_TIME, C.PERF_LATE))
    return item_features(known).withColumn("late", (F.col("performance") == C.PERF_LATE).cast("double"))


def fit_late_delivery(archive: DataFrame) -> PipelineModel:
    return _pipeline(CATEGORICAL, NUMERIC, "late").fit(late_training_rows(archive))


def evaluate_late_delivery(archive: DataFrame, seed: int = 7) -> float:
    train, test = late_training_rows(archive).randomSplit([0.7, 0.3], seed)
    return _auc(_pipeline(CATEGORICAL, NUMERIC, "late").fit(train), test, "late")


def late_delivery_scores(model: PipelineModel, items: DataFrame) -> DataFrame:
    """Probability that each active item is delivered late."""
    scored = model.transform(item_features(items))
    p = vector_to_array("probability").getItem(1)
    return scored.select(
        "item_id", "ctr", "owner", "status", parse_due_date("due_raw").alias("due_date"),
        p.alias("p_late"), _band(p).alias("risk_band"),
    )


def late_delivery_model_job(spark: SparkSession, folder: str) -> DataFrame:
    archive = read_table(spark, folder, "finished_items", optional=True)
    model = fit_late_delivery(archive)
    return late_delivery_scores(model, active_items(read_table(spark, folder, "order_items")))


# --------------------------------------------------------------------------
# Rework risk

SIGNOFF_NUMERIC = ("n_signoffs", "n_blocker_notes", "n_unticked", "n_validators")


def signoff_features(checks: DataFrame) -> DataFrame:
    """Per item: sign-offs, notes naming a blocker, sign-offs with unticked answers, validators.

    Rework sign-offs are left out, since they follow the event being predicted.
    """
    from gateflow.plans.signoffs import questions_of_sheet

    gate = checks.filter((F.col("sheet") != C.REWORK_SHEET) & F.col("item_id").isNotNull())
    unticked = ~all_ticked("answers", questions_of_sheet())
    return gate.groupBy(strip_text("item_id").alias("item_id")).agg(
        F.count(F.lit(1)).cast("double").alias("n_signoffs"),
        F.count_if(has_keyword("note")).cast("double").alias("n_blocker_notes"),
        F.count_if(unticked).cast("double").alias("n_unticked"),
        F.approx_count_distinct("validated_by").cast("double").alias("n_validators"),
    )


def rework_training_rows(items: DataFrame, archive: DataFrame, rework: DataFrame, checks: DataFrame) -> DataFrame:
    """Every known item (active, or archived only) labelled 1 when it ever entered rework."""
    cols = ["item_id", "ctr", "owner", "product", "unit", "quantity", "due_raw", "status"]
    arch = latest_archive_rows(archive).join(items.select("item_id"), "item_id", "left_anti")
    known = items.select(*cols).unionByName(arch.select(*cols))
    entered = (
        rework.filter(F.col("item_id").isNotNull())
        .select(strip_text("item_id").alias("item_id"))
        .distinct()
        .withColumn("rework", F.lit(1.0))
    )
    feats = item_features(known).join(signoff_features(checks), "item_id", "left").fillna(
        0.0, subset=list(SIGNOFF_NUMERIC)
    )
    return feats.join(entered, "item_id", "left").fillna(0.0, subset=["rework"])


def _rework_pipeline() -> Pipeline:
    return _pipeline(CATEGORICAL, NUMERIC + SIGNOFF_NUMERIC, "rework")


def evaluate_rework_risk(items, archive, rework, checks, seed: int = 7) -> float:
    train, test = rework_training_rows(items, archive, rework, checks).randomSplit([0.7, 0.3], seed)
    return _auc(_rework_pipeline().fit(train), test, "rework")


def rework_risk_scores(items: DataFrame, archive: DataFrame, rework: DataFrame, checks: DataFrame) -> DataFrame:
    """Active items not in rework now, with the probability of entering it; ``rank`` 1 is the likeliest."""
    rows = rework_training_rows(items, archive, rework, checks)
    model = _rework_pipeline().fit(rows)
    candidates = rows.join(items.select("item_id"), "item_id", "left_semi").filter(
        ~F.col("status").eqNullSafe(F.lit(C.STATUS_REWORK))
    )
    p = vector_to_array("probability").getItem(1)
    scores = model.transform(candidates).select(
        "item_id", "ctr", "owner", "status", p.alias("p_rework"), _band(p).alias("risk_band")
    )
    return with_positions(scores, [F.col("p_rework").desc(), F.col("item_id")], "rank")


def rework_risk_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return rework_risk_scores(
        active_items(read_table(spark, folder, "order_items")),
        read_table(spark, folder, "finished_items", optional=True),
        read_table(spark, folder, "rework_entries"),
        read_table(spark, folder, "gate_checks"),
    )
