"""Session settings and the shared checkpoint folder.

Jobs take a ``SparkSession`` from the caller.  ``build_session`` is a
convenience for command-line runs and tests; on a cluster the platform's own
session settings win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution
# (runtime coalescing of small shuffles, skew-join splitting), no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gateflow", extra: dict | None = None
) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_FALLBACK = "gateflow.localCheckpointFolder"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep run state write there.  On a cluster the
    setting must name shared storage and a job fails fast without it.  A
    session in local mode with the setting unset (a laptop, a test) gets a
    fresh temporary folder of its own, made once per session.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_FALLBACK, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; start the session with a shared folder")
        import tempfile

        path = tempfile.mkdtemp(prefix="gateflow-checkpoint-")
        spark.conf.set(_LOCAL_FALLBACK, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")
