"""Judging URLs by block and allow rules for hosts and paths, as a sorted range join.

A rule covers its host and all subdomains, so a URL gives one key for each level
of its reversed host (``com``, ``com.example``, ``com.example.www``), each with
the URL's path.  A rule is then an interval of sorted keys: those with its host
and a path that starts with its own.  The intervals nest.  Rules and keys are
sorted together, and a sweep carries the stack of the rules around the last
rule that began.  Whichever of them hold the key are its rules.

Everything is DataFrame expressions; no list of rules or URLs is collected or
broadcast, so a blocklist may be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.tables import read_text_table, written

# The rules of the page filter: action, host, path.
PAGE_RULES = """
SELECT * FROM VALUES
  ('block', 'net', '/'),
  ('allow', 'example.net', '/en/'),
  ('block', 'example.com', '/de/'),
  ('allow', 'org', '/fr/')
AS rules(action, host, path)
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each rule its interval's start, and the stack of rules that hold all of the interval, itself last.

    A rule given twice counts once; ``block`` wins over ``allow``.
    """
    rules = rules.groupBy("host", "path").agg(F.max("action").alias("action"))
    rules = rules.select(F.array_join(_reversed("host"), ".").alias("key"), "path", F.concat("host", "path").alias("rule"), "action")
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    inner = rules.select("key", F.col("path").alias("inner"), F.explode(starts).alias("path"))
    stack = F.array_sort(F.collect_list(F.struct("path", "rule", "action")))
    return inner.join(rules, ["key", "path"]).groupBy("key", F.col("inner").alias("path")).agg(stack.alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``action`` (block or allow), ``host`` and ``path``.  Of the
    rules that fit a URL the longest wins (of equally long ones, the one with
    the longer host); without any, ``rule`` is null and ``default`` is the
    verdict.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows stay.
    """
    page = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = _reversed("host")
    keys = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    probes = page.withColumn("key", F.explode(keys)).withColumn("kind", F.lit(1))
    begins = rule_stacks(rules).withColumn("kind", F.lit(0))
    # Equal keys are spread by the page, so that one site or URL may hold any share of the rows.
    events = begins.unionByName(probes, allowMissingColumns=True)
    events = events.repartitionByRange("key", "path", "kind", F.xxhash64("page_id", "host")).withColumn("part", F.spark_partition_id())
    events = written(events, "url-events")

    state = F.struct("key", "stack")
    last = F.max_by(state, F.when(F.col("kind") == 0, F.struct("key", "path")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The stack that each part begins with: one row a part.
    parts = events.groupBy("part").agg(last.alias("last")).withColumn("state", F.last("last", ignorenulls=True).over(before))
    carried = parts.select("part", F.lit("").alias("key"), F.lit("").alias("path"), F.lit(-1).alias("kind"), "state")
    swept = events.withColumn("state", F.when(F.col("kind") == 0, state)).unionByName(carried, allowMissingColumns=True)
    sweep = Window.partitionBy("part").orderBy("key", "path", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = swept.withColumn("state", F.last("state", ignorenulls=True).over(sweep)).filter("kind = 1")
    holding = F.filter("state.stack", lambda r: F.startswith(F.col("path"), r["path"]))
    found = F.when(F.col("state.key") == F.col("key"), F.try_element_at(holding, F.lit(-1)))
    rank = F.struct(F.length("found.rule"), F.length("key"))
    judged = (
        swept.withColumn("found", found)
        .groupBy("page_id", "host", "path")
        .agg(F.max_by("found", F.when(F.col("found").isNotNull(), rank)).alias("found"), F.count(F.lit(1)).alias("n"))
    )
    copies = F.sequence(F.lit(1), F.expr("n div size(split(host, '[.]'))"))
    verdict = F.coalesce("found.action", F.lit(default))
    return judged.withColumn("copy", F.explode(copies)).select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def url_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The page rules applied to every page."""
    return judge_urls(read_text_table(spark, folder, "pages"), spark.sql(PAGE_RULES))
