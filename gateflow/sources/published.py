"""Published versions of the shop's tables.

A publication writes new data to folders of its own and then a commit record,
one small file that says for every table which folders hold it.  Readers go by
the newest record, so they see all tables of a publication or none: what a
run that stopped halfway has written is never read.  A table that a publication
doesn't change keeps its folders, and one that it appends to gets another one.
A table of items can also be kept in buckets by item id, each in a folder of its
own; a change of some items then writes only their buckets.  So the bytes written
follow the change.

    published/
      commits/version=3/...    the record: table, folder
      data/3-6f1c.../change_log/...
      data/3-6f1c.../order_items/buckets=64/bucket=17/...
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gateflow.functions.text import strip_text
from gateflow.schemas import TABLES
from gateflow.sources.tables import scan_optional, scan_table, table_path

_RECORD = "table string, folder string, version int"
_BUCKET = re.compile(r"/buckets=(\d+)/bucket=(\d+)$")
_FILE_POSITIONS = 1_000_000  # a bucket with rows from further apart is written by several tasks


def latest_version(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the newest complete version (0: none) and the folders of each table."""
    records = scan_optional(spark, f"{root}/commits", StructType.fromDDL(_RECORD))
    newest = records.agg(F.max("version")).first()[0]
    folders: dict[str, list[str]] = {}
    if newest is None:
        return 0, folders
    for row in records.filter(F.col("version") == newest).orderBy("folder").collect():
        folders.setdefault(row.table, []).extend([row.folder] if row.folder else [])
    return newest, folders


def _read(spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(*folders) if folders else spark.createDataFrame([], TABLES[name])


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the newest complete version has it."""
    return _read(spark, name, latest_version(spark, root)[1][name])


def bucket_of(item_id: str, n_buckets: int) -> Column:
    """The bucket of an item, whatever white space surrounds its id; rows without an id share one."""
    return F.pmod(F.xxhash64(strip_text(item_id)), F.lit(n_buckets)).cast("int")


def n_buckets_of(folders: list[str]) -> int | None:
    """How many buckets a table is kept in; None if it isn't."""
    found = {int(m[1]) for f in folders if (m := _BUCKET.search(f))}
    return found.pop() if found else None


def _outside(folders: list[str], buckets: Iterable[int]) -> list[str]:
    gone = set(buckets)
    return [f for f in folders if int(_BUCKET.search(f)[2]) not in gone]


def read_buckets(spark: SparkSession, root: str, name: str, n_buckets: int, buckets: Iterable[int]) -> DataFrame:
    """The rows of some of a table's ``n_buckets`` buckets.  Of a table kept in as many, only those are read."""
    folders, buckets = latest_version(spark, root)[1][name], sorted(set(buckets))
    if n_buckets_of(folders) == n_buckets:
        kept = set(_outside(folders, buckets))
        return _read(spark, name, [f for f in folders if f not in kept])
    return _read(spark, name, folders).filter(bucket_of("item_id", n_buckets).isin(buckets))


def _commit(spark: SparkSession, root: str, version: int, folders: dict[str, list[str]]) -> None:
    """The version exists once this one file does; a second writer of the same version fails."""
    rows = [(table, folder) for table, found in folders.items() for folder in found or [None]]
    record = spark.createDataFrame(rows, "table string, folder string").coalesce(1)
    record.write.mode("errorifexists").parquet(f"{root}/commits/version={version}")


def _write_buckets(rows: DataFrame, path: str, n_buckets: int, from_buckets: DataFrame | None = None) -> list[str]:
    """Writes a folder for each bucket that has rows.

    Rows ``from_buckets`` lie together already, so they are written without a
    shuffle: a bucket gets a file from each task that reads some of its rows.
    """
    spark, path = rows.sparkSession, f"{path}/buckets={n_buckets}"
    rows = rows.withColumn("bucket", bucket_of("item_id", n_buckets))
    dealt = rows.repartition("bucket", F.floor(F.col("row_seq") / _FILE_POSITIONS))
    if from_buckets is not None:
        dealt = dealt.unionByName(from_buckets.withColumn("bucket", bucket_of("item_id", n_buckets)))
    dealt.write.partitionBy("bucket").parquet(path)
    found = spark.read.schema("bucket int").parquet(path).distinct().collect()
    return sorted(f"{path}/bucket={r.bucket}" for r in found)


def publish(
    spark: SparkSession,
    root: str,
    replaced: dict[str, DataFrame] | None = None,
    appended: dict[str, DataFrame] | None = None,
    given: dict[str, list[str]] | None = None,
    changed: dict[str, DataFrame] | None = None,
    n_buckets: int = 0,
    buckets: Iterable[int] = (),
    unchanged: dict[str, DataFrame] | None = None,
) -> int:
    """Publishes new contents of some tables and new rows of others together; returns the version.

    Tables in ``given`` are read from the folders named there.  Those in
    ``changed`` get new contents for some ``buckets`` of ``n_buckets`` only; a
    table that wasn't kept in as many is written whole, once.  Rows of these
    buckets that stay as they are can be given apart, as ``unchanged``, which
    saves a shuffle.  A replaced table stays in its buckets.
    """
    version, folders = latest_version(spark, root)
    folders, buckets = folders | (given or {}), sorted(set(buckets))
    data = f"{root}/data/{version + 1}-{uuid.uuid4().hex[:12]}"
    for name, table in ((replaced or {}) | (appended or {}) | (changed or {})).items():
        table, path, old = table.select(*TABLES[name].fieldNames()), f"{data}/{name}", folders.get(name, [])
        if name in (changed or {}):
            stays = (unchanged or {}).get(name)
            kept = _outside(old, buckets) if n_buckets_of(old) == n_buckets else []
            if old and n_buckets_of(old) != n_buckets:
                rest = _read(spark, name, old).filter(~bucket_of("item_id", n_buckets).isin(buckets))
                table, stays = table.unionByName(rest if stays is None else rest.unionByName(stays)), None
            folders[name] = [*kept, *_write_buckets(table, path, n_buckets, stays)]
        elif name in (replaced or {}) and n_buckets_of(old):
            folders[name] = _write_buckets(table, path, n_buckets_of(old))
        else:
            table.write.parquet(path)
            folders[name] = [*(old if name in (appended or {}) else []), path]
    _commit(spark, root, version + 1, folders)
    return version + 1


def publish_given(spark: SparkSession, root: str, folder: str, names: list[str]) -> int:
    """The first version: the tables of a folder, read where they are.  A missing table is published empty."""
    found, missing = {}, {}
    for name in names:
        try:
            scan_table(spark, table_path(folder, name), TABLES[name])
            found[name] = [table_path(folder, name)]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            missing[name] = spark.createDataFrame([], TABLES[name])
    return publish(spark, root, missing, given=found)
