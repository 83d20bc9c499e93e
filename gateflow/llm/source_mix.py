"""Mixing sources to target weights.

Every document gets a random key from a hash, so a source's documents in key
order are a random order that reruns repeat.  Key ranges of equal width hold
about equally many documents: their word counts are summed first, then a prefix
sum over the ranges finds the range in which a source reaches its budget, and
only that range is sorted to find the document.  A budget above the size of its
source takes whole repeats (epochs) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.tables import read_text_table, written

WORD = r"[^\x20\x09-\x0D]+"
RANGE_DOCS = 10_000  # documents in a key range, on average
BROADCAST_SOURCES = 100_000  # more sources than this are joined by a shuffle


def word_count(text: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(id_col: str, text_col: str) -> Column:
    """A number from 0 to 2**53 - 1 that depends only on the row's id and text."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 11)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Budget of each source, from a row per source with ``source``, ``no_source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share the total size.  A target stops at ``most_epochs`` times the
    source's size, and the others share the rest by weight.  Filling all
    sources at one rate per weight gives this: those with the least room per
    weight are full first.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("no_source", "source")
    by_room = Window.orderBy("room", "no_source", "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    df = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    df = df.withColumn("most", F.col("source_size") * most_epochs).withColumn("room", F.col("most") / F.col("weight"))
    fuller = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("total", F.sum("source_size").over(everything))
    df = df.withColumn("full", fuller + F.col("room") * others <= F.col("total"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0))
    rate = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * rate).cast("double")
    return df.select("source", "no_source", "source_size", target.alias("target"))


def source_cuts(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Where the mix cuts each source.

    ``sized`` has ``source``, ``no_source``, ``size`` and ``key``.  Returns a
    row per source: ``source_size``, ``target``, ``epochs`` (whole repeats),
    ``cut_key``, and ``cut_words`` of the ``cut_size`` words of the document
    with that key.  Documents with smaller keys are taken once more than
    ``epochs`` times.
    """
    names = ["source", "no_source"]
    totals = sized.agg(F.count(F.lit(1))).first()[0]
    ranges = max(1, -(-totals // RANGE_DOCS))
    sized = sized.withColumn("range", F.floor(F.col("key") / F.lit(2.0**53) * ranges))
    sums = written(sized.groupBy(*names, "range").agg(F.sum("size").alias("n")), "mix-ranges")
    targets = source_targets(sums.groupBy(*names).agg(F.sum("n").alias("source_size")), weights, most_epochs)
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.expr("try_divide(round(target), source_size)"), F.lit(0)).cast("long")
    targets = written(targets.withColumn("epochs", epochs).withColumn("more", budget - F.col("epochs") * F.col("source_size")), "mix-targets")
    before = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_range = (
        sums.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets.select(*names, "more"), names)
        .filter((F.col("before") <= F.col("more")) & (F.col("more") < F.col("before") + F.col("n")))
    )
    in_range = sized.join(cut_range, [*names, "range"]).groupBy(*names, "before", "more", "key").agg(F.sum("size").alias("cut_size"))
    so_far = Window.partitionBy(*names).orderBy("key")
    cut = in_range.withColumn("end", F.col("before") + F.sum("cut_size").over(so_far)).filter("more < end and more >= end - cut_size")
    cut = cut.select(*names, F.col("key").alias("cut_key"), (F.col("more") - F.col("end") + F.col("cut_size")).alias("cut_words"), "cut_size")
    return written(targets.join(cut, names, "left").drop("more"), "mix-cuts")


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    few = cuts.count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(cuts) if few else cuts, ["source", "no_source"])


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.col("source").isNull().alias("no_source"),
        word_count("text").alias("size"),
        random_key("doc_id", "text").alias("key"),
    )


def mix_words(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Needs ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``size``,
    ``source_size``, ``target`` and ``taken``.  Each source's ``taken`` adds
    up to its target, rounded: its last document is taken in part.  Equal rows
    share a key, and so one fate.  Documents without words take none.
    """
    sized = written(_sized(docs), "mix-sizes")
    mixed = _with_cuts(sized, source_cuts(sized, weights, most_epochs))
    share = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size"))
    )
    taken = F.col("epochs") * F.col("size") + F.coalesce(share, F.lit(0))
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """The mixed documents themselves, whole, a row for each repeat; all columns of ``docs`` stay.

    A source's last document is taken if that brings the source nearer to its
    target.  Documents without words are taken as often as their keys say.
    """
    sized = written(_sized(docs).drop("doc_id"), "mix-sizes")
    cuts = source_cuts(sized, weights, most_epochs).withColumnsRenamed({"source": "_source", "no_source": "_no_source"})
    cuts = cuts.select("_source", "_no_source", F.struct("epochs", "cut_key", "cut_words", "cut_size").alias("_cut"))
    rows = docs.select(F.struct("*").alias("row"), random_key("doc_id", "text").alias("_key"))
    source = F.col("row.source")
    same = (F.coalesce(source, F.lit("")) == F.col("_source")) & (source.isNull() == F.col("_no_source"))
    mixed = rows.join(F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts, same)
    last = (F.col("_key") == F.col("_cut.cut_key")) & (F.col("_cut.cut_words") * 2 > F.col("_cut.cut_size"))
    more = F.coalesce((F.col("_key") < F.col("_cut.cut_key")) | last, F.lit(False)).cast("long")
    copies = F.array_repeat(F.lit(0), (F.col("_cut.epochs") + more).cast("int"))
    return mixed.select("row", F.explode(copies)).select("row.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_words(read_text_table(spark, folder, "documents"))
