"""From raw documents to training sequences, in five stages.

Each stage works on all that the one before it kept, written as Parquet.  All
but the last return the columns of ``documents``: ``doc_id``, ``text``,
``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.near_duplicates import drop_near_duplicates
from gateflow.llm.packing import pack_documents
from gateflow.llm.quality_classifier import in_held_out_fold, score_quality, train
from gateflow.llm.repeated_text import cut_repeats, kept_text
from gateflow.llm.source_mix import mix_documents
from gateflow.llm.tables import free_name, read_text_table, tokenizer_text, written

QUALITY = 0.3  # documents with a lower score go
ALIKE = 80  # percent of their shingles that near duplicates share at least


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects, whatever their source or language."""
    labels = read_text_table(spark, sf_dir, "labels").filter(~in_held_out_fold())
    score = free_name(docs, "score")
    return score_quality(docs, train(docs, labels), score).filter(F.col(score) >= QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, percent=ALIKE)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that a document with a smaller id holds; documents of which nothing is left go."""
    name = free_name(docs, "cut")
    cut = cut_repeats(docs, name=name)
    whole = F.col(f"{name}.n_removed") == 0
    text = F.when(whole, F.col("text")).otherwise(kept_text(name))
    left = whole | (F.length(F.trim(text)) > 0)
    return cut.filter(left).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes whole documents of each source up to its target weight, some more than once."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences of 2048."""
    return pack_documents(docs, tokenizer_text())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
