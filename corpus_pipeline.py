"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents.parquet`` and ``benchmark.parquet`` of
a folder and applies the stages in order.  Each stage's result is written to
shared storage, so a lost executor costs one stage's tasks at most, and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.decontaminate import without_leaks
from accesslens.llm.frames import saved, table
from accesslens.llm.line_dedup import without_lines
from accesslens.llm.packing import pack_documents
from accesslens.llm.quality import keep_quality
from accesslens.llm.simhash import one_per_group


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that every quality rule accepts."""
    return keep_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that one with a smaller id holds."""
    done = without_lines(docs)
    text = F.col(done.columns[-1])["text"]
    new = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return done.withColumns(new).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that leak no benchmark item."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
