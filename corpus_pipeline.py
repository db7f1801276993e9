"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that a
stage consults besides the documents, and returns a DataFrame. ``run`` stores the
result of each stage and starts the next from the stored rows. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import benchmark_leaks, near_duplicates, page_quality, personal_data, source_mixing
from vigil.sources.tables import read_table
from vigil.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality and toxic ones, judged by models learnt from ``labels``."""
    return page_quality.good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    copies = materialize(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    leaks = benchmark_leaks.benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    leaked = materialize(leaks.select("doc_id").distinct(), "leaked_documents")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return personal_data.redact_personal_data(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order the documents so that sources meet their target weights."""
    return source_mixing.training_rows(docs, source_mixing.mix_sources(docs, source_mixing.rotating_weights(docs)))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
