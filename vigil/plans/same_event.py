"""Reports with different keys that probably describe the same event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_terms
from ..operators.similarity import half_alike, linked_groups
from ..storage import materialize
from .context import Project
from .signals import event_date

SAME = ["event_date", "manufacturer_name", "product_code"]


def report_terms() -> Column:
    """The different patient and device problem terms of a report, in order."""
    lists = [F.coalesce(split_terms(F.col(c)), F.array().cast("array<string>")) for c in ("patient_problems", "product_problems")]
    return F.array_sort(F.array_distinct(F.filter(F.concat(*lists), lambda t: t != "")))


def group_same_events(reports: DataFrame) -> DataFrame:
    """Groups of two or more reports (``event_key``, ``group_key``, ``n_reports``).

    Two reports are linked if they have the same ``event_date``, ``manufacturer_name`` and
    ``product_code`` and share at least half of the ``terms`` that either has; a group is all
    that links connect, named by its smallest key. Reports without a date, manufacturer or
    terms are in no group. Reports with equal terms are compared once."""
    usable = materialize(reports.where(F.size("terms") > 0).dropna(subset=SAME).select("event_key", *SAME, "terms"), "dated_reports")
    alike = materialize(usable.groupBy(*SAME, "terms").agg(F.min("event_key").alias("id"), F.count("*").alias("n")), "alike_reports")
    linked = linked_groups(materialize(half_alike(alike, SAME), "alike_pairs"))
    named = materialize(alike.join(linked, "id", "left").withColumn("group_key", F.coalesce("first_id", "id")), "named_reports")
    sizes = named.groupBy("group_key").agg(F.sum("n").alias("n_reports")).where("n_reports > 1")
    return usable.join(named.join(sizes, "group_key"), [*SAME, "terms"]).select("event_key", "group_key", "n_reports")


def same_event_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Group the reports of the fact that probably describe the same event."""
    reports = Project(spark, folder).reports(extra=[event_date()])
    return group_same_events(reports.select(F.col("mdr_report_key").alias("event_key"), *SAME, report_terms().alias("terms")))
