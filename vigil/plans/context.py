"""Shared building blocks of the jobs over one folder of project tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import or_unknown
from ..operators.dimensions import CALENDAR_START, severity_rank
from ..operators.fact import DEFAULT_AS_OF, FACT_SOURCE_COLUMNS, digested, fact_columns, latest_reports, without_texts
from ..operators.rules import NameRule, RuleSet, load_all_name_rules, load_rule_sets
from ..operators.staging import STAGING_COLUMNS, stage_reports
from ..sources.tables import Tables

# The run time used by jobs that load data or measure its age "now".
RUN_TIME = dt.datetime(2025, 12, 31, 0, 0, 0)
# Loads before this instant form the existing ("old") batch in incremental jobs.
BATCH_CUTOFF = dt.datetime(2025, 1, 1, 0, 0, 0)


class Project:
    """The project tables of ``folder`` and the derived DataFrames most jobs share."""

    def __init__(self, spark: SparkSession, folder: str, *, as_of: dt.date = DEFAULT_AS_OF,
                 calendar_start: dt.date = CALENDAR_START):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)
        self.as_of = as_of
        self.calendar_start = calendar_start

    # ---- staging -------------------------------------------------------
    def staged(self, raw: DataFrame | None = None, keep: tuple[str, ...] = ("raw_data",),
               with_lists: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
        """Staging rows (with extra raw columns) of ``raw`` (default: raw_reports)."""
        raw = self.tables.raw_reports if raw is None else raw
        return stage_reports(raw, self.name_rules, keep=keep, with_lists=with_lists, extra=extra)

    def stg(self, raw: DataFrame | None = None) -> DataFrame:
        return self.staged(raw, keep=()).select(*STAGING_COLUMNS)

    def stored(self, raw: DataFrame | None = None, with_lists: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
        """Staging rows written once, with a digest of each text. Jobs that build
        several tables start from them, so every report is parsed once."""
        return without_texts(self.staged(raw, with_lists=with_lists, extra=extra))

    # ---- fact ----------------------------------------------------------
    def reports(self, raw: DataFrame | None = None, with_lists: bool = False, extra: Sequence[Column] = (),
                stored: DataFrame | None = None, columns: Sequence[str] = ()) -> DataFrame:
        """The latest staged row per report key, with all staging columns (or only
        ``columns``, so that less is moved) and ``extra`` columns computed from its parsed
        report ``r``. ``stored`` gives the staging rows of ``raw`` if they have been stored before."""
        texts = self.tables.raw_reports if raw is None else raw
        staged = digested(self.staged(raw, with_lists=with_lists, extra=extra)) if stored is None else stored
        return latest_reports(staged.select(*columns, "text_digest") if columns else staged, texts)

    def fact_with_lists(self, raw: DataFrame | None = None) -> DataFrame:
        """The fact plus each report's problem lists as arrays (for whole-term splitting)."""
        from ..operators.staging import LIST_COLUMNS
        return self.reports(raw, with_lists=True).select(*fact_columns(self.calendar_start, self.as_of),
                                                           *LIST_COLUMNS)

    def fact(self, raw: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
        return self.reports(raw, stored=stored, columns=FACT_SOURCE_COLUMNS).select(*fact_columns(self.calendar_start, self.as_of))

    def star(self, raw: DataFrame | None = None) -> DataFrame:
        """Fact rows with the dimension attributes of each report.

        The attributes are those the dimension keys are computed from, so this
        equals joining the fact to its dimensions without running the joins.
        """
        rep = self.reports(raw)
        return rep.select(
            *fact_columns(self.calendar_start, self.as_of),
            F.col("date_received"),
            or_unknown(F.col("manufacturer_name")).alias("manufacturer_name"),
            F.col("brand_name"), F.col("product_code"),
            or_unknown(F.col("event_type")).alias("event_type"),
            severity_rank(or_unknown(F.col("event_type"))).alias("severity_rank"),
        )

    # ---- rules ---------------------------------------------------------
    @cached_property
    def name_rules(self) -> dict[str, list[NameRule]]:
        return load_all_name_rules(self.tables.name_rules)

    @cached_property
    def rule_sets(self) -> dict[str, RuleSet]:
        return load_rule_sets(self.tables.problem_rules, self.tables.problem_priorities)
