"""Staging: one cleaned, flat row per raw report.

Fields come from the report object, its first device and its first patient.
Brand and manufacturer names are standardized by the name rules; five device
fields default to 'Unknown'; problem lists are joined with ', '.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_yyyymmdd
from ..functions.keys import or_unknown
from ..functions.text import join_list
from ..sources.reports import first_device, first_patient, with_report
from .rules import NameRule, load_all_name_rules, standardize_brand, standardize_manufacturer

STAGING_COLUMNS = [
    "mdr_report_key", "date_received", "brand_name", "device_operator", "product_code",
    "generic_name", "device_class", "device_name", "manufacturer_name", "event_type",
    "health_professional", "patient_problems", "product_problems", "loaded_at",
]


def staged_columns(brand_rules: list[NameRule], maker_rules: list[NameRule]) -> list:
    """The staging projection over a DataFrame carrying the parsed report ``r``."""
    r = F.col("r")
    dev = first_device(r)
    pat = first_patient(r)
    return [
        r.getField("mdr_report_key").alias("mdr_report_key"),
        parse_yyyymmdd(r.getField("date_received")).alias("date_received"),
        standardize_brand(dev.getField("brand_name"), brand_rules).alias("brand_name"),
        or_unknown(dev.getField("device_operator")).alias("device_operator"),
        or_unknown(dev.getField("device_report_product_code")).alias("product_code"),
        or_unknown(dev.getField("generic_name")).alias("generic_name"),
        or_unknown(dev.getField("openfda").getField("device_class")).alias("device_class"),
        or_unknown(dev.getField("openfda").getField("device_name")).alias("device_name"),
        standardize_manufacturer(dev.getField("manufacturer_d_name"), maker_rules).alias("manufacturer_name"),
        r.getField("event_type").alias("event_type"),
        r.getField("health_professional").alias("health_professional"),
        join_list(pat.getField("patient_problems")).alias("patient_problems"),
        join_list(r.getField("product_problems")).alias("product_problems"),
        F.col("loaded_at"),
    ]


LIST_COLUMNS = ["patient_problem_list", "product_problem_list"]


def problem_lists() -> list:
    """The problem lists as arrays (NULL elements dropped), so terms that
    contain a comma stay whole; NULL unless the field is a list."""
    r = F.col("r")
    return [F.array_compact(first_patient(r).getField("patient_problems")).alias("patient_problem_list"),
            F.array_compact(r.getField("product_problems")).alias("product_problem_list")]


def stage_reports(raw: DataFrame, name_rules: DataFrame | dict[str, list[NameRule]], *, keep: tuple[str, ...] = (),
                  with_lists: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
    """Staging rows for every raw row whose ``raw_data`` is a JSON object.

    Repeats are kept. ``keep`` carries extra raw columns (``raw_data``,
    ``source_file``) through for jobs that need them, such as the
    de-duplication of the fact. ``with_lists`` adds the problem lists as arrays,
    ``extra`` any columns computed from the parsed report ``r``. ``name_rules``
    is the rule table or what ``load_all_name_rules`` returned for it.
    """
    rules = name_rules if isinstance(name_rules, dict) else load_all_name_rules(name_rules)
    brand_rules, maker_rules = rules.get("brand", []), rules.get("manufacturer", [])
    parsed = with_report(raw.select("raw_data", "loaded_at", *[c for c in keep if c != "raw_data"]))
    lists = problem_lists() if with_lists else []
    return (parsed.filter(F.col("is_object"))
            .select(*staged_columns(brand_rules, maker_rules), *lists, *extra, *[F.col(c) for c in keep]))
