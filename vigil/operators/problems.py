"""Problem marts: split problem lists into terms, classify each term, and pick
the strongest category per report.

Cohorts are event types matched exactly ('Death', 'Injury'); kinds are the
patient and the device ('product') problem lists. Both kinds of a report are
produced from one scan of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import md5_text
from ..functions.text import split_terms
from .rules import RuleSet, by_rule_set

COHORTS = {"death": "Death", "injury": "Injury"}
KINDS = {"patient": "patient_problems", "product": "product_problems"}


def cohort_of(event_type_key) -> F.Column:
    """The cohort of a fact row from its event-type key (exact event type match)."""
    expr = None
    for cohort, event_type in COHORTS.items():
        cond = event_type_key == md5_text(F.lit(event_type))
        expr = F.when(cond, F.lit(cohort)) if expr is None else expr.when(cond, F.lit(cohort))
    return expr


LIST_KINDS = {"patient": "patient_problem_list", "product": "product_problem_list"}


def problem_terms(fact: DataFrame, carry: tuple[str, ...] = (), split_mode: str = "string") -> DataFrame:
    """One row per term of each death or injury report and kind, in list order.

    ``term_index`` counts from 1; empty pieces and repeats are kept; a NULL list
    gives no rows. ``carry`` names report columns to keep on every term row.

    ``split_mode="string"`` splits the joined list strings on every comma, so a
    term that itself contains a comma comes out in pieces. ``split_mode="array"``
    takes the terms whole from the original lists (the ``*_problem_list``
    columns of ``stage_reports(..., with_lists=True)``), trimming each; there an
    empty list has no terms instead of one empty term.
    """
    if split_mode not in ("string", "array"):
        raise ValueError(f"unknown split_mode {split_mode!r}")
    source = KINDS if split_mode == "string" else LIST_KINDS
    as_array = (lambda c: split_terms(F.col(c))) if split_mode == "string" else (
        lambda c: F.transform(F.col(c), lambda t: F.trim(t)))
    lists = F.array(*[
        F.struct(F.lit(kind).alias("kind"), as_array(col).alias("list")) for kind, col in source.items()
    ])
    cohort = cohort_of(F.col("event_type_key"))
    extra = list(carry)
    return (fact.select(cohort.alias("cohort"), "event_key", *source.values(), *extra)
            .filter(F.col("cohort").isNotNull())
            .select("cohort", "event_key", F.inline(lists), *extra)
            .filter(F.col("list").isNotNull())
            .select("cohort", "kind", "event_key",
                    F.posexplode(F.col("list")).alias("pos", "problem_term"), *extra)
            .select("cohort", "kind", "event_key", (F.col("pos") + 1).cast("int").alias("term_index"),
                    "problem_term", *extra))


def _rule_set_col():
    return F.concat(F.col("cohort"), F.lit("_"), F.col("kind"))


def classify_terms(terms: DataFrame, sets: dict[str, RuleSet], *, with_code: bool = False,
                   with_rule: bool = False) -> DataFrame:
    """Add ``problem_category``: the first matching rule of the cohort's rule set,
    else the rule set's default category."""
    rs = _rule_set_col()
    code = by_rule_set(rs, sets, lambda s: s.classify_code(F.col("problem_term")))
    out = terms.withColumn("_code", code)
    out = out.withColumn("problem_category", by_rule_set(rs, sets, lambda s: s.category_of(F.col("_code"))))
    if with_rule:
        out = out.withColumn("rule_id", by_rule_set(rs, sets, lambda s: s.matched_rule(F.col("problem_term"))))
    if not with_code:
        out = out.drop("_code")
    return out


def primary_category(categorized: DataFrame, sets: dict[str, RuleSet],
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """The strongest category per (cohort, kind, event_key): the smallest
    priority, an unlisted category ranking 10. Needs ``_code`` from
    ``classify_terms(..., with_code=True)``. ``carry`` names columns that are
    constant per report (such as its manufacturer) to keep."""
    best = categorized.groupBy("cohort", "kind", "event_key", *carry).agg(F.min("_code").alias("_code"))
    return best.select("cohort", "kind", "event_key", *carry,
                       by_rule_set(_rule_set_col(), sets, lambda s: s.category_of(F.col("_code")))
                       .alias("problem_category"))


def primary_pairs(categorized: DataFrame, sets: dict[str, RuleSet]) -> DataFrame:
    """Per (cohort, event_key): the primary device and patient categories side
    by side, from one aggregation. Reports lacking either kind are left out."""
    code = F.col("_code")
    best = categorized.groupBy("cohort", "event_key").agg(
        F.min(F.when(F.col("kind") == "product", code)).alias("_product"),
        F.min(F.when(F.col("kind") == "patient", code)).alias("_patient"))
    both = best.filter(F.col("_product").isNotNull() & F.col("_patient").isNotNull())
    product = by_rule_set(F.concat(F.col("cohort"), F.lit("_product")), sets,
                          lambda s: s.category_of(F.col("_product")))
    patient = by_rule_set(F.concat(F.col("cohort"), F.lit("_patient")), sets,
                          lambda s: s.category_of(F.col("_patient")))
    return both.select("cohort", "event_key", product.alias("product_category"),
                       patient.alias("patient_category"))
