"""Rule maintenance: find classification and name rules that can never decide a value.

No rule is compared with every other rule. Each rule's own term (or
pattern) is run through the compiled first-match chain of its rule set, and
the first rule that catches it tells whether an earlier rule always wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.rules import load_name_rules
from .context import Project


def _first_rule(value, rules: list, matches) -> F.Column:
    """(rule_order, rule_id) of the first rule of ``rules`` whose test accepts ``value``."""
    expr = None
    for r in rules:
        hit = F.struct(F.lit(r.rule_order).alias("o"), F.lit(r.rule_id).cast("bigint").alias("i"))
        cond = matches(r, value)
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    return expr if expr is not None else F.lit(None).cast("struct<o:int,i:bigint>")


def _problem_shadowing(p: Project) -> DataFrame:
    rules = p.tables.problem_rules
    parts = []
    for name, rs in p.rule_sets.items():
        contains_only = [r for r in rs.rules if not r.exact]
        any_rule = _first_rule(F.col("term"), rs.rules, lambda r, v: r.matches(v))
        contained = _first_rule(F.col("term"), contains_only, lambda r, v: r.matches(v))
        first = F.when(F.col("exact"), any_rule).otherwise(contained)
        parts.append(rules.filter(F.col("rule_set") == name)
                     .select("rule_id", "rule_order", "term", first.alias("_e")))
    shadow = parts[0]
    for x in parts[1:]:
        shadow = shadow.unionByName(x)
    reason = (F.when(F.col("term").contains(","), F.lit("comma"))
              .when(F.col("_e").getField("o") < F.col("rule_order"), F.lit("shadowed")))
    by = F.when(reason == "shadowed", F.col("_e").getField("i"))
    return shadow.select(F.lit("problem_rules").alias("source"), "rule_id", reason.alias("reason"),
                         by.alias("shadowed_by")).filter(F.col("reason").isNotNull())


def _name_shadowing(p: Project) -> DataFrame:
    rules = p.tables.name_rules
    brand_like = [r for r in load_name_rules(rules, "brand") if r.match_kind == "like"]
    like_hit = _first_rule(F.col("pattern"), brand_like, lambda r, v: r.matches(v))
    like_hit = F.when((F.col("field") == "brand") & (F.col("match_kind") == "exact"), like_hit)
    w = Window.partitionBy("field", "match_kind", "pattern").orderBy("rule_order", "rule_id")
    first_same = F.first(F.struct(F.col("rule_order").alias("o"), F.col("rule_id").alias("i"))).over(w)
    cand = rules.select("rule_id", "rule_order", like_hit.alias("_a"), first_same.alias("_b"))
    a_ok = F.col("_a").isNotNull() & (F.col("_a").getField("o") < F.col("rule_order"))
    b_ok = F.col("_b").getField("o") < F.col("rule_order")
    by = (F.when(a_ok & b_ok, F.when(F.col("_a").getField("o") <= F.col("_b").getField("o"), F.col("_a").getField("i"))
                 .otherwise(F.col("_b").getField("i")))
          .when(a_ok, F.col("_a").getField("i")).when(b_ok, F.col("_b").getField("i")))
    return (cand.select(F.lit("name_rules").alias("source"), "rule_id",
                        F.when(by.isNotNull(), F.lit("shadowed")).alias("reason"), by.cast("bigint").alias("shadowed_by"))
            .filter(F.col("reason").isNotNull()))


def unreachable_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that can never decide a value: a problem term with a comma (terms
    are split on commas), or a rule always pre-empted by an earlier one."""
    p = Project(spark, folder)
    return _problem_shadowing(p).unionByName(_name_shadowing(p))

