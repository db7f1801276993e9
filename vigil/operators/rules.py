"""Rule tables compiled into Spark expressions.

Name standardization and problem classification are driven by small rule
tables (tens to a few thousand rows). Each table is read once on the driver and
compiled into one ``CASE WHEN`` chain that respects the rule order, so the
classification runs on the executors with no join and no shuffle. Rules are
maintained by hand, so their number does not grow with the reports.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, title_case

# Rules compiled into branches of one expression.
COMPILED = 500
UNLISTED_PRIORITY = 10


@dataclass(frozen=True)
class NameRule:
    rule_id: int
    rule_order: int
    match_kind: str
    pattern: str
    canonical: str | None

    def matches(self, value: Column) -> Column:
        if self.match_kind == "like":
            return value.ilike(self.pattern)
        if self.match_kind == "exact":
            return value == F.lit(self.pattern)
        raise ValueError(f"unknown match_kind {self.match_kind!r}")

    def as_entry(self) -> dict:
        if self.match_kind not in ("like", "exact"):
            raise ValueError(f"unknown match_kind {self.match_kind!r}")
        return {"kind": self.match_kind, "text": self.pattern}


def load_all_name_rules(name_rules: DataFrame) -> dict[str, list[NameRule]]:
    """The rules of every field in match order, read in one pass."""
    rows = (name_rules.select("field", "rule_id", "rule_order", "match_kind", "pattern", "canonical")
            .orderBy("field", "rule_order", "rule_id").collect())
    out: dict[str, list[NameRule]] = {}
    for r in rows:
        out.setdefault(r.field, []).append(
            NameRule(int(r.rule_id), int(r.rule_order), r.match_kind, r.pattern, r.canonical))
    return out


def load_name_rules(name_rules: DataFrame, field_name: str) -> list[NameRule]:
    """The rules of one field (``brand`` or ``manufacturer``) in match order."""
    return load_all_name_rules(name_rules.filter(F.col("field") == field_name)).get(field_name, [])


def _first_match(value: Column, rules: list, kind: str, values: list, otherwise: Column) -> Column:
    """The value (of SQL type ``kind``) of the first rule that matches, else ``otherwise``.

    The first COMPILED rules become branches; a longer list goes on as an array
    that is looked through for the rows that none of them decides."""
    if len(rules) > COMPILED:
        rest = [r.as_entry() | {"value": v} for r, v in zip(rules[COMPILED:], values[COMPILED:])]
        entries = F.from_json(F.lit(json.dumps(rest)), f"array<struct<kind:string,text:string,value:{kind}>>")
        hit = F.get(F.filter(entries, lambda e: entry_matches(value, e)), F.lit(0))
        otherwise = F.when(hit.isNotNull(), hit["value"]).otherwise(otherwise)
    expr = None
    for rule, v in zip(rules[:COMPILED], values):
        cond, result = rule.matches(value), F.lit(v).cast(kind)
        expr = F.when(cond, result) if expr is None else expr.when(cond, result)
    return otherwise if expr is None else expr.otherwise(otherwise)


def entry_matches(value: Column, entry: Column) -> Column:
    """Whether a rule held as data matches ``value``."""
    return (F.when(entry["kind"] == "like", F.ilike(value, entry["text"]))
            .when(entry["kind"] == "exact", value == entry["text"]).otherwise(F.contains(value, entry["text"])))


def standardize_brand(value: Column, rules: list[NameRule]) -> Column:
    """Blank gives 'Unknown'; else the first matching rule's canonical; else the
    space-trimmed value in title case."""
    matched = _first_match(value, rules, "string", [r.canonical for r in rules], title_case(F.trim(value)))
    return F.when(is_blank(value), F.lit("Unknown")).otherwise(matched)


def brand_rule_id(value: Column, rules: list[NameRule]) -> Column:
    """The rule that decided the brand; NULL for blanks and the title-case fallback."""
    matched = _first_match(value, rules, "bigint", [r.rule_id for r in rules], F.lit(None).cast("bigint"))
    return F.when(is_blank(value), F.lit(None).cast("bigint")).otherwise(matched)


def standardize_manufacturer(value: Column, rules: list[NameRule]) -> Column:
    """NULL stays NULL; else the first matching rule's canonical (possibly NULL);
    else the space-trimmed value with its case kept."""
    matched = _first_match(value, rules, "string", [r.canonical for r in rules], F.trim(value))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(matched)


@dataclass(frozen=True)
class ProblemRule:
    rule_id: int
    rule_order: int
    term: str
    exact: bool
    category: str

    def matches(self, term: Column) -> Column:
        if self.exact:
            return term == F.lit(self.term)
        return term.contains(F.lit(self.term))

    def as_entry(self) -> dict:
        return {"kind": "exact" if self.exact else "contains", "text": self.term}


@dataclass
class RuleSet:
    """One problem rule set with its categories numbered by strength.

    Category codes are ordered by (priority, name), so the strongest category
    of a report is simply the smallest code: an integer ``min`` that Spark
    aggregates with a hash aggregate and combines before the shuffle.
    """

    name: str
    rules: list[ProblemRule]
    default: str
    priorities: dict[str, int]
    categories: list[str] = field(default_factory=list)

    def __post_init__(self):
        names = {r.category for r in self.rules} | set(self.priorities) | {self.default}
        self.categories = sorted(names, key=lambda c: (self.priority(c), c))

    def priority(self, category: str) -> int:
        return self.priorities.get(category, UNLISTED_PRIORITY)

    def code(self, category: str) -> int:
        return self.categories.index(category)

    def classify_code(self, term: Column) -> Column:
        codes = {c: i for i, c in enumerate(self.categories)}
        return _first_match(term, self.rules, "int", [codes[r.category] for r in self.rules], F.lit(codes[self.default]))

    def matched_rule(self, term: Column) -> Column:
        return _first_match(term, self.rules, "bigint", [r.rule_id for r in self.rules], F.lit(None).cast("bigint"))

    def category_of(self, code: Column) -> Column:
        return F.element_at(F.array(*[F.lit(c) for c in self.categories]), code + 1)


def load_rule_sets(problem_rules: DataFrame, problem_priorities: DataFrame) -> dict[str, RuleSet]:
    """All problem rule sets, keyed by name such as ``injury_product``."""
    rules = (problem_rules.select("rule_id", "rule_set", "rule_order", "term", "exact", "category")
             .orderBy("rule_set", "rule_order", "rule_id").collect())
    prios = problem_priorities.select("rule_set", "category", "priority", "is_default").distinct().collect()
    sets: dict[str, RuleSet] = {}
    names = sorted({r.rule_set for r in rules} | {p.rule_set for p in prios})
    for name in names:
        defaults = sorted({p.category for p in prios if p.rule_set == name and p.is_default})
        if len(defaults) != 1:
            raise ValueError(f"rule set {name}: expected one default category, got {defaults}")
        sets[name] = RuleSet(
            name=name,
            rules=[ProblemRule(int(r.rule_id), int(r.rule_order), r.term, bool(r.exact), r.category)
                   for r in rules if r.rule_set == name],
            default=defaults[0],
            priorities={p.category: int(p.priority) for p in prios if p.rule_set == name},
        )
    return sets


def by_rule_set(rule_set: Column, sets: dict[str, RuleSet], make) -> Column:
    """Dispatch a per-rule-set expression on the value of ``rule_set``."""
    expr = None
    for name, rs in sets.items():
        cond = rule_set == F.lit(name)
        expr = F.when(cond, make(rs)) if expr is None else expr.when(cond, make(rs))
    return expr
