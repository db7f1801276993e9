"""Unreachable rules on made-up rule tables."""

from collections import Counter

from vigil.plans import rules_audit


def test_unreachable_rules(spark, tmp_path):
    problem = [  # made-up problem rules
        (1, "death_patient", 10, "Stroke", False, "Clot"),
        (2, "death_patient", 20, "Stroke Risk", True, "Clot"),
        (3, "death_patient", 30, "Big Stroke", False, "Clot"),
        (4, "death_patient", 40, "Fever", True, "Infection"),
        (5, "death_patient", 50, "Fever", True, "Infection"),
        (6, "death_patient", 60, "Fever", False, "Infection"),
        (7, "death_patient", 70, "Signs, Symptoms", True, "Info"),
        (8, "injury_patient", 10, "Big Stroke", False, "Clot"),
    ]
    names = [  # made-up name rules
        (101, "brand", 10, "like", "%ACME%", "Acme"),
        (102, "brand", 20, "exact", "acme one", "Unknown"),
        (103, "brand", 30, "exact", "NI", "Unknown"),
        (104, "brand", 40, "like", "%ACME%", "Acme Two"),
        (105, "manufacturer", 10, "like", "X%", "X"),
        (106, "manufacturer", 20, "like", "X%", "Y"),
    ]
    prios = [("death_patient", "Clot", 1, False), ("death_patient", "Infection", 2, False),
             ("death_patient", "Info", 3, True), ("injury_patient", "Clot", 1, True)]
    folder = str(tmp_path)
    spark.createDataFrame(problem, "rule_id bigint, rule_set string, rule_order int, term string, exact boolean, "
                                   "category string").write.parquet(f"{folder}/problem_rules.parquet")
    spark.createDataFrame(names, "rule_id bigint, field string, rule_order int, match_kind string, pattern string, "
                                 "canonical string").write.parquet(f"{folder}/name_rules.parquet")
    spark.createDataFrame(prios, "rule_set string, category string, priority int, is_default boolean") \
        .write.parquet(f"{folder}/problem_priorities.parquet")
    got = Counter(tuple(r) for r in rules_audit.unreachable_rules(spark, folder).collect())
    assert got == Counter([
        ("problem_rules", 2, "shadowed", 1), ("problem_rules", 3, "shadowed", 1),
        ("problem_rules", 5, "shadowed", 4), ("problem_rules", 7, "comma", None),
        ("name_rules", 102, "shadowed", 101), ("name_rules", 104, "shadowed", 101),
        ("name_rules", 106, "shadowed", 105)])
