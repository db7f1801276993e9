"""Golden cases for staging and classification, on rows and rules built here.

All report rows and names below are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from vigil.operators.fact import fact_from_staged, latest_reports
from vigil.operators.problems import classify_terms, primary_category, problem_terms
from vigil.operators.rules import load_rule_sets
from vigil.sources.reports import with_report
from vigil.operators.staging import stage_reports

BRAND_RULES = [
    ("like", "%quellon%", "Quellon Pump"),
    ("exact", "N/A", "Unknown"),
    ("like", "%ORBI%TAL%", "Orbital Lead"),
    ("like", "%TAL%", "Talus Screw"),
    ("exact", "n/a orbital", "never reached"),
]
MAKER_RULES = [
    ("like", "withheld%", None),
    ("like", "", None),
    ("like", "VARNOK%", "Varnok Devices"),
    ("exact", "Ostrel", "Ostrel Group"),
]

BRAND_CASES = [
    ("QUELLON 7", "Quellon Pump"),
    ("my quellon orbital", "Quellon Pump"),
    ("Orbi-Tal X", "Orbital Lead"),
    ("n/a orbital", "Orbital Lead"),
    ("metal", "Talus Screw"),
    ("N/A", "Unknown"),
    ("n/a", "N/A"),
    ("  ", "Unknown"),
    (None, "Unknown"),
    (" ZIMBRE DUO-VENT A/B ", "Zimbre Duo-Vent A/B"),
    ("\tRIM", "\tRim"),
    ("élan 3d-x", "Élan 3d-X"),
]
MAKER_CASES = [
    ("varnok gmbh", "Varnok Devices"),
    (" VARNOK", "VARNOK"),
    ("Ostrel", "Ostrel Group"),
    ("OSTREL", "OSTREL"),
    (" Zimbre Medical ", "Zimbre Medical"),
    ("WITHHELD BY SENDER", None),
    ("", None),
    ("  ", ""),
    (None, None),
]


@pytest.fixture(scope="module")
def name_rules(spark):
    rows = [(i + 1, "brand", (i + 1) * 10, k, p, c) for i, (k, p, c) in enumerate(BRAND_RULES)]
    rows += [(100 + i, "manufacturer", (i + 1) * 10, k, p, c) for i, (k, p, c) in enumerate(MAKER_RULES)]
    return spark.createDataFrame(rows, "rule_id bigint, field string, rule_order int, match_kind string, "
                                       "pattern string, canonical string")


def raw_frame(spark, docs):
    rows = [(d if isinstance(d, str) else json.dumps(d), f"2024-01-0{1 + i % 9} 00:00:00", "f/ZZZ_20240101_20240107.json")
            for i, d in enumerate(docs)]
    return (spark.createDataFrame(rows, "raw_data string, ts string, source_file string")
            .select("raw_data", F.to_timestamp_ntz("ts").alias("loaded_at"), "source_file"))


def test_brand_golden_cases(spark, name_rules):
    docs = [{"mdr_report_key": str(i), "device": [{"brand_name": b}]} for i, (b, _) in enumerate(BRAND_CASES)]
    got = {r.mdr_report_key: r.brand_name for r in stage_reports(raw_frame(spark, docs), name_rules).collect()}
    assert [got[str(i)] for i in range(len(BRAND_CASES))] == [e for _, e in BRAND_CASES]


def test_manufacturer_golden_cases(spark, name_rules):
    docs = [{"mdr_report_key": str(i), "device": [{"manufacturer_d_name": m}]} for i, (m, _) in enumerate(MAKER_CASES)]
    got = {r.mdr_report_key: r.manufacturer_name for r in stage_reports(raw_frame(spark, docs), name_rules).collect()}
    assert [got[str(i)] for i in range(len(MAKER_CASES))] == [e for _, e in MAKER_CASES]


def test_dirty_reports(spark, name_rules):
    docs = [
        {"mdr_report_key": 123, "date_received": 20240230, "device": [], "product_problems": "bare"},
        {"mdr_report_key": "k2", "date_received": "2024-01-05", "patient": [{}], "device": [{"openfda": None}]},
        {"mdr_report_key": "k3", "date_received": "20240105", "patient": [{"patient_problems": ["a", None, "b"]}],
         "product_problems": [], "event_type": "death",
         "device": [{"brand_name": "X"}, {"brand_name": "QUELLON"}]},
        "{}", '{"mdr_report_key": "k4"} more', "[1, 2]", '{"mdr_report_key": "cut', "null",
    ]
    rows = {r.mdr_report_key: r for r in stage_reports(raw_frame(spark, docs), name_rules).collect()}
    assert set(rows) == {"123", "k2", "k3", None}
    a = rows["123"]
    assert a.date_received is None and a.brand_name == "Unknown" and a.product_problems is None
    assert (a.device_operator, a.product_code, a.generic_name, a.device_class, a.device_name) == ("Unknown",) * 5
    assert a.manufacturer_name is None and a.patient_problems is None
    assert rows["k2"].date_received is None and rows["k2"].patient_problems is None
    c = rows["k3"]
    assert str(c.date_received) == "2024-01-05" and c.patient_problems == "a, b" and c.product_problems == ""
    assert c.brand_name == "X" and c.event_type == "death"


def test_lists_with_elements_that_are_no_objects(spark, name_rules):
    # Made-up reports with faulty lists; the first element counts, whatever else the list holds.
    docs = [
        {"mdr_report_key": "a", "device": [{"brand_name": "X", "model_number": "m"}, 7], "patient": [{"patient_problems": ["Pain"]}, "odd"]},
        {"mdr_report_key": "b", "device": [7, {"brand_name": "X"}], "patient": [None, {"patient_problems": ["Pain"]}]},
        {"mdr_report_key": "c", "device": [{"brand_name": "X"}, 7], "patient": {"patient_problems": ["Pain"]}},
        '{"mdr_report_key": "d"} {"b": 2}', '{"mdr_report_key": "e"} junk}', '{"mdr_report_key": "f"}}', '{"mdr_report_key": "g"}, {"b": 2}',
    ]
    rows = {r.mdr_report_key: (r.brand_name, r.patient_problems) for r in stage_reports(raw_frame(spark, docs), name_rules).collect()}
    assert rows == {"a": ("X", "Pain"), "b": ("Unknown", None), "c": ("X", None)}
    places = with_report(raw_frame(spark, docs)).where("is_object").selectExpr("r.mdr_report_key key", "transform(r.device, d -> d.brand_name) brands")
    assert {r.key: r.brands for r in places.collect()} == {"a": ["X", None], "b": [None, "X"], "c": ["X", None]}


# A small rule set whose match order differs from its priority order.
PROBLEM_RULES = [
    ("death_patient", 10, "Insufficient Information", True, "Info"),
    ("death_patient", 20, "Stenosis", False, "Valve"),
    ("death_patient", 30, "Stroke", False, "Clot"),
    ("death_patient", 40, "Stenosis", True, "Structural"),
    ("death_patient", 50, "Septic Shock", False, "Infection"),
    ("death_patient", 60, "No Signs, Symptoms", True, "Info"),
]
PRIORITIES = [("death_patient", "Structural", 1, False), ("death_patient", "Valve", 2, False),
              ("death_patient", "Clot", 3, False), ("death_patient", "Infection", 4, False),
              ("death_patient", "Symptoms", 8, True), ("death_patient", "Info", 9, False)]
ROOT_CASES = [
    (["Dyspnea", "Aortic Valve Stenosis"], "Valve"),
    (["Stroke/CVA", "Stenosis"], "Valve"),
    (["stroke"], "Symptoms"),
    (["No Signs, Symptoms"], "Symptoms"),
    (["Insufficient Information"], "Info"),
    (["Septic Shock", "Stroke"], "Clot"),
    ([], "Symptoms"),
    (None, None),
]


def test_root_cause_golden_cases(spark, name_rules):
    rules = spark.createDataFrame([(1000 + i, *r) for i, r in enumerate(PROBLEM_RULES)],
                                  "rule_id bigint, rule_set string, rule_order int, term string, exact boolean, category string")
    prios = spark.createDataFrame(PRIORITIES, "rule_set string, category string, priority int, is_default boolean")
    sets = load_rule_sets(rules, prios)
    docs = [{"mdr_report_key": f"r{i}", "event_type": "Death", "patient": [{"patient_problems": p}] if p is not None else []}
            for i, (p, _) in enumerate(ROOT_CASES)]
    fact = fact_from_staged(stage_reports(raw_frame(spark, docs), name_rules, keep=("raw_data",)))
    terms = problem_terms(fact).filter(F.col("kind") == "patient")
    best = {r.event_key: r.problem_category
            for r in primary_category(classify_terms(terms, sets, with_code=True), sets).collect()}
    assert [best.get(f"r{i}") for i in range(len(ROOT_CASES))] == [e for _, e in ROOT_CASES]


def test_terms_keep_empty_pieces_and_order(spark, name_rules):
    docs = [{"mdr_report_key": "t1", "event_type": "Injury", "product_problems": ["b", "", "a, c", " b "]},
            {"mdr_report_key": "t2", "event_type": " Injury", "product_problems": ["x"]}]
    fact = fact_from_staged(stage_reports(raw_frame(spark, docs), name_rules, keep=("raw_data",)))
    got = [(r.event_key, r.term_index, r.problem_term)
           for r in problem_terms(fact).filter(F.col("kind") == "product").orderBy("event_key", "term_index").collect()]
    assert got == [("t1", 1, "b"), ("t1", 2, ""), ("t1", 3, "a"), ("t1", 4, "c"), ("t1", 5, "b")]


def test_array_split_mode_keeps_comma_terms_whole(spark, name_rules):
    rules = spark.createDataFrame([(1, "injury_product", 10, "Split, Cut or Torn", True, "Structural")],
                                  "rule_id bigint, rule_set string, rule_order int, term string, exact boolean, category string")
    prios = spark.createDataFrame([("injury_product", "Structural", 1, False), ("injury_product", "Other", 5, True)],
                                  "rule_set string, category string, priority int, is_default boolean")
    sets = load_rule_sets(rules, prios)
    docs = [{"mdr_report_key": "c1", "event_type": "Injury", "product_problems": ["Split, Cut or Torn", None, " x "]}]
    staged = stage_reports(raw_frame(spark, docs), name_rules, keep=("raw_data",), with_lists=True)
    from vigil.operators.fact import fact_columns
    fact = latest_reports(staged).select(*fact_columns(), "patient_problem_list", "product_problem_list")
    whole = problem_terms(fact, split_mode="array").filter(F.col("kind") == "product")
    assert [r.problem_term for r in whole.orderBy("term_index").collect()] == ["Split, Cut or Torn", "x"]
    best = primary_category(classify_terms(whole, sets, with_code=True), sets).first()
    assert best.problem_category == "Structural"
    pieces = problem_terms(fact).filter(F.col("kind") == "product")
    assert primary_category(classify_terms(pieces, sets, with_code=True), sets).first().problem_category == "Other"


def test_thousands_of_rules(spark):
    rules = spark.createDataFrame([(i, "brand", i, "exact" if i % 2 else "like", f"Made up {i}", f"Brand {i}") for i in range(5000)],
                                  "rule_id bigint, field string, rule_order int, match_kind string, pattern string, canonical string")
    docs = [{"mdr_report_key": str(i), "device": [{"brand_name": f"Made up {i}"}]} for i in (0, 2501, 4999, 5000)]
    got = {r.mdr_report_key: r.brand_name for r in stage_reports(raw_frame(spark, docs), rules).collect()}
    assert got == {"0": "Brand 0", "2501": "Brand 2501", "4999": "Brand 4999", "5000": "Made Up 5000"}


def test_greatest_text_of_one_load_wins_without_shuffling_texts(spark, name_rules):
    """Three texts of one report at one load time, one of them repeated, and two without a load time."""
    docs = [('{"mdr_report_key":"7","event_type":"%s"}' % kind, "2025-01-02 00:00:00") for kind in ("B", "D", "C", "D")]
    docs += [('{"mdr_report_key":"8","event_type":"%s"}' % kind, None) for kind in ("Y", "X")]
    docs += [('{"mdr_report_key":"7","event_type":"Z"}', "2025-01-01 00:00:00")]
    raw = (spark.createDataFrame(docs, "raw_data string, ts string")
           .select("raw_data", F.to_timestamp_ntz("ts").alias("loaded_at")))
    latest = latest_reports(stage_reports(raw, name_rules, keep=("raw_data",)))
    assert {(r.mdr_report_key, r.event_type) for r in latest.collect()} == {("7", "D"), ("8", "Y")}
    assert "raw_data" not in latest._jdf.queryExecution().toString()
