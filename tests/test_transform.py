"""The whole transform: merging into a stored fact, and its tables by name."""

from pyspark.sql import functions as F

from vigil.functions.dates import wall_clock
from vigil.operators.fact import FACT_COLUMNS
from vigil.plans.context import BATCH_CUTOFF, Project
from vigil.plans.maintenance import transform_star
from vigil.storage import new_location

from .conftest import as_bag


def test_merging_new_loads_gives_the_full_build_and_names_it(spark, odd):
    p = Project(spark, odd)
    before = new_location(spark, "earlier_fact")
    p.fact(p.tables.raw_reports.where(F.col("loaded_at") < wall_clock(BATCH_CUTOFF))).write.parquet(before)
    counts = {r.table_name: r.n_rows for r in transform_star(spark, odd, existing_fact=before).collect()}
    other = spark.newSession()
    assert len(counts) == 18
    assert {name: other.table(name).count() for name in counts} == counts
    assert as_bag(other.table("fct_adverse_events").select(*FACT_COLUMNS).collect()) == as_bag(p.fact().select(*FACT_COLUMNS).collect())


def test_names_of_a_transform_without_reports(spark, odd, tmp_path):
    for name in ("name_rules", "problem_rules", "problem_priorities"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{odd}/raw_reports.parquet").where("false").write.parquet(f"{tmp_path}/raw_reports.parquet")
    counts = {r.table_name: r.n_rows for r in transform_star(spark, str(tmp_path)).collect()}
    other = spark.newSession()
    assert {name: other.table(name).count() for name in counts} == counts
    assert counts["fct_adverse_events"] == 0 and "problem_term" in other.table("death_patient_problems_exploded").columns
