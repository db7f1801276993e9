"""Physical plans: no Python in transforms, one parse per report, combining
before shuffles."""

import pytest

from vigil.operators.fact import digested, latest_by_digest
from vigil.plans.context import Project
from vigil.sources.raw_store import RawStore
from vigil.storage import run_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_runs_without_python_and_parses_once(spark, sf001):
    plan = plan_text(Project(spark, sf001).stg())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count('concat({"value":') == 1  # the whole text; other parses only read faulty lists again


def test_fact_combines_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(latest_by_digest(digested(Project(spark, sf001).staged())))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")


def test_fact_needs_no_dimension_join(spark, sf001):
    plan = plan_text(Project(spark, sf001).star())
    assert "Join" not in plan


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to all tasks unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def raw_rows(spark):
    return spark.range(6).selectExpr("concat('{\"mdr_report_key\":\"', id, '\"}') AS raw_data", "timestamp_ntz'2024-01-01 00:00:00' AS loaded_at",
                                     "concat('f', id % 3) AS source_file")


def test_reloaded_files_leave_other_raw_rows_in_place(spark, large_tables):
    raw = raw_rows(spark)
    store = RawStore(spark, run_folder(spark, "raw"), raw)
    files = spark.sql("SELECT 'f1' AS file_key, timestamp_ntz'2024-02-01 00:00:00' AS landed_at")
    table = store.replace(0, raw.where("source_file = 'f1'").limit(1), files)
    assert "hashpartitioning" not in plan_text(table) and table.count() == 5
