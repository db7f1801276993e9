import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ["raw_reports", "landing_files", "api_pages", "product_codes", "name_rules",
                  "problem_rules", "problem_priorities"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str):
    con = duck(folder)
    cur = con.execute(sql)
    expected = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert df.columns == names
    got = as_bag(df.collect())
    want = as_bag(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
