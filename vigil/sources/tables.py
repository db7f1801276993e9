"""Reading the project's Parquet tables from a folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reading
is lazy: Catalyst prunes columns and pushes filters into the scan, so a job
that needs two columns of ``raw_reports`` reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "raw_reports",
    "landing_files",
    "api_pages",
    "product_codes",
    "name_rules",
    "problem_rules",
    "problem_priorities",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One project table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to all tables of one folder: ``Tables(spark, folder).raw_reports``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
