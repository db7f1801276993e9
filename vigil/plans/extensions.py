"""Extension points: user-written SQL scalar functions and user DataFrame
functions published as catalog tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import new_location
from .context import Project


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a temporary SQL scalar function; its body is a SQL expression,
    so calls are inlined into the plan and stay in generated code."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


# An example user function: the Sunday-start week of a date as yyyyMMdd text.
WEEK_KEY_FUNCTION = ("week_key", "d DATE", "STRING", "date_format(date_sub(d, dayofweek(d) - 1), 'yyyyMMdd')")


def sql_function_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``week_key`` and apply it to the receipt date of every staged report."""
    register_sql_function(spark, *WEEK_KEY_FUNCTION)
    Project(spark, folder).stg().createOrReplaceTempView("vigil_staged_reports")
    return spark.sql("SELECT mdr_report_key, date_received, week_key(date_received) AS week_key "
                     "FROM vigil_staged_reports")


def publish_model(spark: SparkSession, fn: Callable[..., DataFrame], inputs: list[DataFrame], name: str) -> DataFrame:
    """Run a user's DataFrame function on ``inputs`` and save the result as a
    catalog table ``name`` stored in the shared folder; returns the table."""
    result = fn(*inputs)
    result.write.mode("overwrite").option("path", new_location(spark, name)).saveAsTable(name)
    return spark.table(name)


def monthly_code_counts(stg: DataFrame, codes: DataFrame) -> DataFrame:
    """An example user model: staged reports per month and product code, with
    the code's registered device name."""
    return (stg.filter(F.col("date_received").isNotNull())
            .groupBy(F.trunc("date_received", "month").alias("month"), "product_code")
            .agg(F.count(F.lit(1)).alias("n_reports"))
            .join(codes.select("product_code", F.col("device_name").alias("registered_device_name")),
                  "product_code", "left"))


def dataframe_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``monthly_code_counts`` over the project tables as the table ``monthly_code_counts``."""
    p = Project(spark, folder)
    return publish_model(spark, monthly_code_counts, [p.stg(), p.tables.product_codes], "monthly_code_counts")
