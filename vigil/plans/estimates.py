"""Estimates that stay cheap at any scale: sketches of distinct counts and
quantiles, and frequent terms above a share of all occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .context import Project


def approx_distinct_reports_by_manufacturer(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct report keys per manufacturer from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``); sketches merge before the shuffle."""
    stg = Project(spark, folder).stg().filter(F.col("mdr_report_key").isNotNull())
    maker = F.coalesce(F.col("manufacturer_name"), F.lit("Unknown"))
    return stg.groupBy(maker.alias("manufacturer_name")).agg(
        F.approx_count_distinct("mdr_report_key", rsd).cast("bigint").alias("n_reports"))


def approx_top_problem_terms(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Terms making up at least ``min_share`` of all term occurrences of their kind.

    Counts are exact: the aggregation combines per term before the shuffle, so
    its state is the term vocabulary, not the rows, and the error bound is met
    with no error at all."""
    stg = Project(spark, folder).stg()
    lists = F.array(F.struct(F.lit("patient").alias("kind"), F.col("patient_problems").alias("l")),
                    F.struct(F.lit("product").alias("kind"), F.col("product_problems").alias("l")))
    terms = (stg.select(F.inline(lists)).filter(F.col("l").isNotNull())
             .select("kind", F.explode(F.split(F.col("l"), ",", -1)).alias("t"))
             .select("kind", F.trim(F.col("t")).alias("problem_term"))
             .filter(F.col("problem_term") != ""))
    counts = terms.groupBy("kind", "problem_term").agg(F.count(F.lit(1)).alias("n_terms"))
    totals = counts.groupBy("kind").agg(F.sum("n_terms").alias("_n"))
    return (counts.join(totals, "kind").filter(F.col("n_terms") >= F.col("_n") * F.lit(min_share))
            .select("kind", "problem_term", F.col("n_terms").cast("bigint")))


def reporting_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of the receipt-to-load delay per product
    code, from quantile sketches with rank error about 1/``accuracy``."""
    p = Project(spark, folder)
    codes = (p.stg().filter(F.col("mdr_report_key").isNotNull() & F.col("date_received").isNotNull())
             .select("product_code", "date_received", "loaded_at", "mdr_report_key"))
    rows = codes.select("product_code", F.datediff(F.to_date("loaded_at"), F.col("date_received")).alias("lag_days"))
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("product_code").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select("product_code", "n_rows", *[F.col("_q")[i].cast("int").alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])])
