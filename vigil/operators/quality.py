"""Data-quality checks. A check returns its failing rows; none means it passes.

``quality_report`` runs many checks and counts failures per check. Checks on
the same table share scans: all not-null tests of a table are one
conditional aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import wall_clock


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, as (unique_field, n_records)."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Non-NULL values outside ``values``, as (value_field, n_records)."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``field`` in the parent, as from_field."""
    parents = parent.select(F.col(field).alias("_p")).distinct()
    return (child.filter(F.col(col).isNotNull()).select(F.col(col).alias("from_field"))
            .join(parents, F.col("from_field") == F.col("_p"), "left_anti"))


@dataclass(frozen=True)
class Check:
    kind: str
    table: str
    column: str
    values: tuple = ()
    parent: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}"


def _failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        out = check_unique(df, check.column)
    elif check.kind == "accepted_values":
        out = check_accepted_values(df, check.column, list(check.values))
    elif check.kind == "relationships":
        out = check_relationships(df, check.column, tables[check.parent], check.column)
    else:
        raise ValueError(check.kind)
    return out.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.name).alias("test_name"), F.col("failures"))


def quality_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: test_name, kind, table_name, column_name, failures, status."""
    parts = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_table.setdefault(c.table, []).append(c)
        else:
            parts.append(_failures(c, tables))
    for table, cs in by_table.items():
        counts = tables[table].agg(*[F.count(F.when(F.col(c.column).isNull(), 1)).alias(c.name) for c in cs])
        stack = ", ".join(f"'{c.name}', `{c.name}`" for c in cs)
        parts.append(counts.selectExpr(f"stack({len(cs)}, {stack}) AS (test_name, failures)"))
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    meta = tables[next(iter(tables))].sparkSession.createDataFrame(
        [(c.name, c.kind, c.table, c.column) for c in checks],
        "test_name string, kind string, table_name string, column_name string")
    return (meta.join(failures, "test_name", "left")
            .select("test_name", "kind", "table_name", "column_name",
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def with_thresholds(report: DataFrame, n_rows: int, limits: dict[str, tuple[str, str]]) -> DataFrame:
    """Judge the checks of a ``quality_report`` by a warning and an error limit each.

    ``limits`` maps the name of a check to two SQL conditions over ``failures``
    and ``n_rows``, the size of the tested table. An error outranks a warning;
    a check without limits passes."""
    def met(which: int) -> Column:
        of_check = [F.when(F.col("test_name") == name, F.expr(pair[which])) for name, pair in limits.items()]
        return F.coalesce(*of_check, F.lit(False))

    return (report.drop("status").withColumn("n_rows", F.lit(n_rows))
            .withColumns({"should_warn": met(0), "should_error": met(1)})
            .withColumn("status", F.when(F.col("should_error"), "error").when(F.col("should_warn"), "warn").otherwise("pass")))


def contract_problems(actual: T.StructType, declared: dict[str, str]) -> list[tuple]:
    """Differences between a schema and a declared contract ``{name: type}``,
    as (column_name, problem, expected_type, actual_type). Order is ignored."""
    have = {f.name: f.dataType.simpleString().lower() for f in actual.fields}
    want = {k: T._parse_datatype_string(v).simpleString().lower() if v != "variant" else "variant"
            for k, v in declared.items()}
    rows = []
    for name, typ in want.items():
        if name not in have:
            rows.append((name, "missing", typ, None))
        elif have[name] != typ:
            rows.append((name, "type", typ, have[name]))
    for name, typ in have.items():
        if name not in want:
            rows.append((name, "extra", None, typ))
    return rows


class ContractError(ValueError):
    """Raised when a table's schema does not match its declared contract."""


def enforce_contract(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """``df`` unchanged if its schema matches the contract, else ContractError."""
    problems = contract_problems(df.schema, declared)
    if problems:
        raise ContractError(f"contract violated: {problems}")
    return df


def write_with_contract(df: DataFrame, declared: dict[str, str], path: str) -> None:
    """Write ``df`` to ``path`` only if its schema matches the contract."""
    enforce_contract(df, declared).write.mode("overwrite").parquet(path)


def table_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose copies differ between two tables, as multisets (NULL equals
    NULL): ``side`` and ``n``, the surplus count on that side."""
    cols = actual.columns
    a = actual.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    e = expected.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_e"))
    e = e.select(*[F.col(c).alias(f"_e_{i}") for i, c in enumerate(cols)], "_e")
    cond = None
    for i, c in enumerate(cols):
        x = F.col(c).eqNullSafe(F.col(f"_e_{i}"))
        cond = x if cond is None else cond & x
    j = a.join(e, cond, "full_outer")
    diff = F.coalesce(F.col("_a"), F.lit(0)) - F.coalesce(F.col("_e"), F.lit(0))
    vals = [F.when(F.col("_a").isNotNull(), F.col(c)).otherwise(F.col(f"_e_{i}")).alias(c) for i, c in enumerate(cols)]
    return (j.select(diff.alias("_d"), *vals).filter(F.col("_d") != 0)
            .select(F.when(F.col("_d") > 0, "actual_only").otherwise("expected_only").alias("side"),
                    F.abs(F.col("_d")).cast("bigint").alias("n"), *cols))


def freshness(df: DataFrame, group: str, time_col: str, as_of, warn_hours: int, error_hours: int) -> DataFrame:
    """Latest ``time_col`` per group, its age in whole hours at ``as_of`` and a status."""
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), wall_clock(as_of))
    age = F.floor(micros / F.lit(3_600_000_000))
    return (df.groupBy(group).agg(F.max(time_col).alias("max_loaded_at"))
            .select(group, "max_loaded_at", age.cast("bigint").alias("age_hours"))
            .withColumn("status", F.when(F.col("age_hours") > error_hours, "error")
                        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass")))


def store_failures(failing: DataFrame, name: str, *, where: Column | None = None,
                   limit: int | None = None) -> DataFrame:
    """Keep the failing rows of a check, scoped by ``where`` and capped at
    ``limit`` rows, as a table named after the check (a new version in the
    shared folder)."""
    from ..storage import write_table
    rows = failing if where is None else failing.filter(where)
    if limit is not None:
        rows = rows.limit(limit)
    return write_table(rows, f"failures/{name}")
