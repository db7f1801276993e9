"""Monthly report counts that follow corrections in a stream of landed files.

A landed file replaces all earlier rows of its key, so a report may change its group,
fall back to an older row elsewhere, or disappear. The stream keeps two tables below its
folder, each with one partition per micro-batch: ``reports`` has the rows of every file
version in the few columns that the counts need, and ``counts`` the groups whose count a
batch changed, with their new count. A batch reads only the partitions of earlier
batches and writes its own as a whole, so one that is repeated after a failure writes the
same rows again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.rules import load_all_name_rules
from ..operators.staging import stage_reports
from ..sources.landing import element_texts, is_object_array, latest_versions
from ..storage import exists, materialize

GROUP = ["manufacturer_name", "event_type", "month"]
ORDER = ["landed_at", "loaded_at", *GROUP]  # NULL is lowest, so landed rows are later than all others
REPORTS = ("mdr_report_key string, source_file string, landed_at timestamp_ntz, loaded_at timestamp_ntz, "
           "manufacturer_name string, event_type string, month date")
COUNTS = "manufacturer_name string, event_type string, month date, n_reports bigint"
BASE = -1


class CorrectedCounts:
    """Reports per manufacturer, event type and month of receipt, kept below ``root``.

    ``base_raw`` holds the raw rows (``raw_data``, ``loaded_at``, ``source_file``) that
    were there before the stream; they are read once, when ``root`` is new."""

    def __init__(self, base_raw: DataFrame, name_rules: DataFrame, root: str):
        self.spark, self.rules, self.root = base_raw.sparkSession, load_all_name_rules(name_rules), root
        if not exists(self.spark, f"{root}/counts/batch={BASE}/_SUCCESS"):
            rows = self._narrow(base_raw.select("raw_data", "loaded_at", "source_file", F.lit(None).cast("timestamp_ntz").alias("landed_at")))
            # In key order, so a batch skips the files without reports near its own.
            self._write("reports", rows.repartitionByRange("mdr_report_key").sortWithinPartitions("mdr_report_key"), BASE)
            latest = self._stored("reports", REPORTS, BASE + 1).groupBy("mdr_report_key").agg(F.max(F.struct(*ORDER)).alias("latest"))
            self._write("counts", latest.groupBy(*[F.col(f"latest.{c}").alias(c) for c in GROUP]).agg(F.count("*").alias("n_reports")), BASE)

    def _narrow(self, raw: DataFrame) -> DataFrame:
        return stage_reports(raw, self.rules, keep=("source_file", "landed_at")).where("mdr_report_key is not null").select(
            "mdr_report_key", "source_file", "landed_at", "loaded_at",
            *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in GROUP[:2]], F.trunc("date_received", "month").alias("month"))

    def _write(self, table: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")

    def _stored(self, table: str, columns: str, before: int) -> DataFrame:
        return self.spark.read.schema(f"{columns}, batch bigint").parquet(f"{self.root}/{table}").where(F.col("batch") < before)

    def table(self, before: int = 2**62) -> DataFrame:
        """The current counts; groups without reports are gone."""
        return (self._stored("counts", COUNTS, before).groupBy(*GROUP).agg(F.max_by("n_reports", "batch").alias("n_reports"))
                .where("n_reports > 0"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in landed file versions (``file_key``, ``landed_at``, ``body``).

        Of each key the latest version that is a JSON array of objects counts, whatever
        order they arrive in. Each one is recorded by a row without a report key, so empty
        files are known too."""
        stored = self._stored("reports", REPORTS, batch_id)
        versions = stored.where("mdr_report_key is null").groupBy("source_file").agg(F.max("landed_at").alias("version"))
        files = (latest_versions(batch.where(F.col("file_key").isNotNull() & is_object_array(F.col("body"))))
                 .withColumnRenamed("file_key", "source_file").join(versions, "source_file", "left")
                 .where("version is null or landed_at > version"))
        never = F.lit(None).cast("timestamp_ntz").alias("loaded_at")
        rows = self._narrow(files.select("source_file", "landed_at", never, F.explode(element_texts(F.col("body"))).alias("raw_data")))
        self._write("reports", rows.unionByName(files.select("source_file", "landed_at"), allowMissingColumns=True), batch_id)

        new = self._stored("reports", REPORTS, batch_id + 1).where(F.col("batch") == batch_id)
        replaced = new.where("mdr_report_key is null").select("source_file", F.lit(True).alias("replaced"))
        new = new.where("mdr_report_key is not null")
        current = (stored.where("mdr_report_key is not null").join(versions, "source_file", "left")
                   .where("version is null or landed_at = version").join(replaced, "source_file", "left"))
        touched = materialize(current.where("replaced").select("mdr_report_key").union(new.select("mdr_report_key")).distinct(), "touched_reports")
        ends = touched.agg(F.min("mdr_report_key").alias("first"), F.max("mdr_report_key").alias("last")).first()
        before, after = F.col("old"), F.col("replaced").isNull()
        versions_of_keys = (current.where(F.col("mdr_report_key").between(ends.first, ends.last)).withColumn("old", F.lit(True))
                            .unionByName(new.withColumn("old", F.lit(False)), allowMissingColumns=True).join(touched, "mdr_report_key", "left_semi"))
        latest = lambda which: F.max(F.when(which, F.struct(*ORDER)))
        moves = versions_of_keys.groupBy("mdr_report_key").agg(latest(before).alias("from"), latest(after).alias("to"))
        changes = (moves.select(F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(-1).alias("change")),
                                                  F.struct(F.col("to").alias("at"), F.lit(1).alias("change")))).alias("move"))
                   .where("move.at is not null").select(*[f"move.at.{c}" for c in GROUP], "move.change", F.lit(0).cast("bigint").alias("n_reports")))
        counts = (self.table(batch_id).withColumn("change", F.lit(0)).unionByName(changes).groupBy(*GROUP)
                  .agg(F.sum("change").alias("change"), F.sum("n_reports").alias("n_reports")).where("change != 0"))
        self._write("counts", counts.select(*GROUP, (F.col("n_reports") + F.col("change")).alias("n_reports")), batch_id)


def corrected_counts(landing: DataFrame, base_raw: DataFrame, name_rules: DataFrame, root: str,
                     trigger: dict | None = None) -> tuple[StreamingQuery, CorrectedCounts]:
    """Keep the counts right while files land; starting again with the same ``root``
    goes on after the last finished batch."""
    counts = CorrectedCounts(base_raw, name_rules, root)
    query = (landing.writeStream.foreachBatch(counts.apply).option("checkpointLocation", f"{root}/_checkpoints/landing")
             .trigger(**(trigger or {"availableNow": True})).start())
    return query, counts
