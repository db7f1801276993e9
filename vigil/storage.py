"""Where jobs write tables, and how a table is replaced safely.

Jobs write every new table state to a fresh directory under the shared folder
the cluster names in ``spark.checkpoint.dir`` and then read it back. Readers of
an older state are never disturbed, a failed write leaves no partial table
behind (Spark's commit protocol only publishes finished jobs), and writing the
result of a long plan cuts its lineage, so a lost executor never forces a
recomputation from the raw input.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    It is the folder set in ``spark.checkpoint.dir`` (or via
    ``SparkContext.setCheckpointDir``). On a cluster it must be set; a local
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="vigil-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def stable_dir(spark: SparkSession) -> str:
    """The configured shared folder itself, the same for every session.

    Spark adds a fresh sub-folder per application to the checkpoint folder
    (that is ``shared_dir``); work that must survive a restart of the whole
    application, such as a resumable run, lives directly under the configured
    folder instead."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    return shared_dir(spark).rstrip("/").rsplit("/", 1)[0]


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never used directory for one version of table ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/tables/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, *, partition_by: list[str] | None = None,
                path: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return it read back.

    The returned DataFrame scans the written files, so later steps start from
    the stored table instead of re-running the plan that produced it.
    """
    spark = df.sparkSession
    location = path or new_location(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    # The schema is given because an empty partitioned table has no file to infer it from.
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def name_table(df: DataFrame, name: str, path: str, where: str = "true") -> None:
    """Make the rows of the stored table ``path`` that meet ``where`` readable as
    ``name`` in the catalog's current database, for other sessions too.

    ``df`` is that table as read back. The name is a view that moves on to the new
    files in one step; those it led to before stay, so running readers finish."""
    spark = df.sparkSession
    if df.isEmpty():  # a partitioned table without rows has no file that tells its columns
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} WHERE false")
        return
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{path}` WHERE {where}")


def exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly under ``location`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file at ``location``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, True).close()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into the shared folder and continue from the stored
    copy. Used where a job reads an intermediate result twice: the copy cuts
    the lineage and survives the loss of the executors that computed it."""
    return write_table(df, f"_work/{name}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of a versioned folder whose commit marker exists, ascending."""
    return sorted(int(n) for n in list_names(spark, f"{root}/_commits") if n.isdigit())


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of ``root`` (below ``before`` if given), or None."""
    ids = [i for i in committed_versions(spark, root) if before is None or i < before]
    return spark.read.parquet(f"{root}/v={ids[-1]:012d}") if ids else None


def commit_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` of ``root``, then mark it committed.
    Rewriting a version (a replayed step) overwrites it with the same rows."""
    df.write.mode("overwrite").parquet(f"{root}/v={version:012d}")
    touch(df.sparkSession, f"{root}/_commits/{version}")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables and checkpoints of one run of job ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}/{uuid.uuid4().hex}"


__all__ = ["shared_dir", "stable_dir", "new_location", "write_table", "exists", "list_names", "touch",
           "run_folder", "name_table", "materialize", "latest_version", "commit_version", "committed_versions"]
