"""Landed files on a file system: writing one JSON array per window at its key and
loading such files into raw rows; CSV lookups (seeds)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from ..functions.dates import wall_clock
from .landing import element_texts


@dataclass
class _Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class _FileWriter(DataSourceWriter):
    """Tasks write bodies under names of their own; the commit moves them to their keys.
    A reader therefore sees an old file or a new one, never a part of one."""

    def __init__(self, root: str):
        self.root, self.waiting = root.rstrip("/"), f"_writing/{uuid.uuid4().hex}"

    def _open(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.root)

    def write(self, rows: Iterator[Row]) -> _Written:
        fs, root = self._open()
        fs.create_dir(f"{root}/{self.waiting}", recursive=True)
        files = []
        for row in rows:
            files.append((f"{self.waiting}/{uuid.uuid4().hex}", row.file_key))
            with fs.open_output_stream(f"{root}/{files[-1][0]}") as out:
                out.write(row.body.encode())
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        fs, root = self._open()
        files = [file for message in messages if message for file in message.files]
        for folder in {key.rpartition("/")[0] for _, key in files}:
            fs.create_dir(f"{root}/{folder}", recursive=True)
        for name, key in files:
            fs.move(f"{root}/{name}", f"{root}/{key}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        fs, root = self._open()
        fs.create_dir(f"{root}/{self.waiting}", recursive=True)
        fs.delete_dir(f"{root}/{self.waiting}")


class TextFiles(DataSource):
    """Writes each row (``file_key``, ``body``) as one file below the given folder."""

    @classmethod
    def name(cls) -> str:
        return "text_files"

    def schema(self) -> str:
        return "file_key string, body string"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _FileWriter(self.options["path"])


def land_json(files: DataFrame, root: str) -> None:
    """Write the body of each landed file to exactly its ``file_key`` below ``root``, in
    place of any earlier file. Keys must be different."""
    files.sparkSession.dataSource.register(TextFiles)
    files.select("file_key", "body").write.format("text_files").mode("append").save(root)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file under ``root`` as (file_key, body). A file is one value, so
    files are read whole."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.lit(f"{urlsplit(root).path.rstrip('/')}/")
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root)
    return files.select(F.substr(path, F.instr(path, start) + F.length(start)).alias("file_key"), F.col("value").alias("body"))


def load_json_files(spark: SparkSession, root: str, loaded_at) -> DataFrame:
    """One raw row per report of every landed file under
    ``root``: the outer array is stripped, each element kept as JSON text and
    stamped with the load time and its file key."""
    return (read_landed(spark, root)
            .select(F.explode(element_texts(F.col("body"))).alias("raw_data"),
                    wall_clock(loaded_at).alias("loaded_at"),
                    F.col("file_key").alias("source_file")))


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """A CSV lookup with a header: types are inferred, then ``column_types``
    overrides chosen columns."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    types = column_types or {}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
