"""Layered table storage with versioned, commit-on-success folders.

Each write goes to a new version folder ``<root>/<layer>/<name>/v<time>-<id>``.
Spark's file committer writes ``_SUCCESS`` only after every task has committed,
so a job that stops part-way leaves an uncommitted folder that readers ignore.
Readers take the newest committed version. Rerunning a stopped job therefore
yields exactly the tables of one clean run, and nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT_MARKER = "_SUCCESS"
PART = "part"
COMPRESSION = "zstd"  # keys are hexadecimal text, which it halves
PARTS = "_parts"  # beside the parts' folders; readers skip names with an underscore


def fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small file in place at once: a reader sees the old text or the new one."""
    fs, target = fs_and_path(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    kind = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), fs.makeQualified(target), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = fs_and_path(spark, path)
    if not fs.exists(target):
        return None
    size = fs.getFileStatus(target).getLen()
    stream = fs.open(target)
    text = bytes(stream.readNBytes(size)).decode()
    stream.close()
    return text


def version_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of all version folders of a table, committed or not, oldest first."""
    fs, p = fs_and_path(spark, table_dir)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v"))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, p = fs_and_path(spark, table_dir)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, _COMMIT_MARKER)):
                versions.append(child.toString())
    return sorted(versions)


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables in layers (raw, staging, analytics) under one shared root folder."""

    spark: SparkSession
    root: str

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, fmt: str = "parquet", **options) -> str:
        """Store a query result as the table's new version and return the version folder."""
        target = f"{self.table_dir(layer, name)}/{new_version_name()}"
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "parquet":
            writer = writer.option("compression", COMPRESSION)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(target)
        return target

    def write_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store a query result and return a DataFrame over the stored rows."""
        return self.spark.read.parquet(self.write(df, layer, name))

    def save_model(self, model, layer: str, name: str):
        """Save a fitted pyspark.ml model as a new version and return the reloaded copy.

        The reloaded model keeps its parameters but no training summary; the summary
        holds the session, which cannot be shipped to executors once the session has
        observed metrics, so scoring always uses the stored copy.
        """
        target = f"{self.table_dir(layer, name)}/{new_version_name()}"
        model.write().save(target)
        return type(model).load(target)

    def current(self, layer: str, name: str) -> str | None:
        versions = committed_versions(self.spark, self.table_dir(layer, name))
        return versions[-1] if versions else None

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the newest committed version of a table."""
        version = self.current(layer, name)
        if version is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(version)

    def parts(self, layer: str, name: str) -> dict[str, str]:
        """Folder of the newest version of each part of a table; a part without rows has no files there."""
        table, newest = self.table_dir(layer, name), {}
        for version in version_folders(self.spark, table):
            for part in (read_text(self.spark, f"{table}/{version}/{PARTS}") or "").splitlines():
                newest[part] = f"{table}/{version}/{PART}={part}"
        return newest

    def write_parts(self, df: DataFrame, layer: str, name: str, part: Column, parts: Sequence[str] | None = None) -> None:
        """Replace the named parts of a table, while its other parts stay as they are; without names, replace them all.

        ``part`` tells the part of each row. A part without rows becomes empty. The parts are in force once
        the list of them stands beside their files.
        """
        target = f"{self.table_dir(layer, name)}/{new_version_name()}"
        df.withColumn(PART, part).write.partitionBy(PART).option("compression", COMPRESSION).parquet(target)
        if parts is None:
            fs, folder = fs_and_path(self.spark, target)
            written = [s.getPath().getName().removeprefix(f"{PART}=") for s in fs.listStatus(folder) if s.isDirectory()]
            parts = sorted({*self.parts(layer, name), *written})
        write_text(self.spark, f"{target}/{PARTS}", "\n".join(parts))

    def read_parts(self, layer: str, name: str, schema: StructType, parts: Sequence[str] | None = None) -> DataFrame:
        """All rows of a table stored in parts, or those of some parts, each from its newest version."""
        folders = [folder for part, folder in self.parts(layer, name).items() if parts is None or part in parts]
        folders = [folder for folder in folders if (at := fs_and_path(self.spark, folder))[0].exists(at[1])]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None


def latest_committed_children(spark: SparkSession, parent: str) -> list[str]:
    """For every table folder directly under ``parent``, its newest committed version."""
    fs, p = fs_and_path(spark, parent)
    if not fs.exists(p):
        return []
    latest = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            versions = committed_versions(spark, status.getPath().toString())
            if versions:
                latest.append(versions[-1])
    return sorted(latest)
