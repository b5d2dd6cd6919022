"""CSV exports for reporting tools: each table has one current export, found at a fixed place.

An export is a new folder, so it never disturbs readers of the one before. Once it is complete, the
small file ``CURRENT`` beside the folders is replaced in one step and names it. A run that stops
earlier leaves the last complete export in force. ``export_history`` lists what can be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.sources.csv import csv_writer_options, with_upper_header
from vitrine.sources.store import Warehouse, committed_versions, read_text, version_folders, write_text

LAYER = "exports"
POINTER = "CURRENT"
ROWS = "_rows"  # beside an export's files; readers skip names with an underscore


def write_export(wh: Warehouse, name: str, rows: DataFrame) -> tuple[str, int]:
    """Write a new export without publishing it; returns its folder and the rows written.

    The rows are counted while they are written.
    """
    seen = Observation(f"export_{name}")
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    folder = wh.write(with_upper_header(counted), LAYER, name, fmt="csv", **csv_writer_options())
    written = int(seen.get["rows"])
    write_text(wh.spark, f"{folder}/{ROWS}", str(written))
    return folder, written


def publish_export(wh: Warehouse, name: str, folder: str) -> None:
    """Make a complete export the current one."""
    write_text(wh.spark, f"{wh.table_dir(LAYER, name)}/{POINTER}", folder.rstrip("/").rsplit("/", 1)[-1])


def current_export(wh: Warehouse, name: str) -> str | None:
    """Folder of the export in force."""
    version = read_text(wh.spark, f"{wh.table_dir(LAYER, name)}/{POINTER}")
    return version and f"{wh.table_dir(LAYER, name)}/{version}"


def read_export(wh: Warehouse, name: str, schema: StructType) -> DataFrame:
    """The export in force, read with the schema of its table."""
    return wh.spark.read.schema(schema).options(**csv_writer_options()).option("multiLine", "true").csv(current_export(wh, name))


def export_history(wh: Warehouse, names: list[str]) -> DataFrame:
    """One row per export, oldest first as ``run`` 1: its ``state``, ``rows`` and ``folder``.

    ``state`` is current, replaced (by a later one) or unfinished (stopped, or never published).
    All but the current one are safe to remove once no reader that started before is left.
    """
    found = []
    for name in names:
        table = wh.table_dir(LAYER, name)
        complete = {folder.rsplit("/", 1)[-1] for folder in committed_versions(wh.spark, table)}
        current = read_text(wh.spark, f"{table}/{POINTER}") or ""
        for run, version in enumerate(version_folders(wh.spark, table), 1):
            state = "current" if version == current else "replaced" if version in complete and version < current else "unfinished"
            rows = read_text(wh.spark, f"{table}/{version}/{ROWS}") if state != "unfinished" else None
            found.append((name, run, state, rows and int(rows), f"{table}/{version}"))
    return wh.spark.createDataFrame(found, "table_name string, run int, state string, rows long, folder string")
