"""Warehouse refresh: raw extracts -> raw layer -> staging -> marts -> CSV exports.

Each step reads what the previous step stored, so lineage is cut at every layer
and a lost executor only costs the current step. Every table write is a new
committed version (see ``vitrine.sources.store``): a stopped run is simply run
again, and readers always see the tables of one complete run of each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.operators.marts import dim_from_staging, fact_from_staging, monthly_kpis
from vitrine.operators.staging import STAGING_TABLES, build_staging
from vitrine.plans.common import run_together
from vitrine.session import default_warehouse
from vitrine.sources.exports import publish_export, write_export
from vitrine.sources.raw import normalize_nulls, null_token_metrics, read_raw_extract
from vitrine.plans.csv_load import load_csv_tables
from vitrine.sources.schemas import MODEL_TABLES, RAW_TABLES
from vitrine.sources.store import Warehouse

MART_TABLES = ("fact_order_items", "dim_customers", "monthly_kpis")


def _counts_frame(spark: SparkSession, rows: list[tuple], names: list[tuple[str, object]]) -> DataFrame:
    schema = StructType([StructField(n, t, True) for n, t in names])
    return spark.createDataFrame(rows, schema)


def write_raw_layer(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Store the nine extracts with null tokens as NULL; report loaded rows and tokens per table.

    Typed Parquet input has no malformed rows, so nothing is rejected here; the CSV
    loader (``vitrine.sources.csv``) is the path that rejects lines.

    Row and token counts are observed metrics of the write job itself, so each
    extract is scanned once. The write has no shuffle, so every count comes from
    the result stage, where Spark applies each task's metrics exactly once even
    when tasks are retried.
    """

    def load(name: str) -> tuple:
        extract = read_raw_extract(spark, source_dir, name)
        seen = Observation(f"raw_{name}")
        wh.write(normalize_nulls(extract.observe(seen, *null_token_metrics(extract))), "raw", name)
        metrics = seen.get
        return (name, int(metrics["rows"]), int(metrics["null_tokens"]), 0)

    report = run_together([lambda name=name: load(name) for name in RAW_TABLES])
    return _counts_frame(
        spark,
        report,
        [("table_name", StringType()), ("rows_loaded", LongType()), ("null_tokens", LongType()), ("rows_rejected", LongType())],
    )


def stored_raw(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("raw", name) for name in MODEL_TABLES}


def write_staging_layer(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Build the seven staging tables from the stored raw layer and store them."""
    staged = build_staging(stored_raw(wh))
    report = run_together(
        [lambda name=name: (name, wh.write_table(staged[name], "staging", name).count()) for name in STAGING_TABLES]
    )
    return _counts_frame(spark, report, [("table_name", StringType()), ("rows", LongType())])


def stored_staging(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("staging", name) for name in STAGING_TABLES}


def write_marts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Store the fact, the customer dimension and the KPIs (which read the stored fact)."""
    stg = stored_staging(wh)
    fact, dim = run_together(
        [
            lambda: wh.write_table(fact_from_staging(stg), "analytics", "fact_order_items"),
            lambda: wh.write_table(dim_from_staging(stg), "analytics", "dim_customers"),
        ]
    )
    kpis = wh.write_table(monthly_kpis(fact), "analytics", "monthly_kpis")
    report = [("fact_order_items", fact.count()), ("dim_customers", dim.count()), ("monthly_kpis", kpis.count())]
    return _counts_frame(spark, report, [("table_name", StringType()), ("rows", LongType())])


def write_exports(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Write each mart as a CSV folder with an upper-case header and publish it; report rows written."""

    def export(name: str) -> tuple:
        folder, written = write_export(wh, name, wh.read("analytics", name))
        publish_export(wh, name, folder)
        return (name, written)

    report = run_together([lambda name=name: export(name) for name in MART_TABLES])
    return _counts_frame(spark, report, [("table_name", StringType()), ("rows_written", LongType())])


def load_raw_tables(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the raw extracts into the raw layer; one row of counts per table."""
    return write_raw_layer(spark, source_dir, warehouse or default_warehouse(spark))


def build_staging_layer(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the raw layer, then store the seven staging tables; one row count per table."""
    wh = warehouse or default_warehouse(spark)
    write_raw_layer(spark, source_dir, wh)
    return write_staging_layer(spark, wh)


def build_marts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw layer and staging, then the three marts; one row count per mart."""
    wh = warehouse or default_warehouse(spark)
    write_raw_layer(spark, source_dir, wh)
    write_staging_layer(spark, wh)
    return write_marts(spark, wh)


def export_marts_csv(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the marts, then export each to a CSV folder; rows written per mart."""
    wh = warehouse or default_warehouse(spark)
    build_marts(spark, source_dir, wh)
    return write_exports(spark, wh)


def run_warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw load, staging, marts and CSV export in order; row counts of every stored table.

    Each step starts after the previous one has committed. Rerunning after a stop
    writes fresh versions of every table, so the result equals one clean run.
    """
    wh = warehouse or default_warehouse(spark)
    raw = write_raw_layer(spark, source_dir, wh).collect()
    staging = write_staging_layer(spark, wh).collect()
    marts = write_marts(spark, wh).collect()
    write_exports(spark, wh)
    rows = (
        [("raw", r["table_name"], r["rows_loaded"]) for r in raw]
        + [("staging", r["table_name"], r["rows"]) for r in staging]
        + [("analytics", r["table_name"], r["rows"]) for r in marts]
    )
    return _counts_frame(spark, rows, [("layer", StringType()), ("table_name", StringType()), ("rows", LongType())])


def refresh_from_csv(spark: SparkSession, csv_dirs: dict[str, str], warehouse: Warehouse | None = None) -> DataFrame:
    """The whole refresh from CSV folders, one per raw table; rows stored and rejected per table.

    Lines that don't fit a table's schema are kept in its rejects table and the refresh
    carries on without them. Rerunning writes fresh versions of every table.
    """
    wh = warehouse or default_warehouse(spark)
    loaded = load_csv_tables(spark, csv_dirs, wh).collect()
    staging = write_staging_layer(spark, wh).collect()
    marts = write_marts(spark, wh).collect()
    write_exports(spark, wh)
    rows = [("raw", r["table_name"], r["rows_loaded"], r["rows_rejected"]) for r in loaded]
    rows += [(layer, r["table_name"], r["rows"], 0) for layer, report in (("staging", staging), ("analytics", marts)) for r in report]
    names = [("layer", StringType()), ("table_name", StringType()), ("rows", LongType()), ("rows_rejected", LongType())]
    return _counts_frame(spark, rows, names)
