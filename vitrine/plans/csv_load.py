"""Load raw tables from headed CSV exports by column position, keeping rejected lines apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.sources.csv import read_csv_by_position
from vitrine.sources.schemas import RAW_SCHEMAS
from vitrine.sources.store import Warehouse


def load_csv_tables(spark: SparkSession, csv_dirs: dict[str, str], warehouse: Warehouse) -> DataFrame:
    """Read each table's CSV folder with its raw schema, store good rows in the raw layer and
    rejected lines in a rejects table; one row of counts per table.

    Quoted line breaks are honoured in every table. Such a file can't be split across tasks,
    so a large table should come as many files.
    """
    report = []
    for name, path in csv_dirs.items():
        good, rejected = read_csv_by_position(spark, path, RAW_SCHEMAS[name])
        stored = warehouse.write_table(good, "raw", name)
        rejects = warehouse.write_table(rejected, "rejects", name)
        report.append((name, stored.count(), rejects.count()))
    schema = StructType(
        [StructField("table_name", StringType()), StructField("rows_loaded", LongType()), StructField("rows_rejected", LongType())]
    )
    return spark.createDataFrame(report, schema)
