"""Shared plan fragments: raw extracts -> staging -> fact, as lazy DataFrames, and a way to
run independent steps side by side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.marts import dim_from_staging, fact_from_staging
from vitrine.operators.staging import build_staging
from vitrine.sources.raw import read_raw_tables


def staging_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return build_staging(read_raw_tables(spark, source_dir))


def fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_from_staging(staging_tables(spark, source_dir))


def dim_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_from_staging(staging_tables(spark, source_dir))


def dated_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a purchase time: the input of exploration and the experiment."""
    return fact_table(spark, source_dir).where(F.col("order_purchased_at").isNotNull())


def run_together(steps: Sequence[Callable[[], object]], max_parallel: int = 8) -> list:
    """Run independent steps, each submitting its own Spark jobs, from a thread pool.

    Steps that do not depend on each other (the tables of one layer, two models)
    run side by side and a small table's job fills slots that a large one leaves free.
    Results keep the order of ``steps``; the first failure is raised.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
