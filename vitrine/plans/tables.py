"""Staging tables, quarantine and marts computed from a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import staging as stg
from vitrine.operators.marts import monthly_kpis
from vitrine.operators.quarantine import quarantine_timestamps
from vitrine.plans.common import dim_table, fact_table
from vitrine.session import default_warehouse
from vitrine.sources.raw import read_raw
from vitrine.sources.store import Warehouse


def staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.stage_orders(read_raw(spark, source_dir, "shop_orders"))


def staged_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.stage_order_items(read_raw(spark, source_dir, "order_items"))


def staged_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.stage_order_payments(read_raw(spark, source_dir, "order_payments"))


def staged_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.stage_order_reviews(read_raw(spark, source_dir, "order_reviews"))


def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.stage_customers(read_raw(spark, source_dir, "shop_customers"))


def staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.stage_products(
        read_raw(spark, source_dir, "products"), read_raw(spark, source_dir, "category_translation")
    )


def staged_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.stage_sellers(read_raw(spark, source_dir, "sellers"))


def quarantined_timestamps(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store unparseable order and review timestamp cells in their own table and return it."""
    wh = warehouse or default_warehouse(spark)
    cells = quarantine_timestamps(
        read_raw(spark, source_dir, "shop_orders"), read_raw(spark, source_dir, "order_reviews")
    )
    return wh.write_table(cells, "quarantine", "bad_timestamps")


def stored_fact(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the order-item fact from the extracts, store it, and return the stored rows."""
    wh = warehouse or default_warehouse(spark)
    return wh.write_table(fact_table(spark, source_dir), "analytics", "fact_order_items")


def stored_dim_customers(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark)
    return wh.write_table(dim_table(spark, source_dir), "analytics", "dim_customers")


def stored_monthly_kpis(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the fact, compute the KPIs from the stored fact, store and return them (by month)."""
    wh = warehouse or default_warehouse(spark)
    fact = stored_fact(spark, source_dir, wh)
    return wh.write_table(monthly_kpis(fact), "analytics", "monthly_kpis").orderBy("order_month")


def monthly_kpis_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs straight from the extracts, without storing anything."""
    return monthly_kpis(fact_table(spark, source_dir))
