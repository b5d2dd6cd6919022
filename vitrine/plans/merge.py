"""Bring a stored fact table up to date when late order rows arrive, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.marts import fact_from_staging
from vitrine.operators.matching import matching
from vitrine.plans.incremental import FACT, fact_month
from vitrine.sources.store import Warehouse


def _months(*rows: DataFrame) -> list[str]:
    """Purchase months that occur in facts; a few hundred at most."""
    return sorted({row[0] for fact in rows for row in fact.select(fact_month()).distinct().collect()})


def store_fact(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Store a fact table with one part per purchase month, in place of an earlier one."""
    wh.write_parts(fact, "analytics", FACT, fact_month())
    return wh.read_parts("analytics", FACT, fact.schema)


def merge_late_orders(wh: Warehouse, late_orders: DataFrame, staging: dict[str, DataFrame]) -> DataFrame:
    """Replace the stored fact rows of every order id among ``late_orders`` with rows rebuilt
    from ``staging`` (whose ``stg_orders`` already holds early and late orders).

    Only rows of the affected orders are joined again, and only the months that hold or held
    one of them are rewritten. Items whose order was missing before gain their order columns and
    move to its month. Merging the same late rows again gives the same table.
    """
    affected = late_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    affected = wh.write_table(affected, "work", "late_orders")
    by_order = ("stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews")
    touched = {name: matching(staging[name], affected) for name in by_order}
    rebuilt = wh.write_table(fact_from_staging(staging | touched), "work", "rebuilt_fact")
    replaced = matching(wh.read_parts("analytics", FACT, rebuilt.schema).select("order_id", "order_month"), affected)
    months = _months(rebuilt, replaced)
    kept = matching(wh.read_parts("analytics", FACT, rebuilt.schema, months), affected, "left_anti")
    wh.write_parts(kept.unionByName(rebuilt), "analytics", FACT, fact_month(), months)
    return wh.read_parts("analytics", FACT, rebuilt.schema)
