"""Audit of the joins behind the order-item fact: keys without a match and keys with several."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money_sum
from vitrine.operators.marts import first_payments
from vitrine.operators.staging import STAGING_CTES_SQL


def audit_join(name: str, left: DataFrame, right: DataFrame, key: str, price: str | None = None) -> DataFrame:
    """One row on the left join of ``right`` onto ``left`` by ``key``.

    Rows of both sides are counted per key before they meet, so a key that holds a large
    share of the rows costs one row in the join. A left join gives ``left_rows`` +
    ``extra_rows`` rows. ``extra_revenue`` is the price that the extra rows count again;
    it is NULL without a price column. NULL keys have no match.
    """
    paid = F.coalesce(money_sum(F.col(price)), F.lit(0.0)) if price else F.lit(None).cast("double")
    rows = left.groupBy(key).agg(F.count(F.lit(1)).alias("n_left"), paid.alias("paid"))
    matches = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_right"))
    several = F.col("n_right") > 1
    extra = F.when(several, F.col("n_right") - 1).otherwise(0)

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    revenue = F.coalesce(money_sum(F.col("paid") * extra), F.lit(0.0)) if price else F.lit(None).cast("double")
    return rows.join(matches, key, "left").agg(
        F.lit(name).alias("join_name"),
        total(F.col("n_left")).alias("left_rows"),
        total(F.when(F.col("n_right").isNull(), F.col("n_left"))).alias("unmatched_rows"),
        total(F.when(several, F.col("n_left"))).alias("multiplied_rows"),
        total(F.col("n_left") * extra).alias("extra_rows"),
        revenue.alias("extra_revenue"),
    )


def audit_fact_joins(stg: dict[str, DataFrame]) -> DataFrame:
    """One row per join of the fact, each checked alone against the staging tables."""
    items, orders = stg["stg_order_items"], stg["stg_orders"]
    lookups = [
        ("orders", orders, "order_id"),
        ("payments", first_payments(stg["stg_order_payments"]), "order_id"),
        ("products", stg["stg_products"], "product_id"),
        ("reviews", stg["stg_order_reviews"], "order_id"),
        ("sellers", stg["stg_sellers"], "seller_id"),
    ]
    audits = [audit_join(name, items, right, key, "item_price") for name, right, key in lookups]
    audits.append(audit_join("customers", orders, stg["stg_customers"], "customer_id"))
    return reduce(DataFrame.unionByName, audits)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts registered as views.
# ---------------------------------------------------------------------------


def _audit_sql(name: str, left: str, right: str, key: str, price: str) -> str:
    return f"""
SELECT '{name}' AS join_name, COUNT(*) AS left_rows, COUNT(*) FILTER (WHERE n IS NULL) AS unmatched_rows,
  COUNT(*) FILTER (WHERE n > 1) AS multiplied_rows,
  CAST(COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows, {price} AS extra_revenue
FROM {left} l LEFT JOIN (SELECT {key}, COUNT(*) AS n FROM {right} GROUP BY 1) r ON l.{key} = r.{key}"""


_PRICE_SQL = "COALESCE(SUM(COALESCE(item_price, 0) * (n - 1)) FILTER (WHERE n > 1), 0.0)"

AUDIT_FACT_JOINS_SQL = f"WITH {STAGING_CTES_SQL}" + "\nUNION ALL".join([
    _audit_sql("orders", "stg_order_items", "stg_orders", "order_id", _PRICE_SQL),
    _audit_sql("payments", "stg_order_items", "(SELECT * FROM stg_order_payments WHERE payment_sequential = 1)", "order_id", _PRICE_SQL),
    _audit_sql("products", "stg_order_items", "stg_products", "product_id", _PRICE_SQL),
    _audit_sql("reviews", "stg_order_items", "stg_order_reviews", "order_id", _PRICE_SQL),
    _audit_sql("sellers", "stg_order_items", "stg_sellers", "seller_id", _PRICE_SQL),
    _audit_sql("customers", "stg_orders", "stg_customers", "customer_id", "CAST(NULL AS DOUBLE)"),
])
