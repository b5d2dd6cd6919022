"""Delivery performance of delivered order items, per seller and per product category,
and of delivered orders per customer state.

Both reports count each delivered order item once (the fact table repeats an item
for every review of its order). Items meet their order's delivery columns on
``order_id``; the result is aggregated on the lookup key (seller or product) with
map-side partial sums, so a seller or product holding a large share of the items
is merged from per-partition partial rows rather than raw rows. Only the
aggregated rows, one per key, meet the lookup table, and that join reuses the
aggregation's hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.staging import STAGING_CTES_SQL


def delivered_items(items: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    """Order items of delivered orders with the order's delivery columns, keyed by ``key``."""
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id", "actual_delivery_days", "estimated_delivery_days", "is_late_delivery"
    )
    return items.where(F.col(key).isNotNull()).select("order_id", key).join(delivered, "order_id", "inner")


def seller_delivery_performance(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: delivered items, late items, late share (%) and mean delivery days.

    Largest late share first, then the busiest seller, then by id, so sellers to
    follow up with head the list. Sellers missing from the seller table keep a
    NULL state.
    """
    per_seller = (
        delivered_items(items, orders, "seller_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("delivered_items"),
            F.count_if(F.col("is_late_delivery")).cast("long").alias("late_items"),
            F.avg("actual_delivery_days").alias("avg_delivery_days"),
        )
    )
    places = sellers.select("seller_id", F.col("state").alias("seller_state"))
    return (
        per_seller.join(places, "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            "delivered_items",
            "late_items",
            (F.col("late_items") * 100.0 / F.col("delivered_items")).alias("late_rate_pct"),
            "avg_delivery_days",
        )
        .orderBy(F.desc("late_rate_pct"), F.desc("delivered_items"), F.asc("seller_id"))
    )


def category_delivery_gap(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: mean actual against mean promised delivery days.

    ``gap_days`` is promised minus actual: the mean slack the estimate left, negative
    when deliveries arrived later than promised on average. Smallest slack first.
    Items whose product is unknown have no category and are left out, as in the
    category revenue report. Means are sums over counts of non-NULL days, summed
    first per product and then per category, so they are exact.
    """
    actual, promised = F.col("actual_delivery_days"), F.col("estimated_delivery_days")
    per_product = (
        delivered_items(items, orders, "product_id")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count(actual).alias("n_actual"),
            F.sum(actual).alias("sum_actual"),
            F.count(promised).alias("n_promised"),
            F.sum(promised).alias("sum_promised"),
        )
    )
    categories = products.select("product_id", F.col("category_english").alias("product_category"))
    per_category = (
        per_product.join(categories, "product_id", "inner")
        .where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            F.sum("n_items").cast("long").alias("delivered_items"),
            F.try_divide(F.sum("sum_actual").cast("double"), F.sum("n_actual")).alias("avg_actual_days"),
            F.try_divide(F.sum("sum_promised").cast("double"), F.sum("n_promised")).alias("avg_promised_days"),
        )
    )
    return per_category.select(
        "product_category",
        "delivered_items",
        "avg_actual_days",
        "avg_promised_days",
        (F.col("avg_promised_days") - F.col("avg_actual_days")).alias("gap_days"),
    ).orderBy(F.asc_nulls_last("gap_days"), F.asc("product_category"))


def state_delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, late orders, late share (%), and mean actual
    and promised delivery days, to show where deliveries lag behind the estimate.

    Each delivered order row counts once for every distinct state its customer id
    carries; orders whose customer is unknown or has no state fall under a NULL
    state, so the counts add up to every delivered order. Distinct (customer, state)
    pairs are taken before the join, so repeated customer rows do not multiply
    orders. The aggregation is partial per partition first, so a state holding a
    large share of the orders is merged from partial rows.
    """
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "customer_id", "actual_delivery_days", "estimated_delivery_days", "is_late_delivery"
    )
    places = customers.select("customer_id", F.col("state").alias("customer_state")).distinct()
    per_state = (
        delivered.join(places, "customer_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).cast("long").alias("delivered_orders"),
            F.count_if(F.col("is_late_delivery")).cast("long").alias("late_orders"),
            F.avg("actual_delivery_days").alias("avg_delivery_days"),
            F.avg("estimated_delivery_days").alias("avg_promised_days"),
        )
    )
    return per_state.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        (F.col("late_orders") * 100.0 / F.col("delivered_orders")).alias("late_rate_pct"),
        "avg_delivery_days",
        "avg_promised_days",
    ).orderBy(F.desc("late_rate_pct"), F.desc("delivered_orders"), F.asc_nulls_last("customer_state"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts registered as views.
# ---------------------------------------------------------------------------

_DELIVERED_ITEMS_SQL = f"""WITH {STAGING_CTES_SQL},
delivered AS (
  SELECT i.order_id, i.product_id, i.seller_id,
    o.actual_delivery_days, o.estimated_delivery_days, o.is_late_delivery
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
)
"""

SELLER_DELIVERY_PERFORMANCE_SQL = _DELIVERED_ITEMS_SQL + """
SELECT d.seller_id, s.state AS seller_state, d.delivered_items, d.late_items,
  d.late_items * 100.0 / d.delivered_items AS late_rate_pct, d.avg_delivery_days
FROM (
  SELECT seller_id, CAST(COUNT(*) AS BIGINT) AS delivered_items,
    CAST(COUNT(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_items,
    AVG(actual_delivery_days) AS avg_delivery_days
  FROM delivered WHERE seller_id IS NOT NULL GROUP BY seller_id
) d LEFT JOIN stg_sellers s ON d.seller_id = s.seller_id
ORDER BY late_rate_pct DESC, delivered_items DESC, seller_id
"""

CATEGORY_DELIVERY_GAP_SQL = _DELIVERED_ITEMS_SQL + """
SELECT product_category, delivered_items, avg_actual_days, avg_promised_days,
  avg_promised_days - avg_actual_days AS gap_days
FROM (
  SELECT p.category_english AS product_category, CAST(COUNT(*) AS BIGINT) AS delivered_items,
    AVG(d.actual_delivery_days) AS avg_actual_days, AVG(d.estimated_delivery_days) AS avg_promised_days
  FROM delivered d JOIN stg_products p ON d.product_id = p.product_id
  WHERE d.product_id IS NOT NULL AND p.category_english IS NOT NULL
  GROUP BY 1
) ORDER BY gap_days NULLS LAST, product_category
"""

STATE_DELIVERY_PERFORMANCE_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT customer_state, delivered_orders, late_orders,
  late_orders * 100.0 / delivered_orders AS late_rate_pct, avg_delivery_days, avg_promised_days
FROM (
  SELECT c.state AS customer_state, CAST(COUNT(*) AS BIGINT) AS delivered_orders,
    CAST(COUNT(*) FILTER (WHERE o.is_late_delivery) AS BIGINT) AS late_orders,
    AVG(o.actual_delivery_days) AS avg_delivery_days, AVG(o.estimated_delivery_days) AS avg_promised_days
  FROM stg_orders o
  LEFT JOIN (SELECT DISTINCT customer_id, state FROM stg_customers) c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
) ORDER BY late_rate_pct DESC, delivered_orders DESC, customer_state NULLS LAST
"""
