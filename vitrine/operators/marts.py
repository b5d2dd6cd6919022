"""Staging tables -> order-item fact, customer dimension and monthly KPIs.

The fact joins four tables on ``order_id`` first so they share one hash
partitioning (one exchange per side, none between those joins), then looks up
products, sellers and customers. Join algorithms are left to the planner and
adaptive execution: small lookups are broadcast when their measured size allows,
large ones use sort-merge joins whose skewed partitions (popular products, the
busiest seller) adaptive execution splits. Keys are most of each shuffled row, so
they travel packed and become text again after the last join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import (
    calendar_days,
    calendar_month,
    calendar_quarter,
    customer_segment,
    money_mean,
    money_sum,
    packed_key,
    percent,
    round_half_away,
    spend_tier,
    unpacked_key,
)
from vitrine.operators.staging import STAGING_CTES_SQL

FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_id",
    "order_purchased_at",
    "order_approved_at",
    "delivered_to_customer_at",
    "estimated_delivery_at",
    "order_status",
    "actual_delivery_days",
    "estimated_delivery_days",
    "is_late_delivery",
    "item_price",
    "freight_value",
    "total_item_value",
    "payment_value",
    "payment_type",
    "payment_installments",
    "product_category",
    "weight_g",
    "volume_cm3",
    "review_score",
    "sentiment",
    "seller_city",
    "seller_state",
    "customer_city",
    "customer_state",
    "order_month",
    "order_quarter",
    "order_year",
)

KEYS = ("order_id", "product_id", "seller_id", "customer_id", "customer_unique_id")


def with_packed_keys(df: DataFrame) -> DataFrame:
    """Same rows with the text keys among their columns packed."""
    return df.withColumns({c: packed_key(F.col(c)) for c in KEYS if c in df.columns})


def first_payments(payments: DataFrame) -> DataFrame:
    """Payment 1 of each order; later payments (vouchers) never reach the fact."""
    return payments.where(F.col("payment_sequential") == 1).select(
        "order_id", "payment_value", "payment_type", "payment_installments"
    )


def fact_order_items(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per staging item and every match of its order, payment 1, product, review,
    seller and customer; unmatched lookups leave NULLs, matches multiply rows."""
    items, orders, payments, products, reviews, sellers, customers = map(
        with_packed_keys, (items, orders, payments, products, reviews, sellers, customers)
    )
    order_cols = orders.select(
        "order_id",
        "customer_id",
        "order_purchased_at",
        "order_approved_at",
        "delivered_to_customer_at",
        "estimated_delivery_at",
        "order_status",
        "actual_delivery_days",
        "estimated_delivery_days",
        "is_late_delivery",
    )
    review_cols = reviews.select("order_id", "review_score", "sentiment")
    product_cols = products.select(
        "product_id", F.col("category_english").alias("product_category"), "weight_g", "volume_cm3"
    )
    seller_cols = sellers.select(
        "seller_id", F.col("city").alias("seller_city"), F.col("state").alias("seller_state")
    )
    customer_cols = customers.select(
        "customer_id", F.col("city").alias("customer_city"), F.col("state").alias("customer_state")
    )
    # Lookups ride on the narrow side they key on before the order_id block: products and
    # sellers on item rows, customers on order rows (via the order's customer_id). The wide
    # joined rows are then never shuffled again, and the four order_id inputs share one
    # hash partitioning. Left joins keep every item and multiply rows on repeated matches,
    # so the result equals joining all six tables onto the items in turn.
    item_side = items.join(product_cols, "product_id", "left").join(seller_cols, "seller_id", "left")
    order_side = order_cols.join(customer_cols, "customer_id", "left")
    joined = (
        item_side.join(order_side, "order_id", "left")
        .join(first_payments(payments), "order_id", "left")
        .join(review_cols, "order_id", "left")
    )
    purchased = F.col("order_purchased_at")
    return joined.select(
        *[unpacked_key(F.col(c)).alias(c) if c in KEYS else c for c in FACT_COLUMNS[:-3]],
        calendar_month(purchased).alias("order_month"),
        calendar_quarter(purchased).alias("order_quarter"),
        F.year(purchased).alias("order_year"),
    )


def fact_from_staging(stg: dict[str, DataFrame]) -> DataFrame:
    return fact_order_items(
        stg["stg_order_items"],
        stg["stg_orders"],
        stg["stg_order_payments"],
        stg["stg_products"],
        stg["stg_order_reviews"],
        stg["stg_sellers"],
        stg["stg_customers"],
    )


def dim_customers(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (person, city, state): orders, first-payment spend, purchase span, segment, tier.

    Customers without orders stay (zero orders, NULL spend). All order statuses count.
    Distinct counting is planned as a two-level aggregation, so one very active person
    does not concentrate raw rows in one task.
    """
    customers, orders, payments = map(with_packed_keys, (customers, orders, payments))
    joined = customers.select("customer_id", "customer_unique_id", "city", "state").join(
        orders.select("customer_id", "order_id", "order_purchased_at"), "customer_id", "left"
    ).join(first_payments(payments).select("order_id", "payment_value"), "order_id", "left")
    agg = joined.groupBy("customer_unique_id", "city", "state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum(F.col("payment_value")).alias("total_spent"),
        money_mean(F.col("payment_value")).alias("avg_order_value"),
        F.min("order_purchased_at").alias("first_order_at"),
        F.max("order_purchased_at").alias("last_order_at"),
    )
    return agg.select(
        unpacked_key(F.col("customer_unique_id")).alias("customer_unique_id"),
        "city",
        "state",
        F.col("total_orders").cast("long").alias("total_orders"),
        "total_spent",
        "avg_order_value",
        "first_order_at",
        "last_order_at",
        calendar_days(F.col("first_order_at"), F.col("last_order_at")).alias("customer_lifespan_days"),
        customer_segment(F.col("total_orders")).alias("customer_segment"),
        spend_tier(F.col("total_spent")).alias("spend_tier"),
    )


def dim_from_staging(stg: dict[str, DataFrame]) -> DataFrame:
    return dim_customers(stg["stg_customers"], stg["stg_orders"], stg["stg_order_payments"])


def delivered_rows(fact: DataFrame) -> DataFrame:
    """Fact rows whose order status is exactly 'delivered'."""
    return fact.where(F.col("order_status") == "delivered")


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Monthly revenue, satisfaction and lateness over delivered fact rows, by month.

    The late rate divides late rows by distinct orders, so it can exceed 100.
    """
    rows = delivered_rows(fact).where(F.col("order_month").isNotNull())
    agg = rows.groupBy("order_month").agg(
        F.count_distinct(packed_key(F.col("order_id"))).alias("total_orders"),
        F.count_distinct(packed_key(F.col("customer_id"))).alias("unique_customers"),
        money_sum(F.col("item_price")).alias("gross_merchandise_value"),
        money_mean(F.col("item_price")).alias("avg_order_value"),
        money_sum(F.col("freight_value")).alias("total_freight_revenue"),
        F.avg("review_score").alias("avg_review_score"),
        F.count_if(F.col("is_late_delivery")).alias("late_deliveries"),
    )
    return agg.select(
        "order_month",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        "gross_merchandise_value",
        "avg_order_value",
        "total_freight_revenue",
        round_half_away(F.col("avg_review_score"), 2).alias("avg_review_score"),
        F.col("late_deliveries").cast("long").alias("late_deliveries"),
        F.col("total_orders").cast("long").alias("total_delivered"),
        percent(F.col("late_deliveries"), F.col("total_orders")).alias("late_delivery_rate_pct"),
    ).orderBy("order_month")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts registered as views, built on the
# staging CTEs. Money is summed as an exact decimal, as the Spark operators do.
# ---------------------------------------------------------------------------

FACT_SELECT_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
  o.order_purchased_at, o.order_approved_at, o.delivered_to_customer_at, o.estimated_delivery_at,
  o.order_status, o.actual_delivery_days, o.estimated_delivery_days, o.is_late_delivery,
  i.item_price, i.freight_value, i.total_item_value,
  p.payment_value, p.payment_type, p.payment_installments,
  pr.category_english AS product_category, pr.weight_g, pr.volume_cm3,
  r.review_score, r.sentiment,
  s.city AS seller_city, s.state AS seller_state, c.city AS customer_city, c.state AS customer_state,
  CAST(date_trunc('month', o.order_purchased_at) AS DATE) AS order_month,
  CAST(date_trunc('quarter', o.order_purchased_at) AS DATE) AS order_quarter,
  CAST(year(o.order_purchased_at) AS INTEGER) AS order_year
FROM stg_order_items i
LEFT JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_order_payments p ON i.order_id = p.order_id AND p.payment_sequential = 1
LEFT JOIN stg_order_reviews r ON i.order_id = r.order_id
LEFT JOIN stg_products pr ON i.product_id = pr.product_id
LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
"""

# Staging CTEs plus the fact as ``fact``; append a SELECT over ``fact``.
FACT_CTES_SQL = f"WITH {STAGING_CTES_SQL},\nfact AS ({FACT_SELECT_SQL})\n"

FACT_ORDER_ITEMS_SQL = FACT_CTES_SQL + "SELECT * FROM fact"

DIM_CUSTOMERS_SQL = f"""
WITH {STAGING_CTES_SQL},
joined AS (
  SELECT c.customer_unique_id, c.city, c.state, o.order_id, o.order_purchased_at, p.payment_value
  FROM stg_customers c
  LEFT JOIN stg_orders o ON c.customer_id = o.customer_id
  LEFT JOIN stg_order_payments p ON o.order_id = p.order_id AND p.payment_sequential = 1
),
agg AS (
  SELECT customer_unique_id, city, state,
    CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
    CAST(SUM(CAST(payment_value AS DECIMAL(28,6))) AS DOUBLE) AS total_spent,
    CAST(SUM(CAST(payment_value AS DECIMAL(28,6))) AS DOUBLE) / COUNT(payment_value) AS avg_order_value,
    MIN(order_purchased_at) AS first_order_at, MAX(order_purchased_at) AS last_order_at
  FROM joined GROUP BY ALL
)
SELECT *,
  date_diff('day', CAST(first_order_at AS DATE), CAST(last_order_at AS DATE)) AS customer_lifespan_days,
  CASE WHEN total_orders >= 3 THEN 'high_value' WHEN total_orders = 2 THEN 'returning' ELSE 'one_time' END AS customer_segment,
  CASE WHEN total_spent >= 500 THEN 'whale' WHEN total_spent >= 200 THEN 'mid_tier' ELSE 'low_tier' END AS spend_tier
FROM agg
"""

MONTHLY_KPIS_SQL = FACT_CTES_SQL + """
SELECT order_month,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  CAST(SUM(CAST(item_price AS DECIMAL(28,6))) AS DOUBLE) AS gross_merchandise_value,
  CAST(SUM(CAST(item_price AS DECIMAL(28,6))) AS DOUBLE) / COUNT(item_price) AS avg_order_value,
  CAST(SUM(CAST(freight_value AS DECIMAL(28,6))) AS DOUBLE) AS total_freight_revenue,
  CAST(round(CAST(AVG(review_score) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_review_score,
  CAST(COUNT(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_deliveries,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_delivered,
  CAST(round(CAST(COUNT(*) FILTER (WHERE is_late_delivery) * 100.0 / COUNT(DISTINCT order_id) AS DECIMAL(38,10)), 2) AS DOUBLE)
    AS late_delivery_rate_pct
FROM fact
WHERE order_status = 'delivered' AND order_month IS NOT NULL
GROUP BY order_month
ORDER BY order_month
"""
