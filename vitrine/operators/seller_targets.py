"""Delivery targets per product category, and the sellers who miss them month after month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.marts import FACT_CTES_SQL, delivered_rows

ITEM_COLUMNS = ("order_id", "order_item_id", "seller_id", "product_category", "order_month", "actual_delivery_days")


def timed_items(fact: DataFrame) -> DataFrame:
    """Delivered items with a seller, category, month and delivery time, each counted once."""
    known = F.lit(True)
    for column in ITEM_COLUMNS[2:]:
        known = known & F.col(column).isNotNull()
    return delivered_rows(fact).where(known).select(*ITEM_COLUMNS).distinct()


def category_targets(items: DataFrame) -> DataFrame:
    """Target of each category: its mean delivery days, rounded up to whole days."""
    return items.groupBy("product_category").agg(F.ceil(F.avg("actual_delivery_days")).cast("long").alias("target_days"))


def missed_targets(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Per seller and month: items, items beyond their target, days beyond it, and the run of missed months.

    A month is missed when its items took more days than their targets in sum. Months
    without items neither count towards a run nor end it. Items are summed per seller
    and month first, so the window sees one row per month even of the busiest seller.
    """
    excess = F.col("actual_delivery_days") - F.col("target_days")
    months = (
        items.join(targets, "product_category")
        .groupBy("seller_id", "order_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("items"),
            F.count_if(excess > 0).cast("long").alias("missed_items"),
            F.sum(excess).cast("long").alias("excess_days"),
        )
        .withColumn("is_missed", F.col("excess_days") > 0)
    )
    by_month = Window.partitionBy("seller_id").orderBy("order_month")
    # A month that met its targets opens a new run, in which it counts 0.
    runs = months.withColumn("run", F.count_if(~F.col("is_missed")).over(by_month))
    in_run = Window.partitionBy("seller_id", "run").orderBy("order_month")
    return runs.withColumn("missed_in_a_row", F.count_if(F.col("is_missed")).over(in_run).cast("long")).drop("run")


# Reference SQL (DuckDB) over the raw extracts registered as views.
MONITOR_SELLER_TARGETS_SQL = FACT_CTES_SQL.rstrip() + """,
items AS (
  SELECT DISTINCT order_id, order_item_id, seller_id, product_category, order_month, actual_delivery_days AS days
  FROM fact WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND product_category IS NOT NULL
    AND order_month IS NOT NULL AND actual_delivery_days IS NOT NULL
),
targets AS (SELECT product_category, CAST(ceil(AVG(days)) AS BIGINT) AS target FROM items GROUP BY 1),
months AS (
  SELECT seller_id, order_month, COUNT(*) AS items, COUNT(*) FILTER (WHERE days > target) AS missed_items,
    CAST(SUM(days - target) AS BIGINT) AS excess_days
  FROM items JOIN targets USING (product_category) GROUP BY 1, 2
)
SELECT m.*, excess_days > 0 AS is_missed,
  (SELECT COUNT(*) FROM months a WHERE a.seller_id = m.seller_id AND a.order_month <= m.order_month
    AND a.order_month > COALESCE((SELECT MAX(b.order_month) FROM months b
      WHERE b.seller_id = m.seller_id AND b.order_month <= m.order_month AND b.excess_days <= 0), DATE '0001-01-01')) AS missed_in_a_row
FROM months m
"""
