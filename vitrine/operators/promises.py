"""Delivery promises: the number of days within which a wanted share of comparable orders arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.marts import delivered_rows


def delivered_orders(fact: DataFrame) -> DataFrame:
    """One row per delivered order: first purchase time, longest delivery and estimate in days, last arrival, categories."""
    rows = delivered_rows(fact).where("order_purchased_at is not null and actual_delivery_days is not null")
    return rows.groupBy("order_id").agg(
        F.min("order_purchased_at").alias("purchased_at"), F.max("actual_delivery_days").alias("actual_delivery_days"),
        F.max("estimated_delivery_days").alias("estimated_delivery_days"), F.max("delivered_to_customer_at").alias("delivered_at"),
        F.collect_set("product_category").alias("categories"))


def _days_for_share(orders: DataFrame, group: str, share: float) -> DataFrame:
    """Per group the fewest days in which at least ``share`` of its orders arrived, and its number of orders.

    Orders are counted per group and day first, so the window only sees these counts.
    """
    days = "actual_delivery_days"
    counts = orders.groupBy(group, days).agg(F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    counts = counts.select(group, days, F.sum("n").over(whole.orderBy(days)).alias("arrived"), F.sum("n").over(whole).alias("orders"))
    return counts.where(F.col("arrived") >= F.col("orders") * share - 1e-9).groupBy(group).agg(F.min(days).alias("days"), F.first("orders").alias("orders"))


def promise_days(orders: DataFrame, cutoff: Column, share: float = 0.9, history_days: int = 365, settled_days: int = 60, least_orders: int = 150) -> DataFrame:
    """Promise for every order purchased after ``cutoff``, learned from orders purchased and delivered by then.

    Each product category gets the days within which ``share`` of its orders of the last ``history_days``
    arrived; an order with several waits for its slowest. Categories with fewer than ``least_orders``
    orders, and orders without a category, get the figure of all orders. Purchases of the last
    ``settled_days`` before the cutoff aren't learned from: only the quick ones among them have arrived.
    """
    def back(days: int) -> Column:
        return cutoff - F.make_dt_interval(F.lit(days))

    bought = F.col("purchased_at")
    known = orders.where((bought <= back(settled_days)) & (bought > back(history_days)) & (F.col("delivered_at") <= cutoff))
    usual = _days_for_share(known.withColumn("all", F.lit(1)), "all", share).select("days").scalar()
    by_category = _days_for_share(known.select(F.explode("categories").alias("category"), "actual_delivery_days"), "category", share)
    by_category = by_category.where(F.col("orders") >= least_orders).select("category", F.col("days").alias("promised"))
    later = orders.where(bought > cutoff)
    promised = later.select("order_id", "estimated_delivery_days", "actual_delivery_days", F.explode_outer("categories").alias("category")).join(by_category, "category", "left")
    promised = promised.groupBy("order_id").agg(
        F.max(F.coalesce("promised", usual)).cast("long").alias("promised_days"), F.first("estimated_delivery_days").alias("estimated_delivery_days"), F.first("actual_delivery_days").alias("actual_delivery_days"))
    return promised.withColumn("is_kept", F.col("actual_delivery_days") <= F.col("promised_days"))
