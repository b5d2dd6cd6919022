"""Churn forecast: what a person did up to a cutoff, and whether they buy in the period after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import elapsed_days, money_sum
from vitrine.operators.marts import delivered_rows

PERSON = "customer_unique_id"
FORECAST_FEATURES = ("log_orders", "log_spent", "log_recency", "log_span", "log_categories", "late_share", "log_delivery_days")


def person_purchases(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered fact rows with a purchase time and the person who bought, copies of a customer counting once."""
    persons = customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()).distinct()
    rows = delivered_rows(fact).where(F.col("order_purchased_at").isNotNull())
    return rows.select(
        "customer_id", "order_id", "order_purchased_at", "delivered_to_customer_at", "item_price",
        "product_category", "actual_delivery_days", "is_late_delivery",
    ).join(persons, "customer_id")


def history_at(purchases: DataFrame, cutoff: Column, days: int = 180) -> DataFrame:
    """Persons with a purchase delivered by ``cutoff``: their history, model features and ``is_churned``.

    Only rows purchased and delivered by the cutoff enter the history, so nothing in the
    features was unknown then. ``is_churned`` is 0 when the person buys again within
    ``days`` after the cutoff. One aggregation serves both.
    """
    bought = F.col("order_purchased_at")
    known = (bought <= cutoff) & F.coalesce(F.col("delivered_to_customer_at") <= cutoff, F.lit(False))
    returns = (bought > cutoff) & (bought <= cutoff + F.make_dt_interval(F.lit(days)))

    def seen(column: str) -> Column:
        return F.when(known, F.col(column))

    history = purchases.groupBy(PERSON).agg(
        F.size(F.collect_set(seen("order_id"))).cast("long").alias("total_orders"),
        money_sum(seen("item_price")).alias("total_spent"),
        F.min(seen("order_purchased_at")).alias("first_at"),
        F.max(seen("order_purchased_at")).alias("last_at"),
        F.size(F.collect_set(seen("product_category"))).alias("categories"),
        F.avg(seen("is_late_delivery").cast("double")).alias("late_share"),
        F.avg(seen("actual_delivery_days")).alias("delivery_days"),
        F.max(returns.cast("int")).alias("returned"),
    ).where(F.col("last_at").isNotNull())

    def log(c: Column) -> Column:
        return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))

    recency = elapsed_days(F.col("last_at"), cutoff)
    return history.select(
        PERSON,
        "total_orders",
        "total_spent",
        recency.alias("days_since_last_order"),
        (1 - F.col("returned")).cast("int").alias("is_churned"),
        log(F.col("total_orders")).alias("log_orders"),
        log(F.col("total_spent")).alias("log_spent"),
        log(recency).alias("log_recency"),
        log(elapsed_days(F.col("first_at"), F.col("last_at"))).alias("log_span"),
        log(F.col("categories")).alias("log_categories"),
        F.coalesce("late_share", F.lit(0.0)).alias("late_share"),
        log(F.col("delivery_days")).alias("log_delivery_days"),
    )
