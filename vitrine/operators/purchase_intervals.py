"""Time from a person's first purchase to the second, with those still waiting counted as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import calendar_month, elapsed_days
from vitrine.operators.marts import delivered_rows

PERSON = "customer_unique_id"


def person_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per person with their earliest purchase time."""
    persons = customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()).distinct()
    rows = delivered_rows(fact).where("order_purchased_at is not null").select("customer_id", "order_id", "order_purchased_at")
    return rows.join(persons, "customer_id").groupBy(PERSON, "order_id").agg(F.min("order_purchased_at").alias("at"))


def waits(orders: DataFrame) -> DataFrame:
    """Per person the cohort month, the days waited and whether the wait ended in a purchase or with the data."""
    latest = orders.select(F.max("at")).scalar()
    place = F.struct("at", "order_id")
    first = orders.groupBy(PERSON).agg(F.min(place).alias("first"))
    second = orders.join(first, PERSON).where(place > F.col("first")).groupBy(PERSON).agg(F.min("at").alias("second"))
    return first.join(second, PERSON, "left").select(
        calendar_month(F.col("first.at")).alias("cohort_month"),
        elapsed_days(F.col("first.at"), F.coalesce("second", latest)).alias("wait_days"), F.col("second").isNotNull().alias("is_over"))


def waiting_curve(waits: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per cohort: the share still waiting after each wait on which somebody bought again.

    Persons whose wait was cut off count among those at risk up to then, so recent buyers aren't
    taken for lost. The windows see one row per cohort and day, not per person.
    """
    days = waits.groupBy("cohort_month", "wait_days").agg(F.count("*").alias("n"), F.count_if("is_over").alias("bought_again"))
    cohort = Window.partitionBy("cohort_month")
    at_risk = days.withColumn("at_risk", F.sum("n").over(cohort.orderBy(F.desc("wait_days"))))
    left = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(cohort.orderBy("wait_days"))
    return at_risk.where("bought_again > 0").select("cohort_month", "wait_days", "at_risk", "bought_again", (left * 100).alias("waiting_pct"))
