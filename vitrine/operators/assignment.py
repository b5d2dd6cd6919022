"""Random but repeatable arms for an experiment, balanced within customer segments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import customer_segment
from vitrine.operators.experiment import Z_975
from vitrine.operators.ordering import running_totals

PERSON = "customer_unique_id"
Z_80 = 0.841621  # the standard normal lies below it with a chance of 80 %


def person_segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every person with the segment that follows from their number of orders, over all their addresses."""
    persons = customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()).distinct()
    placed = persons.join(orders.select("customer_id", "order_id"), "customer_id", "left")
    return placed.groupBy(PERSON).agg(customer_segment(F.count_distinct("order_id")).alias("customer_segment"))


def assign_arms(persons: DataFrame, seed: int = 42) -> DataFrame:
    """Adds ``arm``: in each segment the persons, in the order of a seeded hash, go to either arm in turn."""
    drawn = persons.withColumn("drawn", F.xxhash64(F.lit(seed), PERSON)).withColumn("one", F.lit(1))
    placed = running_totals(drawn, ["drawn", PERSON], {"place": "one"}, ["customer_segment"])
    arm = F.when(F.col("place") % 2 == 0, "control").otherwise("treatment")
    return placed.select(PERSON, "customer_segment", arm.alias("arm"))


def needed_orders(rate: float | None, change: float = 0.01) -> int | None:
    """Orders per arm that show a change of the completion rate at the 5 % level with 80 % power."""
    return None if rate is None else math.ceil(2 * (Z_975 + Z_80) ** 2 * rate * (1 - rate) / change**2)
