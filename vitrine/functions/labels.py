"""Business labels derived from single values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def late_flag(delivered: Column, estimated: Column) -> Column:
    """TRUE only when delivery is strictly after the estimate; a missing time gives FALSE."""
    return F.coalesce(delivered > estimated, F.lit(False))


def sentiment(score: Column) -> Column:
    """Review sentiment: >= 4 positive, 3 neutral, anything else (NULL included) negative."""
    return (
        F.when(score >= 4, F.lit("positive"))
        .when(score == 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def customer_segment(total_orders: Column) -> Column:
    """>= 3 orders high_value, 2 returning, otherwise one_time."""
    return (
        F.when(total_orders >= 3, F.lit("high_value"))
        .when(total_orders == 2, F.lit("returning"))
        .otherwise(F.lit("one_time"))
    )


def spend_tier(total_spent: Column) -> Column:
    """>= 500 whale, >= 200 mid_tier, otherwise (NULL included) low_tier."""
    return (
        F.when(total_spent >= 500, F.lit("whale"))
        .when(total_spent >= 200, F.lit("mid_tier"))
        .otherwise(F.lit("low_tier"))
    )
