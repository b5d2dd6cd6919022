"""Approximate aggregates for dashboards at scale: fixed-size sketches, mergeable map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_unique_per_month(rows: DataFrame, key: str = "customer_unique_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per month (relative sd ``rsd``) and exact row counts.

    Each task keeps one small sketch per month, so a key with a third of all rows
    costs no more than any other; repeated rows do not change the estimate.
    """
    return (
        rows.groupBy("order_month")
        .agg(
            F.approx_count_distinct(key, rsd).cast("long").alias("approx_persons"),
            F.count(F.lit(1)).cast("long").alias("exact_rows"),
        )
        .orderBy("order_month")
    )


def approx_quartiles(rows: DataFrame, value: str, by: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per group from a Greenwald-Khanna summary (rank error about 1/accuracy of n).

    Returned quartiles are values present in the data.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return (
        rows.where(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.count(value).cast("long").alias("n"), q.alias("_q"))
        .select(
            by,
            "n",
            F.col("_q")[0].cast("long").alias("q25"),
            F.col("_q")[1].cast("long").alias("median"),
            F.col("_q")[2].cast("long").alias("q75"),
        )
        .orderBy(by)
    )
