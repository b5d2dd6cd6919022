"""Running totals and places in a sorted table, worked out in many tasks.

A plain window over a whole table sorts it in one task. Here Spark deals the rows out by
ranges of the order, cut at quantiles of a sample, so every task holds about as many rows
however the values are spread. What lies before a range comes from a table of range totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import default_warehouse

RANGE = "range_number"


def in_ranges(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with the number of their range of ``order``: all rows of a lower range come earlier.

    The rows are stored, so that their ranges stay the same however often they are read.
    Rows that are equal in ``order`` share a range.
    """
    dealt = rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id())
    return default_warehouse(rows.sparkSession).write_table(dealt, "work", "ranges")


def running_totals(rows: DataFrame, order: Sequence[str], sums: dict[str, str], groups: Sequence[str] = ()) -> DataFrame:
    """Adds, per entry ``name: column`` of ``sums``, the column's total over the earlier rows of the group.

    ``order`` should leave no ties inside a group; tied rows are taken in any order. NULL is
    a group of its own, and comes first in an order.
    """
    placed = in_ranges(rows, [*groups, *order])
    totals = placed.groupBy(*groups, RANGE).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    # At most one row per range, and one more per group.
    earlier = Window.partitionBy(*groups).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"offset_{k}") for k in (*groups, RANGE)], *[F.sum(name).over(earlier).alias(f"offset_{name}") for name in sums])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"offset_{k}")) for k in (*groups, RANGE)])
    inside = Window.partitionBy(*groups, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.select("*", *[F.sum(c).over(inside).alias(name) for name, c in sums.items()])
    zero = F.lit(0)
    return within.join(offsets, same).select(
        *rows.columns, *[(F.coalesce(name, zero) + F.coalesce(f"offset_{name}", zero)).alias(name) for name in sums])
