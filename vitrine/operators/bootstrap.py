"""Intervals for the payment experiment from redrawn orders, since the items of an order aren't independent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money
from vitrine.operators.experiment import CONTROL, TREATMENT

SUMS = ("orders", "control", "control_done", "treatment", "treatment_done", "rows", "price", "priced")
MEASURES = ("control_rate", "treatment_rate", "lift", "annual_impact")
# Chances that a Poisson variable of mean 1 is at most 0, 1, 2, ...; beyond 12 they round to 1.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 13)]))


def order_sums(rows: DataFrame) -> DataFrame:
    """Per order: rows and delivered rows of both arms, all rows, and the exact sum of item prices in millionths."""
    arm, done = F.col("payment_type"), F.col("order_status") == "delivered"
    return rows.groupBy("order_id").agg(
        F.lit(1).cast("long").alias("orders"), *[c.cast("long").alias(name) for name, c in {
            "control": F.count_if(arm == CONTROL), "control_done": F.count_if((arm == CONTROL) & done),
            "treatment": F.count_if(arm == TREATMENT), "treatment_done": F.count_if((arm == TREATMENT) & done),
            "rows": F.count("*"), "price": F.coalesce(F.sum(money(F.col("item_price"))), F.lit(0)) * 1_000_000, "priced": F.count("item_price")}.items()])


def draw_counts(ids: np.ndarray, draws: int) -> np.ndarray:
    """How often each order is drawn in each draw (draws x orders), from a hash of its id alone."""
    with np.errstate(over="ignore"):
        z = ids.astype(np.uint64) ^ (np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


def redrawn_sums(orders: DataFrame, draws: int = 1000) -> DataFrame:
    """Totals of all sums in each draw, in one pass over the orders.

    Every order enters a draw a Poisson number of times, which for many orders equals drawing as
    many as there are with replacement, but needs no knowledge of the other orders. Each task sends one row
    per draw. All sums are whole numbers, so they don't depend on the partitions.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((draws, len(SUMS)), np.int64)
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                sums = np.stack([part.column(name).to_numpy() for name in SUMS], axis=1)
                totals += draw_counts(part.column("id").to_numpy(), draws) @ sums
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *map(pa.array, totals.T)], ["draw", *SUMS])

    rows = orders.select(F.xxhash64("order_id").alias("id"), *SUMS)
    parts = rows.mapInArrow(add, "draw long, " + ", ".join(f"{name} long" for name in SUMS))
    return parts.groupBy("draw").agg(*[F.sum(name).alias(name) for name in SUMS])


def _measures(months: int, scale: F.Column) -> list[F.Column]:
    control, treatment = (F.try_divide(F.col(f"{arm}_done").cast("double"), F.col(arm)) for arm in ("control", "treatment"))
    lift = treatment - control
    price = F.try_divide(F.col("price").cast("double") / 1_000_000, F.col("priced"))
    return [c.alias(name) for name, c in zip(MEASURES, (control, treatment, lift, lift * (F.col("rows") * scale / months) * price * 12))]


def experiment_by_order(rows: DataFrame, draws: int = 1000, months: int = 23) -> DataFrame:
    """Completion rates, lift and yearly revenue effect, each with the 95 % interval over redrawn orders.

    A measure that needs an arm without rows is NULL.
    """
    orders = order_sums(rows)
    whole = orders.agg(*[F.sum(name).alias(name) for name in SUMS])
    n = whole.select("orders").scalar()
    # A draw is scaled to the true number of orders.
    drawn = redrawn_sums(orders, draws).select(*_measures(months, n / F.col("orders")))
    bounds = drawn.agg(*[F.percentile(name, F.array(F.lit(0.025), F.lit(0.975))).alias(name) for name in MEASURES])
    estimates = whole.select(*_measures(months, F.lit(1.0))).unpivot([], list(MEASURES), "measure", "estimate")
    bounds = bounds.unpivot([], list(MEASURES), "measure", "bounds")
    found = estimates.join(bounds, "measure")
    known = F.col("estimate").isNotNull()
    return found.select("measure", "estimate", F.when(known, F.col("bounds")[0]).alias("low"), F.when(known, F.col("bounds")[1]).alias("high"))
