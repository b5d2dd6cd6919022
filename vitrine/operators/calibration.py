"""Scores turned into probabilities that can be taken at face value, and a gains table over them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import running_totals

STEPS = 10_000  # scores are pooled to this many steps before fitting


def split_in_halves(rows: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Adds ``is_returned``: true for the half (rounded down) of the rows with the smallest seeded hash of the key."""
    drawn = rows.withColumn("drawn", F.xxhash64(F.lit(seed), key)).withColumn("one", F.lit(1))
    placed = running_totals(drawn, ["drawn", key], {"place": "one"})
    n = placed.select(F.count("*")).scalar()
    return placed.withColumn("is_returned", F.col("place") < F.floor(n / 2)).drop("drawn", "one", "place")


def calibrate(learned: DataFrame, scored: DataFrame, score: str = "probability", label: str = "is_churned") -> DataFrame:
    """Adds ``calibrated`` to ``scored``: the share of label 1 among learned rows with about this score, never falling as it rises.

    Isotonic regression over pooled scores, so the fit sees at most 10,001 rows. Without rows to learn
    from, scores stay as they are.
    """
    step = F.round(F.col(score) * STEPS)
    pooled = learned.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(step.alias("step")).agg(
        F.avg(F.col(label).cast("double")).alias("label"), F.avg(score).alias("features"), F.count("*").cast("double").alias("weight")).drop("step")
    if pooled.isEmpty():
        return scored.withColumn("calibrated", F.col(score))
    model = IsotonicRegression(featuresCol="features", labelCol="label", weightCol="weight").fit(pooled)
    return model.setFeaturesCol(score).setPredictionCol("calibrated").transform(scored)


def gains(rows: DataFrame, key: str, score: str = "probability", label: str = "is_churned") -> DataFrame:
    """Ten groups of about equal size, highest calibrated scores first: mean score, true share and share of all positives found."""
    down = rows.select(key, label, "calibrated", (-F.col("calibrated")).alias("first"), (-F.col(score)).alias("second"), F.lit(1).alias("one"))
    placed = running_totals(down, ["first", "second", key], {"place": "one"})
    totals = placed.agg(F.count("*").alias("n"), F.sum(label).alias("positives"))
    n, positives = (totals.select(c).scalar() for c in ("n", "positives"))
    small, larger = F.floor(n / 10), n % 10
    edge = larger * (small + 1)
    place = F.col("place")
    tenth = F.when(place < edge, F.floor(place / (small + 1))).otherwise(larger + F.floor((place - edge) / F.greatest(small, F.lit(1)))) + 1
    groups = placed.groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count("*").alias("persons"), (F.avg("calibrated") * 100).alias("predicted_pct"), (F.avg(label) * 100).alias("churned_pct"), F.sum(label).alias("found"))
    # Ten rows at most.
    so_far = F.sum("found").over(Window.orderBy("tenth"))
    return groups.select("tenth", "persons", "predicted_pct", "churned_pct", F.try_divide(so_far * 100.0, positives).alias("captured_pct"))
