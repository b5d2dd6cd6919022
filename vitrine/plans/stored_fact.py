"""Exploration, payment experiment and churn analyses on one stored order-item fact."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import churn as ch
from vitrine.operators import cohorts as co
from vitrine.operators import experiment as ex
from vitrine.operators import profiling as pr
from vitrine.plans.tables import stored_fact
from vitrine.session import default_warehouse
from vitrine.sources.store import Warehouse


def long_form(result: DataFrame, analysis: str, keys: Sequence[str] = ()) -> DataFrame:
    """A result as rows of (analysis, item, metric, value): one per row and column that is no key.

    ``item`` joins the keys as text; it is NULL for results without a key.
    """
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit(None).cast("string")
    cells = [
        F.struct(F.lit(c).alias("metric"), (F.col(c).cast("int") if kind == "boolean" else F.col(c)).cast("double").alias("value"))
        for c, kind in result.dtypes if c not in keys
    ]
    return result.select(F.lit(analysis).alias("analysis"), item.alias("item"), F.inline(F.array(*cells)))


def analyze_fact(fact: DataFrame) -> DataFrame:
    """All analyses of a stored fact as one long table; none of them joins the raw tables again."""
    dated = fact.where(F.col("order_purchased_at").isNotNull())
    pairs = co.cohort_pairs(co.cohort_input(fact))
    labelled = ch.churn_labels(ch.churn_features(ch.customer_aggregates(ch.churn_input(fact))))
    parts = [
        long_form(pr.value_counts(dated, "order_status"), "order_status_counts", ["value"]),
        long_form(pr.value_counts(dated, "payment_type"), "payment_type_counts", ["value"]),
        long_form(pr.value_counts(dated, "sentiment"), "sentiment_counts", ["value"]),
        long_form(pr.describe(dated), "describe_fact_measures", ["column_name"]),
        long_form(pr.category_revenue(dated), "category_revenue", ["product_category"]),
        long_form(pr.late_delivery_rate(dated), "late_delivery_rate"),
        long_form(pr.review_score_by_lateness(dated), "review_score_by_lateness", ["is_late_delivery"]),
        long_form(pr.monthly_revenue(dated), "monthly_revenue", ["order_month"]),
        long_form(co.cohort_retention(co.cohort_counts(pairs)).drop("customers"), "cohort_retention", ["cohort_month", "cohort_index"]),
        long_form(co.repeat_rate(pairs), "repeat_rate"),
        long_form(ex.experiment_report(ex.arm_summary(dated)), "payment_experiment_report", ["arm"]),
        long_form(ch.churn_summary(labelled), "churn_summary"),
    ]
    return reduce(DataFrame.unionByName, parts)


def analyze_stored_fact(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the fact once, then run every analysis on the stored table."""
    wh = warehouse or default_warehouse(spark)
    return analyze_fact(stored_fact(spark, source_dir, wh))
