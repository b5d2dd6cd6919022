"""Exploration of the order-item fact: profile, revenue, delivery and cohorts.

Inputs are fact rows with a purchase time (all statuses). All rows are used; the
capped extract exists only for tools that need a bounded, repeatable sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import cohorts as co
from vitrine.operators import delivery as dl
from vitrine.operators import profiling as pr
from vitrine.operators.approx import approx_quartiles, approx_unique_per_month
from vitrine.operators.marts import delivered_rows, fact_from_staging
from vitrine.plans.common import dated_fact, fact_table, staging_tables
from vitrine.session import default_warehouse
from vitrine.sources.store import Warehouse


def fact_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.table_shape(dated_fact(spark, source_dir))


def fact_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.missing_counts(dated_fact(spark, source_dir))


def status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.value_counts(dated_fact(spark, source_dir), "order_status")


def payment_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.value_counts(dated_fact(spark, source_dir), "payment_type")


def sentiment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.value_counts(dated_fact(spark, source_dir), "sentiment")


def fact_measure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.describe(dated_fact(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.category_revenue(dated_fact(spark, source_dir))


def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.top_revenue_categories(dated_fact(spark, source_dir))


def late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.late_delivery_rate(dated_fact(spark, source_dir))


def review_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.review_score_by_lateness(dated_fact(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.monthly_revenue(dated_fact(spark, source_dir))


def slowest_delivery_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.slowest_categories(dated_fact(spark, source_dir))


def fact_extract(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the fact once (the extract scans it a few times), then take the capped extract."""
    wh = warehouse or default_warehouse(spark)
    fact = wh.write_table(fact_table(spark, source_dir), "analytics", "fact_order_items")
    return pr.capped_extract(fact)


def headline_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_tables(spark, source_dir)
    return pr.average_order_value(stg["stg_order_items"], stg["stg_orders"])


def funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.order_funnel(staging_tables(spark, source_dir)["stg_orders"])


def seller_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_tables(spark, source_dir)
    return dl.seller_delivery_performance(stg["stg_order_items"], stg["stg_orders"], stg["stg_sellers"])


def category_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_tables(spark, source_dir)
    return dl.category_delivery_gap(stg["stg_order_items"], stg["stg_orders"], stg["stg_products"])


def state_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_tables(spark, source_dir)
    return dl.state_delivery_performance(stg["stg_orders"], stg["stg_customers"])


def approx_persons_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_tables(spark, source_dir)
    rows = delivered_rows(fact_from_staging(stg)).where(F.col("order_month").isNotNull())
    # Repeated customer rows must not repeat the fact rows they join.
    persons = stg["stg_customers"].select("customer_id", "customer_unique_id").distinct()
    rows = rows.join(persons, "customer_id", "inner")
    return approx_unique_per_month(rows.where(F.col("customer_unique_id").isNotNull()))


def approx_delivery_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = delivered_rows(fact_table(spark, source_dir))
    return approx_quartiles(rows, "actual_delivery_days", "order_year")


def exploration_report(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The whole exploration as one long table: section, item, metric, value.

    The dated fact is stored once and every section reads the stored copy, so the
    joins run once and each section is a small aggregation.
    """
    wh = warehouse or default_warehouse(spark)
    stg = staging_tables(spark, source_dir)
    fact = wh.write_table(fact_from_staging(stg), "analytics", "fact_order_items")
    dated = fact.where(F.col("order_purchased_at").isNotNull())
    customers = wh.write_table(stg["stg_customers"], "staging", "stg_customers")

    def section(df: DataFrame, name: str, item: str, metrics: list[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(F.lit(name).alias("section"), item_col.alias("item"), F.inline(cells))

    parts = [
        section(pr.table_shape(dated), "shape", "", ["n_rows", "n_columns"]),
        section(pr.missing_counts(dated), "missing_values", "column_name", ["n_missing"]),
        section(pr.value_counts(dated, "order_status"), "order_status", "value", ["n"]),
        section(pr.value_counts(dated, "payment_type"), "payment_type", "value", ["n"]),
        section(pr.value_counts(dated, "sentiment"), "sentiment", "value", ["n"]),
        section(pr.describe(dated), "statistics", "column_name",
                ["count", "mean", "std", "min", "q25", "median", "q75", "max"]),
        section(pr.top_revenue_categories(dated), "top_categories", "product_category", ["rank", "revenue"]),
        section(pr.late_delivery_rate(dated), "late_delivery", "", ["late_rate_pct"]),
        section(pr.review_score_by_lateness(dated), "review_by_lateness", "is_late_delivery", ["avg_review_score"]),
        section(pr.monthly_revenue(dated), "monthly_revenue", "order_month", ["revenue"]),
    ]
    for key in ("customer_id", co.PERSON_KEY):
        pairs = co.cohort_pairs(co.cohort_input(fact, customers, key), key)
        parts.append(section(co.repeat_rate(pairs, key), f"repeat_rate_by_{key}", "",
                             ["total_customers", "repeat_customers", "one_time_customers", "repeat_rate_pct"]))
        retention = co.cohort_retention(co.cohort_counts(pairs)).select(
            F.concat_ws("+", F.col("cohort_month").cast("string"), F.col("cohort_index").cast("string")).alias("cell"),
            "customers",
            "retention_pct",
        )
        parts.append(section(retention, f"cohort_retention_by_{key}", "cell", ["customers", "retention_pct"]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
