"""Jobs that follow up on deliveries and buyers: join audit, distance, seller targets,
category recommendations and the churn forecast.

Rows that a job reads more than once are stored first, so the fact joins run once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import forecast as fc
from vitrine.operators import models as md
from vitrine.operators import seller_targets as st
from vitrine.operators.churn import apply_scaler, fit_scaler
from vitrine.operators.distance import delivery_by_distance
from vitrine.operators.join_audit import audit_fact_joins
from vitrine.operators.marts import fact_from_staging
from vitrine.operators.recommendations import bought_categories, recommend_categories
from vitrine.plans.common import fact_table, staging_tables
from vitrine.session import default_warehouse
from vitrine.sources.raw import read_raw
from vitrine.sources.store import Warehouse


def fact_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_fact_joins(staging_tables(spark, source_dir))


def delivery_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_tables(spark, source_dir)
    geolocation = read_raw(spark, source_dir, "geolocation")
    return delivery_by_distance(fact_from_staging(stg), stg["stg_sellers"], stg["stg_customers"], geolocation)


def seller_target_monitor(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the delivery target of each category and return every seller's months against them."""
    wh = warehouse or default_warehouse(spark)
    items = wh.write_table(st.timed_items(fact_table(spark, source_dir)), "work", "timed_items")
    targets = wh.write_table(st.category_targets(items), "analytics", "delivery_targets")
    return st.missed_targets(items, targets)


def next_categories(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, k: int = 3) -> DataFrame:
    """Up to ``k`` categories to recommend to each person."""
    wh = warehouse or default_warehouse(spark)
    stg = staging_tables(spark, source_dir)
    persons = wh.write_table(bought_categories(fact_from_staging(stg), stg["stg_customers"]), "work", "bought_categories")
    return recommend_categories(persons, k)


def person_churn_forecast(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, days: int = 180) -> DataFrame:
    """Probability that a person does not buy in the last ``days`` of the data, next to what happened.

    The model learns from the period before: history up to two periods before the end, and
    whether a purchase followed within one. It then scores the history up to one period
    before the end. Without both outcomes to learn from, everyone gets the share of
    churned persons, or 0.5 if there is nobody.
    """
    wh = warehouse or default_warehouse(spark)
    stg = staging_tables(spark, source_dir)
    purchases = wh.write_table(fc.person_purchases(fact_from_staging(stg), stg["stg_customers"]), "work", "person_purchases")
    latest = purchases.agg(F.max("order_purchased_at")).first()[0]

    def history(periods: int) -> DataFrame:
        cutoff = F.lit(latest - dt.timedelta(days=periods * days) if latest else None).cast("timestamp_ntz")
        return fc.history_at(purchases, cutoff, days)

    learned = wh.write_table(history(2), "models", "forecast_training")
    scored = wh.write_table(history(1), "models", "forecast_inputs")
    columns = (fc.PERSON, "total_orders", "total_spent", "days_since_last_order", "is_churned")
    outcome = learned.agg(
        F.min("is_churned").alias("low"), F.max("is_churned").alias("high"), F.avg("is_churned").alias("share")
    ).first()
    if outcome["low"] == outcome["high"]:
        share = 0.5 if outcome["share"] is None else float(outcome["share"])
        return scored.select(*columns, F.lit(share).alias("probability"))
    scaler = fit_scaler(learned, fc.FORECAST_FEATURES)
    names = [f"{c}_scaled" for c in fc.FORECAST_FEATURES]
    fitted = md.fit_logistic(apply_scaler(learned, scaler, ("is_churned",)), names)
    model = wh.save_model(fitted, "models", "churn_forecast")
    found = md.assemble(apply_scaler(scored, scaler, columns), names)
    return model.transform(found).select(*columns, md.vector_to_array(F.col("probability"))[1].alias("probability"))
