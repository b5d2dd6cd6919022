"""Studies of orders, persons and reviews over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import assignment, bootstrap, calibration, complaints, promises, purchase_intervals, score_drivers
from vitrine.operators.experiment import arm_summary
from vitrine.operators.forecast import PERSON
from vitrine.operators.marts import fact_from_staging
from vitrine.plans.common import dated_fact, fact_table, staging_tables
from vitrine.plans.follow_up import person_churn_forecast
from vitrine.session import default_warehouse
from vitrine.sources.store import Warehouse


def delivery_promises(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, test_days: int = 90) -> DataFrame:
    """A delivery promise for each order of the last ``test_days``, learned before them, next to what happened."""
    wh = warehouse or default_warehouse(spark)
    orders = wh.write_table(promises.delivered_orders(fact_table(spark, source_dir)), "work", "delivered_orders")
    cutoff = orders.select(F.max("purchased_at") - F.make_dt_interval(F.lit(test_days))).scalar()
    return promises.promise_days(orders, cutoff)


def next_purchase_waits(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """How long the persons of each cohort take to buy again."""
    wh = warehouse or default_warehouse(spark)
    stg = staging_tables(spark, source_dir)
    orders = wh.write_table(purchase_intervals.person_orders(fact_from_staging(stg), stg["stg_customers"]), "work", "person_orders")
    return purchase_intervals.waiting_curve(purchase_intervals.waits(orders))


def order_experiment(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The payment experiment with whole orders as trials."""
    wh = warehouse or default_warehouse(spark)
    columns = ("order_id", "payment_type", "order_status", "item_price")
    return bootstrap.experiment_by_order(wh.write_table(dated_fact(spark, source_dir).select(*columns), "work", "experiment_rows"))


def calibrated_churn(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Gains table of the calibrated churn forecast; the probabilities of the persons in it are stored."""
    wh = warehouse or default_warehouse(spark)
    halves = calibration.split_in_halves(person_churn_forecast(spark, source_dir, wh), PERSON)
    halves = wh.write_table(halves, "work", "forecast_halves")
    calibrated = calibration.calibrate(halves.where("not is_returned"), halves.where("is_returned").drop("is_returned"))
    return calibration.gains(wh.write_table(calibrated, "analytics", "calibrated_churn"), PERSON)


def checkout_experiment(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """An arm for every person, stored, and the orders that each arm needs."""
    wh = warehouse or default_warehouse(spark)
    stg = staging_tables(spark, source_dir)
    rate = arm_summary(dated_fact(spark, source_dir)).first()["p_c"]
    arms = assignment.assign_arms(assignment.person_segments(stg["stg_customers"], stg["stg_orders"]))
    arms = arms.withColumn("needed_orders", F.lit(assignment.needed_orders(rate)).cast("long"))
    return wh.write_table(arms, "analytics", "checkout_experiment")


def score_driver_table(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Effects of lateness, delivery time, price and freight on review scores."""
    wh = warehouse or default_warehouse(spark)
    columns = (score_drivers.SCORE, *score_drivers.TERMS, *score_drivers.LEVELS, "order_status")
    return score_drivers.review_score_drivers(wh.write_table(fact_table(spark, source_dir).select(*columns), "work", "scored_rows"))


def complaint_word_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that mark complaints in reviews."""
    return complaints.complaint_words(staging_tables(spark, source_dir)["stg_order_reviews"])
