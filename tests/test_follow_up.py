"""Analyses of the stored fact, the churn forecast and the evaluation of the churn models."""

import datetime as dt

from vitrine.operators import forecast as fc
from vitrine.operators.evaluation import model_reports, roc_curve
from vitrine.plans import churn, follow_up, stored_fact
from vitrine.sources.store import Warehouse


def test_history_holds_only_what_was_known(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = [
        ("a", "o1", day(0), day(5), 10.0, "toys", 5, False),
        ("a", "o2", day(90), day(120), 20.0, "books", 30, True),  # delivered after the cutoff
        ("b", "o3", day(10), day(12), None, None, 2, False),
        ("b", "o4", day(280), day(285), 5.0, "toys", 5, False),  # the last day that counts
        ("c", "o5", day(101), day(103), 5.0, "toys", 2, False),  # no history
        ("d", "o6", day(1), day(100), 7.0, "toys", 99, True),
        ("d", "o7", day(281), day(290), 7.0, "toys", 9, True),  # one day too late
    ]
    names = "customer_unique_id string, order_id string, order_purchased_at timestamp_ntz, delivered_to_customer_at timestamp_ntz, " \
            "item_price double, product_category string, actual_delivery_days long, is_late_delivery boolean"
    cutoff = spark.range(1).selectExpr("timestamp_ntz'2020-04-10 00:00:00' as c").first().c
    assert cutoff == day(100)
    from pyspark.sql import functions as F

    found = fc.history_at(spark.createDataFrame(rows, names), F.lit(cutoff).cast("timestamp_ntz"))
    columns = ("customer_unique_id", "total_orders", "total_spent", "days_since_last_order", "is_churned")
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == [("a", 1, 10.0, 100, 1), ("b", 1, None, 90, 0), ("d", 1, 7.0, 99, 1)]


def test_forecast_scores_every_person_with_history(spark, data_root, tmp_path):
    rows = follow_up.person_churn_forecast(spark, f"{data_root}/sf0.001", Warehouse(spark, str(tmp_path))).collect()
    assert rows and len({r.customer_unique_id for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 and r.is_churned in (0, 1) and r.days_since_last_order >= 0 for r in rows)


def test_reports_and_curves_per_model(spark):
    scores = [("a", 1, 0.9, 1), ("a", 0, 0.9, 1), ("a", 0, 0.1, 0), ("b", 1, 0.2, 0), ("b", 0, 0.3, 0), ("b", 0, 0.6, 1)]
    scored = spark.createDataFrame(scores, "model string, is_churned int, probability double, prediction int")
    report = {(r.model, r.label): r for r in model_reports(scored).collect()}
    assert len(report) == 10
    assert (report["a", "0"].predicted_active, report["a", "0"].predicted_churned, report["a", "0"].support) == (1, 1, 2)
    assert (report["b", "1"].recall, report["b", "1"].predicted_active) == (0.0, 1)
    assert report["a", "accuracy"].predicted_active is None and report["a", "accuracy"].support == 3
    curve = [tuple(r) for r in roc_curve(scored, "probability", "is_churned", ("model",)).collect() if r.model == "a"]
    assert curve == [("a", None, 0.0, 0.0), ("a", 0.9, 0.5, 1.0), ("a", 0.1, 1.0, 1.0)]
