"""Reports over a folder of raw extracts, against answers worked out by hand from the small marketplace."""

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import raw_frame
from tests.fixture_tables import TABLES
from vitrine.operators import evaluation as ev
from vitrine.plans import churn, exploration, tables
from vitrine.sources.store import Warehouse

JANUARY, MARCH, SEPTEMBER = (dt.date(2017, month, 1) for month in (1, 3, 9))


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="vitrine-source-")
    for name, text in TABLES.items():
        raw_frame(spark, name, text).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_quarantine_holds_the_unreadable_time(spark, source):
    assert [tuple(r) for r in tables.quarantined_timestamps(spark, source).collect()] == [("shop_orders", "o6", "order_purchase_timestamp", "not-a-date")]


def test_missing_values_of_dated_rows(spark, source):
    found = {r.column_name: r.n_missing for r in exploration.fact_missing(spark, source).collect()}
    # o4 has an unknown product, o5 no first payment; o3 to o5 have no score.
    assert (found["product_category"], found["payment_value"], found["review_score"]) == (1, 1, 3)
    assert "order_id" not in found and "item_price" not in found


def test_order_value_counts_each_order_once(spark, source):
    assert tuple(exploration.headline_order_value(spark, source).first()) == (4, 160.0, 175.0, 128.0)


def test_approximate_reports_are_exact_on_few_rows(spark, source):
    assert [tuple(r) for r in exploration.approx_persons_by_month(spark, source).collect()] == [(JANUARY, 1, 2), (MARCH, 2, 3), (SEPTEMBER, 1, 1)]
    assert [tuple(r) for r in exploration.approx_delivery_quartiles(spark, source).collect()] == [(2017, 5, 3, 4, 9)]


def test_churn_of_persons_and_features(spark, source):
    # u2's last dated purchase lies 181 days before the latest one; the order without a date counts as an order.
    assert {tuple(r) for r in churn.person_churn_labels(spark, source).collect()} == {("u1", 3, 0, 0), ("u2", 2, 181, 1)}
    rows = {r.customer_id: r for r in churn.churn_model_inputs(spark, source).collect()}
    assert (rows["c1"].avg_review_score, rows["c1"].total_spent, rows["c1"].unique_categories, rows["c1"].late_delivery_rate) == (2.0, 150.0, 2.0, 2.0)
    assert (rows["c4"].avg_delivery_days, rows["c4"].avg_review_score, rows["c4"].is_churned) == (0.0, 0.0, 1)
    # c2 bought 180 whole days before the latest purchase, and c7's only order has no date.
    assert tuple(churn.churn_counts(spark, source).first()) == (2, 3, 40.0)


def test_exploration_report_holds_all_sections(spark, source):
    report = {(r.section, r.item, r.metric): r.value for r in exploration.exploration_report(spark, source).collect()}
    assert report["shape", None, "n_rows"] == 7 and report["shape", None, "n_columns"] == 31
    assert report["order_status", "canceled", "n"] == 1 and report["statistics", "item_price", "max"] == 200
    assert report["monthly_revenue", "2017-03-01", "revenue"] == 620
    assert report["repeat_rate_by_customer_unique_id", None, "repeat_customers"] == 1


def test_better_model_is_named(spark):
    rows = [("a", 0, 0.1), ("a", 1, 0.9), ("a", 0, 0.2), ("b", 0, 0.1), ("b", 1, 0.15), ("b", 0, 0.2)]
    scored = spark.createDataFrame(rows, "model string, is_churned int, probability double")
    assert [tuple(r) for r in ev.compare_models(scored).collect()] == [("a", 1.0, True), ("b", 0.5, False)]


def test_churn_job_reports_what_it_stored(spark, data_root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-"))
    metrics = {r.model: r for r in churn.churn_job(spark, os.path.join(data_root, "sf0.001"), wh).collect()}
    scores = wh.read("models", "churn_scores").collect()
    assert set(metrics) == {"logistic_regression", "random_forest"} and sum(m.is_best for m in metrics.values()) == 1
    for name, m in metrics.items():
        own = [r for r in scores if r.model == name]
        assert m.n_test == len(own) and m.n_train + m.n_test == wh.read("models", "churn_inputs").count()
        assert m.accuracy == pytest.approx(sum(r.prediction == r.is_churned for r in own) / len(own))
        pairs = [(a.probability > b.probability) + (a.probability == b.probability) / 2 for a in own if a.is_churned for b in own if not b.is_churned]
        assert m.auc == pytest.approx(sum(pairs) / len(pairs))
