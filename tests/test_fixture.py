import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw_frame
from tests.fixture_tables import TABLES
from vitrine.operators import churn as ch
from vitrine.operators import profiling as pr
from vitrine.operators.marts import dim_from_staging, fact_from_staging, monthly_kpis
from vitrine.operators.staging import build_staging
from vitrine.sources.raw import normalize_nulls


@pytest.fixture(scope="module")
def staged(spark):
    raw = {name: normalize_nulls(raw_frame(spark, name, text)) for name, text in TABLES.items()}
    return build_staging(raw)


@pytest.fixture(scope="module")
def fact(staged):
    return fact_from_staging(staged).cache()


def test_staging_orders_and_reviews(staged):
    orders = {r["order_id"]: r for r in staged["stg_orders"].collect()}
    assert len(orders) == 6 and None not in orders
    # o1 is late although its actual and estimated day counts are equal.
    assert orders["o1"]["is_late_delivery"] is True
    assert orders["o1"]["actual_delivery_days"] == 9 and orders["o1"]["estimated_delivery_days"] == 9
    assert [o for o, r in orders.items() if r["is_late_delivery"]] == ["o1"]
    assert orders["o6"]["order_purchased_at"] is None
    reviews = {r["review_id"]: r["sentiment"] for r in staged["stg_order_reviews"].collect()}
    assert reviews == {"r1": "negative", "r2": "positive", "r3": "neutral", "r4": "negative"}


def test_staging_products_and_places(staged):
    volumes = {r["product_id"]: r["volume_cm3"] for r in staged["stg_products"].collect()}
    assert volumes == {"p1": 6000.0, "p2": None, "p3": 6.0}
    categories = {r["product_id"]: r["category_english"] for r in staged["stg_products"].collect()}
    assert categories == {"p1": "furniture", "p2": "brinquedos", "p3": "unknown"}
    cities = {r["customer_id"]: (r["city"], r["state"]) for r in staged["stg_customers"].collect()}
    assert cities["c4"] == ("Mogi-Guacu", "SP") and cities["c2"] == ("Sao Paulo", "SP")


def test_fact_rows(fact):
    rows = fact.collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if r["order_id"] == "o2") == 2
    o5 = [r for r in rows if r["order_id"] == "o5"][0]
    assert o5["payment_value"] is None
    o4 = [r for r in rows if r["order_id"] == "o4"][0]
    assert o4["product_category"] is None and o4["seller_city"] is None
    o9 = [r for r in rows if r["order_id"] == "o9"][0]
    assert o9["is_late_delivery"] is None and o9["order_month"] is None
    assert len(fact.columns) == 31


def test_category_revenue_drops_null_category(fact):
    dated = fact.where(F.col("order_purchased_at").isNotNull())
    got = {r["product_category"]: r["revenue"] for r in pr.category_revenue(dated).collect()}
    assert got == {"furniture": 500.0, "unknown": 110.0, "brinquedos": 90.0}


def test_monthly_kpis(fact):
    rows = {r["order_month"]: r.asDict() for r in monthly_kpis(fact).collect()}
    jan, mar, sep = rows[dt.date(2017, 1, 1)], rows[dt.date(2017, 3, 1)], rows[dt.date(2017, 9, 1)]
    assert len(rows) == 3
    assert (jan["total_orders"], jan["gross_merchandise_value"], jan["avg_order_value"]) == (1, 150.0, 75.0)
    assert (jan["total_freight_revenue"], jan["avg_review_score"], jan["late_deliveries"]) == (15.0, 2.0, 2)
    assert jan["late_delivery_rate_pct"] == 200.0
    assert (mar["total_orders"], mar["gross_merchandise_value"], mar["total_freight_revenue"]) == (2, 580.0, 60.0)
    assert mar["avg_order_value"] == pytest.approx(193.333333, abs=1e-6) and mar["avg_review_score"] == 3.5
    assert sep["avg_review_score"] is None and sep["late_delivery_rate_pct"] == 0.0
    for r in rows.values():
        assert r["unique_customers"] == r["total_orders"] == r["total_delivered"]


def test_customer_dimension(staged):
    rows = {(r["customer_unique_id"], r["city"]): r for r in dim_from_staging(staged).collect()}
    u1 = rows[("u1", "Sao Paulo")]
    assert (u1["total_orders"], u1["total_spent"], u1["customer_lifespan_days"]) == (3, 500.0, 244)
    assert (u1["customer_segment"], u1["spend_tier"]) == ("high_value", "whale")
    u2 = rows[("u2", "Mogi-Guacu")]
    assert (u2["total_orders"], u2["total_spent"], u2["customer_lifespan_days"], u2["customer_segment"], u2["spend_tier"]) == (
        2, 200.0, 0, "returning", "mid_tier")
    rio = rows[("u2", "Rio De Janeiro")]
    assert (rio["total_orders"], rio["total_spent"], rio["customer_segment"], rio["spend_tier"]) == (1, None, "one_time", "low_tier")
    u3 = rows[("u3", "Belo Horizonte")]
    assert (u3["total_orders"], u3["total_spent"], u3["customer_lifespan_days"], u3["spend_tier"]) == (0, None, None, "low_tier")


def test_churn_aggregates_count_categories_without_multiplying_rows(fact, capsys):
    rows = ch.churn_input(fact)
    aggregates = ch.customer_aggregates(rows)
    expected = rows.groupBy("customer_id").agg(F.count_distinct("product_category").alias("n"))
    assert {r.customer_id: r.unique_categories for r in aggregates.collect()} == {r.customer_id: r.n for r in expected.collect()}
    aggregates.explain()
    assert "Expand" not in capsys.readouterr().out


def test_churn_boundary(fact):
    labelled = ch.churn_labels(ch.churn_features(ch.customer_aggregates(ch.churn_input(fact))))
    rows = {r["customer_id"]: r for r in labelled.collect()}
    expected = {
        "c1": (150.0, 2.0, 243, 1),
        "c2": (400.0, 0.0, 180, 0),
        "c3": (110.0, 0.0, 0, 0),
        "c4": (180.0, 0.0, 181, 1),
        "c7": (10.0, 0.0, None, 0),
    }
    got = {
        k: (r["total_spent"], r["late_delivery_rate"], r["days_since_last_order"], r["is_churned"])
        for k, r in rows.items()
    }
    assert got == expected
