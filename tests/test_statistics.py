import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import churn as ch
from vitrine.operators import evaluation as ev
from vitrine.operators import experiment as ex
from vitrine.operators import profiling as pr


def arm_rows(spark, control, treatment, extra_rows=0, price=100.0):
    """Fact-like rows: (payment_type, order_status, item_price) for given successes/totals per arm."""
    rows = []
    for ptype, (x, n) in (("credit_card", control), ("boleto", treatment)):
        rows += [(ptype, "delivered", price)] * x + [(ptype, "canceled", price)] * (n - x)
    rows += [("voucher", "delivered", price)] * extra_rows
    return spark.createDataFrame(rows, "payment_type string, order_status string, item_price double")


def test_describe_known_answer(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    r = pr.describe(df, ["x"]).first()
    assert (r["count"], r["mean"], r["std"]) == (4, 2.5, 1.29)
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 3.25)


def test_describe_of_distinct_and_missing_values(spark):
    rng = random.Random(9)
    rows = [(rng.randint(-10**6, 10**6) / 100, None if i % 4 else i, None) for i in range(1001)] + [(9e9, 5, None)]
    df = spark.createDataFrame(rows, "x double, y long, z double").repartition(6)
    for r, values in zip(pr.describe(df, ["x", "y", "z"]).collect(), zip(*rows)):
        known = [v for v in values if v is not None]
        assert r["count"] == len(known)
        if known:
            expected = [np.mean(known), np.std(known, ddof=1), *np.percentile(known, [0, 25, 50, 75, 100])]
            assert tuple(r)[2:] == pytest.approx(expected, abs=0.006)
        else:
            assert tuple(r)[2:] == (None,) * 7
    assert pr.describe(df.limit(1), ["x"]).first()["std"] is None


def test_ztest_interval_effect_and_revenue(spark):
    summary = ex.arm_summary(arm_rows(spark, (900, 1000), (430, 500), extra_rows=800))
    z = ex.two_proportion_ztest(summary).first()
    assert z["z"] == pytest.approx(2.303776, abs=1e-6)
    assert z["p_value"] == pytest.approx(0.021235, abs=2e-7)
    assert ex.significance(ex.two_proportion_ztest(summary)).first()["is_significant"] is True
    ci = {r["arm"]: r for r in ex.arm_confidence_intervals(summary).collect()}
    assert (ci["control"]["low"], ci["control"]["high"]) == pytest.approx((0.881406, 0.918594), abs=1e-6)
    assert (ci["treatment"]["low"], ci["treatment"]["high"]) == pytest.approx((0.829586, 0.890414), abs=1e-6)
    assert ex.cohens_h(summary).first()["h"] == pytest.approx(0.123493, abs=1e-6)
    rev = ex.revenue_impact(summary).first()
    assert rev["lift"] == pytest.approx(-0.04)
    assert rev["monthly_impact"] == pytest.approx(-400.0)
    assert rev["annual_impact"] == pytest.approx(-4800.0)


def test_swapping_arms_negates_z(spark):
    df = arm_rows(spark, (900, 1000), (430, 500))
    z1 = ex.two_proportion_ztest(ex.arm_summary(df)).first()["z"]
    z2 = ex.two_proportion_ztest(ex.arm_summary(df, control="boleto", treatment="credit_card")).first()["z"]
    assert z1 == pytest.approx(-z2)


def test_degenerate_arms_are_not_significant(spark):
    all_ok = ex.arm_summary(arm_rows(spark, (10, 10), (5, 5)))
    assert ex.two_proportion_ztest(all_ok).first().asDict() == {"z": None, "p_value": None}
    empty = ex.arm_summary(arm_rows(spark, (10, 12), (0, 0)))
    assert ex.significance(ex.two_proportion_ztest(empty)).first()["is_significant"] is False
    assert [r["arm"] for r in ex.payment_arm_rates(empty).collect()] == ["control"]


def test_scaler_known_answer(spark):
    df = spark.createDataFrame(
        [(f"c{i}", float(v), False, 0) for i, v in enumerate((1, 2, 3, 4))] + [("t", 10.0, True, 0)],
        "customer_id string, x double, is_test boolean, is_churned int",
    )
    params = ch.fit_scaler(df.where(~F.col("is_test")), ["x"])
    assert params["x"][0] == 2.5 and params["x"][1] == pytest.approx(1.118034, abs=1e-6)
    scaled = ch.standard_scale(df, ["x"]).where(~F.col("is_test"))
    stats = scaled.agg(F.avg("x_scaled"), F.stddev_pop("x_scaled")).first()
    assert stats[0] == pytest.approx(0.0, abs=1e-12) and stats[1] == pytest.approx(1.0)


def small_scored(spark):
    return spark.createDataFrame(
        [(0, 0.1, 0), (0, 0.4, 0), (1, 0.4, 0), (1, 0.8, 1)], "label int, score double, prediction int"
    )


def test_auc_roc_confusion_report_known_answers(spark):
    df = small_scored(spark)
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    curve = sorted((r["fpr"], r["tpr"]) for r in ev.roc_curve(df).collect())
    assert curve == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    cm = {(r["actual"], r["predicted"]): r["n"] for r in ev.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    rep = {r["label"]: r for r in ev.classification_report(df).collect()}
    assert rep["accuracy"]["f1"] == 0.75
    assert rep["0"]["f1"] == pytest.approx(0.8) and rep["1"]["f1"] == pytest.approx(0.666667, abs=1e-6)


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties_and_wide_range(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 1), rng.choice([0.0, 0.25, 0.5, 1.0, 3.0, -2.0, rng.random()])) for _ in range(400)] + [(1, 1e15)]
    df = spark.createDataFrame(pairs, "label int, score double").repartition(5)
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)
    points = {r["threshold"]: (r["fpr"], r["tpr"]) for r in ev.roc_curve(df).collect()}
    P = sum(1 for y, _ in pairs if y == 1)
    N = len(pairs) - P
    for s, (fpr, tpr) in points.items():
        if s is None:
            assert (fpr, tpr) == (0.0, 0.0)
            continue
        assert fpr == pytest.approx(sum(1 for y, v in pairs if y == 0 and v >= s) / N)
        assert tpr == pytest.approx(sum(1 for y, v in pairs if y == 1 and v >= s) / P)


def test_auc_undefined_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "label int, score double")
    assert ev.roc_auc(df).first()["auc"] is None


def test_stratified_split_exact_and_partition_independent(spark):
    rows = [(f"k{i}", 1 if i % 3 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "customer_id string, is_churned int")
    a = {r["customer_id"]: r["is_test"] for r in ch.stratified_split(df.repartition(7)).collect()}
    b = {r["customer_id"]: r["is_test"] for r in ch.stratified_split(df.coalesce(1)).collect()}
    assert a == b and len(a) == 1003
    for label in (0, 1):
        m = sum(1 for _, y in rows if y == label)
        n_test = sum(1 for k, y in rows if y == label and a[k])
        assert n_test == math.floor(0.2 * m + 0.5)
    c = {r["customer_id"]: r["is_test"] for r in ch.stratified_split(df, seed=7).collect()}
    assert c != a


def test_capped_extract_equals_full_sort(spark):
    rng = random.Random(3)
    keys = [None, "", "a", "ab", "abc", "b", "ba", "é", "z"] + [f"{rng.randrange(16**4):04x}" for _ in range(300)]
    rows = [(k, rng.randint(1, 3), rng.random()) for k in keys for _ in range(rng.randint(1, 3))]
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, v double").repartition(6)
    expected = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2]))
    for n in (1, 5, 50, 333, len(rows), len(rows) + 10):
        got = [tuple(r) for r in pr.capped_extract(df, n).collect()]
        assert got == expected[:n]
