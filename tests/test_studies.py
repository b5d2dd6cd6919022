"""Studies of orders, persons and reviews against hand-worked answers and plain versions."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import assignment, bootstrap, calibration, complaints, promises, purchase_intervals, score_drivers


def test_waiting_curve_counts_cut_off_waits_as_at_risk(spark):
    month = dt.date(2017, 5, 1)
    rows = [(month, 10, True), (month, 20, False), (month, 30, True), (dt.date(2017, 6, 1), 4, False)]
    found = purchase_intervals.waiting_curve(spark.createDataFrame(rows, "cohort_month date, wait_days long, is_over boolean")).collect()
    assert sorted((r.wait_days, r.at_risk, r.bought_again, round(r.waiting_pct, 2)) for r in found) == [(10, 3, 1, 66.67), (30, 1, 1, 0.0)]


def test_waits_run_from_first_to_second_order(spark):
    def at(*when):
        return dt.datetime(2017, *when)

    rows = [("a", "o2", at(1, 3, 9)), ("a", "o1", at(1, 1, 10)), ("a", "o3", at(3, 1)), ("b", "o4", at(2, 1)), ("c", "o5", at(2, 2)), ("c", "o6", at(2, 2))]
    found = purchase_intervals.waits(spark.createDataFrame(rows, "customer_unique_id string, order_id string, at timestamp_ntz")).collect()
    assert sorted(map(tuple, found)) == [(dt.date(2017, 1, 1), 1, True), (dt.date(2017, 2, 1), 0, True), (dt.date(2017, 2, 1), 28, False)]


def test_redrawn_intervals_match_a_plain_bootstrap(spark):
    dice = random.Random(2)
    orders = []
    for i in range(600):
        kind, done = dice.choice(["credit_card", "boleto", "voucher"]), "delivered" if dice.random() < 0.8 else "canceled"
        orders.append([(f"o{i}", kind, done, dice.randint(100, 9000) / 100) for _ in range(dice.choice([1, 1, 1, 2, 6]))])
    frame = spark.createDataFrame([row for order in orders for row in order], "order_id string, payment_type string, order_status string, item_price double")
    first = {r.measure: r for r in bootstrap.experiment_by_order(frame.repartition(3)).collect()}
    assert first == {r.measure: r for r in bootstrap.experiment_by_order(frame.coalesce(1)).collect()}

    sums = np.array([[sum(k == a and (not d or s == "delivered") for _, k, s, _ in order) for a in ("credit_card", "boleto") for d in (False, True)]
                     + [len(order), sum(p for *_, p in order)] for order in orders])

    def measures(total):
        control, treatment = total[1] / total[0], total[3] / total[2]
        return control, treatment, treatment - control, (treatment - control) * total[4] / 23 * total[5] / total[4] * 12

    rng = np.random.default_rng(3)
    drawn = np.array([measures(sums[rng.integers(0, len(sums), len(sums))].sum(axis=0)) for _ in range(4000)])
    for i, name in enumerate(bootstrap.MEASURES):
        low, high = np.percentile(drawn[:, i], [2.5, 97.5])
        assert first[name].estimate == pytest.approx(measures(sums.sum(axis=0))[i])
        assert first[name].low == pytest.approx(low, abs=0.15 * (high - low)) and first[name].high == pytest.approx(high, abs=0.15 * (high - low))
    one_arm = {r.measure: tuple(r)[1:] for r in bootstrap.experiment_by_order(frame.where("payment_type = 'boleto'")).collect()}
    assert one_arm["control_rate"] == one_arm["lift"] == one_arm["annual_impact"] == (None, None, None) and one_arm["treatment_rate"][0]


def test_calibrated_scores_and_gains(spark):
    dice = random.Random(5)
    rows = [(f"p{i}", score := dice.random(), int(dice.random() < score**2)) for i in range(4003)]
    halves = calibration.split_in_halves(spark.createDataFrame(rows, "id string, probability double, is_churned int"), "id")
    returned = halves.where("is_returned").drop("is_returned")
    assert returned.count() == 2001
    found = calibration.calibrate(halves.where("not is_returned"), returned).collect()
    found.sort(key=lambda r: r.probability)
    assert all(0 <= a.calibrated <= b.calibrated <= 1 for a, b in zip(found, found[1:]))
    assert np.mean([abs(r.calibrated - r.probability**2) for r in found]) < 0.05
    table = calibration.gains(spark.createDataFrame(found), "id").collect()
    found.sort(key=lambda r: (-r.calibrated, -r.probability, r.id))
    assert [r.persons for r in table] == [201] + [200] * 9
    first = [r.is_churned for r in found[:401]]
    assert table[1].churned_pct == pytest.approx(100 * np.mean(first[201:]))
    assert table[1].captured_pct == pytest.approx(100 * sum(first) / sum(r.is_churned for r in found)) and table[-1].captured_pct == 100
    few = spark.createDataFrame(found[:3])
    assert [r.persons for r in calibration.gains(few, "id").collect()] == [1, 1, 1]


def test_promises_keep_the_wanted_share_per_category(spark):
    start = dt.datetime(2018, 1, 1)
    rows = []
    for i in range(1000):
        at, slow = start + dt.timedelta(hours=6 * i), i % 2
        days = 1 + i // 2 % 10 + 10 * slow
        rows.append((f"o{i}", at, days, 30, at + dt.timedelta(days=days), ["slow"] if slow else ["quick"]))
    late = start + dt.timedelta(days=400)
    rows += [("both", late, 12, 30, late, ["quick", "slow"]), ("none", late, 40, 30, late, []), ("rare", late, 1, 30, late, ["rare"])]
    orders = spark.createDataFrame(rows, "order_id string, purchased_at timestamp_ntz, actual_delivery_days long, estimated_delivery_days long, delivered_at timestamp_ntz, categories array<string>")
    found = {r.order_id: (r.promised_days, r.is_kept) for r in promises.promise_days(orders, F.lit(start + dt.timedelta(days=350)).cast("timestamp_ntz")).collect()}
    # Nine in ten quick orders take up to 9 days, slow ones up to 19, and all together up to 18.
    assert found == {"both": (19, True), "none": (18, False), "rare": (18, True)}


def test_arms_are_balanced_and_repeatable(spark):
    rows = [(f"p{i}", "one_time" if i % 7 else "high_value") for i in range(300)] + [("alone", "returning")]
    frame = spark.createDataFrame(rows, "customer_unique_id string, customer_segment string")
    arms = {r.customer_unique_id: (r.customer_segment, r.arm) for r in assignment.assign_arms(frame.repartition(5)).collect()}
    assert arms == {r.customer_unique_id: (r.customer_segment, r.arm) for r in assignment.assign_arms(frame.coalesce(1)).collect()}
    sizes = Counter(arms.values())
    for segment in ("one_time", "high_value", "returning"):
        assert abs(sizes[segment, "control"] - sizes[segment, "treatment"]) <= 1
    assert assignment.needed_orders(0.9) == 14128 and assignment.needed_orders(None) is None


def test_segments_count_orders_over_all_addresses(spark):
    customers = spark.createDataFrame([("c1", "u", "x"), ("c1", "u", "x"), ("c2", "u", "y"), ("c3", "v", "x"), ("c4", None, "x")], "customer_id string, customer_unique_id string, city string")
    orders = spark.createDataFrame([("c1", "o1"), ("c2", "o2"), ("c2", "o2")], "customer_id string, order_id string")
    assert {tuple(r) for r in assignment.person_segments(customers, orders).collect()} == {("u", "returning"), ("v", "one_time")}


def test_score_drivers_equal_least_squares(spark):
    dice = random.Random(7)
    rows = []
    for _ in range(400):
        category, state, month = dice.choice("abc"), dice.choice("xy"), dt.date(2017, dice.randint(1, 4), 1)
        late, days, price = dice.random() < 0.3, dice.randint(1, 40), dice.randint(1, 500) / 2
        score = round(3 - 1.5 * late + 0.002 * price + (category == "a") + dice.gauss(0, 0.7))
        rows.append((score, late, days, price, 5.0, category, state, month, "delivered"))
    columns = "review_score long, is_late_delivery boolean, actual_delivery_days long, item_price double, freight_value double, product_category string, customer_state string, order_month date, order_status string"
    odd = [(None, True, 1, 1.0, 1.0, "a", "x", dt.date(2017, 1, 1), "delivered"), (1, True, 1, 1.0, 1.0, "a", "x", dt.date(2017, 1, 1), "canceled")]
    found = {r.term: r for r in score_drivers.review_score_drivers(spark.createDataFrame(rows + odd, columns)).collect()}
    levels = [sorted({r[i] for r in rows}) for i in (5, 6, 7)]
    model = np.array([[r[1], r[2], r[3]] + [r[i + 5] == level for i in range(3) for level in levels[i]] for r in rows], float)
    expected = np.linalg.lstsq(model, np.array([r[0] for r in rows], float))[0]
    for i, term in enumerate(("is_late_delivery", "actual_delivery_days", "item_price")):
        assert found[term].coefficient == pytest.approx(expected[i], rel=1e-6)
        assert found[term].effect == pytest.approx(expected[i] * model[:, i].std(), rel=1e-6)
    # The freight never changes, so nothing can be said about it.
    assert found["freight_value"].coefficient is None and found["freight_value"].rank == 4
    assert found["is_late_delivery"].rank == 1


def test_complaint_words(spark):
    rows = [(f"r{i}", "Caixa QUEBRADA, quebrada!" if i < 30 else "não", "negative") for i in range(100)]
    rows += [(f"s{i}", "quebrada\n🙂não" if i < 20 else "bom2 é", "positive") for i in range(100)]
    rows += [rows[0], ("n", None, "negative"), ("m", "quebrada", "neutral")]
    frame = spark.createDataFrame(rows, "review_id string, review_comment_message string, sentiment string")
    found = {r.word: tuple(r)[1:] for r in complaints.complaint_words(frame).collect()}
    assert found["quebrada"] == (30, 20, pytest.approx(1.632993, abs=1e-6))
    assert set(found) == {"caixa", "quebrada", "não", "bom2", "é"}
    assert {r.z for r in complaints.complaint_words(frame.where("sentiment = 'negative'")).collect()} == {None}
