"""Running totals over many ranges against a plain loop."""

import random

import pytest

from vitrine.operators.ordering import in_ranges, running_totals


@pytest.fixture(autouse=True)
def small_ranges(spark):
    """Keeps the ranges of small tables apart, which adaptive execution would merge."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_of_uneven_values(spark):
    dice = random.Random(4)
    # One extreme value, and a group that holds most rows.
    rows = [(dice.choice(["a", "a", "a", "b", None]), float(i), dice.randint(0, 5)) for i in range(500)] + [("a", 1e12, 7)]
    dice.shuffle(rows)
    frame = spark.createDataFrame(rows, "g string, x double, n long").repartition(3)
    found = running_totals(frame, ["x"], {"before": "n"}, ["g"])
    assert found.columns == ["g", "x", "n", "before"]
    expected = {(g, x): sum(m for h, y, m in rows if h == g and y < x) for g, x, _ in rows}
    assert {(r.g, r.x): r.before for r in found.collect()} == expected
    whole = {r.x: r.before for r in running_totals(frame, ["x"], {"before": "n"}).collect()}
    assert whole == {x: sum(m for _, y, m in rows if y < x) for _, x, _ in rows}
    assert running_totals(frame.where("false"), ["x"], {"before": "n"}).count() == 0


def test_ranges_hold_even_shares_despite_an_extreme_value(spark):
    frame = spark.range(4000).selectExpr("if(id = 0, 1e15, cast(id as double)) as x")
    sizes = [r["count"] for r in in_ranges(frame, ["x"]).groupBy("range_number").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2000
