"""Rows with or without a matching key, against a plain comparison of each row."""

import pytest
from pyspark.sql import functions as F

from vitrine.operators.matching import matching


@pytest.mark.parametrize("wanted", [[], [None], ["k1", "k1", None, "k7", "none"]])
def test_matching_keeps_repeats_and_compares_nulls(spark, wanted):
    values = [(i, None if i % 5 == 0 else f"k{i % 9}") for i in range(60)]
    rows, keys = spark.createDataFrame(values, "id int, key string"), spark.createDataFrame([(k,) for k in wanted], "key string")
    assert sorted(r.id for r in matching(rows, keys).collect()) == [i for i, k in values if k in wanted]
    assert sorted(r.id for r in matching(rows, keys, "left_anti").collect()) == [i for i, k in values if k not in wanted]


def test_rows_without_a_match_are_not_shuffled(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too many to broadcast
    try:
        rest = matching(spark.range(1000), spark.range(5), "left_anti")
        sides = rest._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")
        assert rest.count() == 995 and len(sides) == 2 and "Union" in sides[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
