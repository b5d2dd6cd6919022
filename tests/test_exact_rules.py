"""Rules that ordinary rows don't touch: exact halves, stray line breaks, gaps and repeated rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.functions import parse_timestamp, percent
from vitrine.operators.models import fit_forest
from vitrine.operators.profiling import order_funnel
from vitrine.plans.csv_load import load_csv_tables
from vitrine.sources.store import Warehouse


def test_percent_rounds_exact_halves_up(spark):
    row = spark.range(1).select(percent(F.lit(23), F.lit(160)).alias("p"), percent(F.lit(1), F.lit(0)).alias("none")).first()
    assert (row.p, row.none) == (14.38, None)


def test_timestamp_before_a_line_break_is_not_valid(spark):
    texts = spark.createDataFrame([("2017-01-02",), ("2017-01-02\n",), ("2017-01-02 10:00:00\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_timestamp(F.col("t"))).collect()] == [False, True, True]


def test_funnel_stages_build_on_each_other(spark):
    names = "order_id string, order_purchased_at string, order_approved_at string, delivered_to_carrier_at string, delivered_to_customer_at string"
    orders = spark.createDataFrame([("a", "t", "t", "t", None), ("b", "t", None, "t", "t")], names)
    assert [r.orders for r in order_funnel(orders).collect()] == [2, 1, 1, 0]


def test_quoted_line_break_keeps_its_row(spark):
    # A made-up customer whose city holds a line break.
    folder = tempfile.mkdtemp(prefix="vitrine-csv-")
    with open(f"{folder}/part.csv", "w") as file:
        file.write('a,b,c,d,e\nc1,u1,01000,"sao\npaulo",SP\nc2,u2,02000,santos,SP\n')
    report = load_csv_tables(spark, {"shop_customers": folder}, Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-"))).first()
    assert (report.rows_loaded, report.rows_rejected) == (2, 0)


def test_forest_does_not_depend_on_session_settings(spark):
    rows = spark.range(400).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 3).cast("double").alias("y"), (F.col("id") % 2).alias("label"))
    before, trees = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("2", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        trees.append(fit_forest(rows, ["x", "y"], label="label", key="k", num_trees=3, max_depth=3).toDebugString.split("\n", 1)[1])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert trees[0] == trees[1]
