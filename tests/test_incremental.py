"""Tables kept up to date batch by batch against tables built from all rows at once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.operators.churn import churn_input, customer_aggregates
from vitrine.operators.marts import dim_from_staging, fact_from_staging, monthly_kpis
from vitrine.operators.staging import build_staging
from vitrine.plans.incremental import FACT, KEPT_TABLES, IncrementalWarehouse
from vitrine.sources.raw import read_raw_extract, read_raw_tables
from vitrine.sources.schemas import MODEL_TABLES
from vitrine.sources.store import Warehouse


def rows_of(df):
    found = [tuple(f"{v:.9e}" if isinstance(v, float) else v for v in row) for row in df.select(*sorted(df.columns)).collect()]
    return sorted(found, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_give_the_tables_of_one_build(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    staging = build_staging(read_raw_tables(spark, source))
    fact = fact_from_staging(staging).cache()
    expected = staging | {FACT: fact, "dim_customers": dim_from_staging(staging), "monthly_kpis": monthly_kpis(fact),
                          "customer_churn_aggregates": customer_aggregates(churn_input(fact))}
    expected = {name: rows_of(rows) for name, rows in expected.items()}
    kept = IncrementalWarehouse(spark, Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-")))
    # Each batch has a random half of every table, so the second one touches old orders, products and sellers.
    raw = {name: read_raw_extract(spark, source, name) for name in MODEL_TABLES}
    half = {name: F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 0 for name, rows in raw.items()}
    translation = {"category_translation": raw["category_translation"]}
    kept.take("a", {name: rows.where(half[name]) for name, rows in raw.items()} | translation)
    assert not kept.wh.exists("work", "touched_orders"), "the first batch needs no search for touched rows"
    before = kept.counts()
    for _ in range(2):
        kept.take("b", {name: rows.where(~half[name]) for name, rows in raw.items()} | translation)
        assert {name: rows_of(kept.read(name)) for name in KEPT_TABLES} == expected
    assert all(before[name] <= len(expected[name]) for name in KEPT_TABLES)
    assert kept.analyze().count() > 50
    fact.unpersist()


def test_only_touched_months_are_rewritten(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-"))
    rows = spark.range(6).select("id", (F.col("id") % 3).cast("string").alias("month"))
    wh.write_parts(rows, "x", "t", F.col("month"), ["0", "1", "2"])
    wh.write_parts(rows.where("id = 5"), "x", "t", F.col("month"), ["1", "2"])
    assert sorted(r.id for r in wh.read_parts("x", "t", rows.schema).collect()) == [0, 3, 5]
    assert [r.id for r in wh.read_parts("x", "t", rows.schema, ["2"]).collect()] == [5]
    assert wh.read_parts("x", "none", rows.schema).count() == 0
    wh.write_parts(rows.where("id = 3"), "x", "t", F.col("month"))
    assert [r.id for r in wh.read_parts("x", "t", rows.schema).collect()] == [3]
