"""Monthly KPIs kept current by a stream, against KPIs worked out from all rows at once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.operators.marts import fact_from_staging, monthly_kpis
from vitrine.operators.staging import build_staging
from vitrine.sources.raw import read_raw_extract, read_raw_tables
from vitrine.sources.store import latest_committed_children
from vitrine.streaming.kpis import stream_monthly_kpis


def rows_of(df):
    return [tuple(f"{v:.9e}" if isinstance(v, float) else v for v in row) for row in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_counts_orders_and_customers_once(spark, data_root, folder):
    source, work = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="vitrine-stream-")
    staging = build_staging(read_raw_tables(spark, source))
    expected = rows_of(monthly_kpis(fact_from_staging(staging)))
    # Items of one order are spread over the files, so later batches meet known orders.
    items = read_raw_extract(spark, source, "order_items")
    part = F.pmod(F.xxhash64(*items.columns), F.lit(3))

    def land(i):
        items.where(part == i).coalesce(1).write.mode("append").parquet(f"{work}/landing")

    def run():
        return stream_monthly_kpis(spark, f"{work}/landing", staging, f"{work}/state", f"{work}/checkpoint")

    land(0)
    land(1)
    first = rows_of(run())
    assert first != expected
    assert rows_of(run()) == first  # nothing new has landed
    land(2)
    assert rows_of(run()) == expected
    counted = spark.read.parquet(*latest_committed_children(spark, f"{work}/state/new_keys"))
    assert counted.agg(F.sum("new_orders")).first()[0] == sum(row[1] for row in expected)
