"""Late orders merged into a stored fact, against the fact built from all orders at once."""

import os
import tempfile

from pyspark.sql import functions as F

from vitrine.operators.marts import fact_from_staging
from vitrine.operators.staging import build_staging
from vitrine.plans.incremental import FACT
from vitrine.plans.merge import merge_late_orders, store_fact
from vitrine.sources.raw import read_raw_tables
from vitrine.sources.store import PARTS, Warehouse, read_text, version_folders


def rows_of(df):
    return sorted((tuple(row) for row in df.select(*sorted(df.columns)).collect()), key=repr)


def test_only_months_of_late_orders_are_rewritten(spark, data_root):
    staging = build_staging(read_raw_tables(spark, os.path.join(data_root, "sf0.001")))
    orders = staging["stg_orders"]
    is_late = F.coalesce(F.date_format("order_purchased_at", "yyyy-MM") == "2018-03", F.lit(False))
    late, wh = orders.where(is_late), Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-"))
    expected = rows_of(fact_from_staging(staging))
    first = store_fact(wh, fact_from_staging(staging | {"stg_orders": orders.where(~is_late)}))
    assert not wh.exists("work", "built_fact"), "the fact is written once"
    assert first.where("order_month = '2018-03-01'").isEmpty() and not late.isEmpty()
    for _ in range(2):
        assert rows_of(merge_late_orders(wh, late, staging)) == expected
    table = wh.table_dir("analytics", FACT)
    written = [set(read_text(spark, f"{table}/{version}/{PARTS}").splitlines()) for version in version_folders(spark, table)]
    assert len(written[0]) > 12 and written[1] <= {"2018-03", "none"}
    # Items of late orders had no month before the first merge and have one before the second.
    assert "none" in written[1] and written[2] == {"2018-03"}
