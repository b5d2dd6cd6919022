import os
import tempfile

import pytest

from vitrine.operators.marts import monthly_kpis
from vitrine.plans import warehouse
from vitrine.sources.csv import read_csv_by_position
from vitrine.sources.exports import current_export, export_history, publish_export, read_export, write_export
from vitrine.sources.store import Warehouse


def multiset(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-"))
    report = warehouse.run_warehouse_refresh(spark, os.path.join(data_root, "odd"), wh).collect()
    return wh, report


def test_refresh_reports_every_layer(refreshed):
    wh, report = refreshed
    layers = {(r["layer"], r["table_name"]): r["rows"] for r in report}
    assert len([k for k in layers if k[0] == "raw"]) == 9
    assert len([k for k in layers if k[0] == "staging"]) == 7
    assert layers[("analytics", "fact_order_items")] == wh.read("analytics", "fact_order_items").count()


def test_kpis_read_the_stored_fact(refreshed):
    wh, _ = refreshed
    assert multiset(wh.read("analytics", "monthly_kpis").collect()) == multiset(
        monthly_kpis(wh.read("analytics", "fact_order_items")).collect()
    )


def test_exports_read_back_as_the_marts(spark, refreshed):
    wh, _ = refreshed
    for name in warehouse.MART_TABLES:
        mart = wh.read("analytics", name)
        folder = current_export(wh, name)
        header = spark.read.text(folder).first()[0]
        assert header == ",".join(c.upper() for c in mart.columns)
        good, rejected = read_csv_by_position(spark, folder, mart.schema)
        assert rejected.count() == 0
        assert multiset(good.collect()) == multiset(mart.collect())
        assert multiset(read_export(wh, name, mart.schema).collect()) == multiset(mart.collect())


def test_an_unpublished_export_leaves_the_last_one_in_force(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-"))
    assert current_export(wh, "t") is None and export_history(wh, ["t"]).count() == 0
    for n in (3, 5):
        publish_export(wh, "t", write_export(wh, "t", spark.range(n))[0])
    write_export(wh, "t", spark.range(9))
    os.makedirs(wh.table_dir("exports", "t") + "/v99999999999999999999-stopped")
    assert read_export(wh, "t", spark.range(1).schema).count() == 5
    assert [(r.run, r.state, r.rows) for r in export_history(wh, ["t"]).orderBy("run").collect()] == [
        (1, "replaced", 3), (2, "current", 5), (3, "unfinished", None), (4, "unfinished", None)]


def test_rerun_after_stop_gives_one_clean_run(spark, data_root, refreshed):
    wh, first = refreshed
    # A stopped run leaves an uncommitted folder; the rerun's tables equal a clean run's.
    os.makedirs(wh.table_dir("staging", "stg_orders").replace("file:", "") + "/v99999999999999999999-stopped")
    again = warehouse.run_warehouse_refresh(spark, os.path.join(data_root, "odd"), wh).collect()
    assert multiset(again) == multiset(first)
