import os
import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.sources.csv import csv_writer_options, read_csv_by_position, with_upper_header
from vitrine.sources.store import Warehouse, committed_versions

# Made-up CSV with malformed lines, for the loader test.
DIRTY = 'A,B,C\n1,NULL,1\n2,null,null\n3,"",3\n4,"x ""q""\ny",4\n5,z,bad\n6,z\n7,z,7,extra\n8,,8\n'


def test_dirty_csv_by_position(spark):
    folder = tempfile.mkdtemp(prefix="vitrine-csv-")
    path = os.path.join(folder, "dirty.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(DIRTY)
    schema = StructType([StructField("a", LongType()), StructField("b", StringType()), StructField("c", LongType())])
    good, rejected = read_csv_by_position(spark, path, schema)
    rows = {r["a"]: (r["b"], r["c"]) for r in good.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 8]
    assert rows[1] == (None, 1) and rows[2] == (None, None) and rows[3] == (None, 3) and rows[8] == (None, 8)
    assert rows[4] == ('x "q"\ny', 4)
    assert rejected.count() == 3


def test_csv_round_trip_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="vitrine-csv-")
    # Made-up review texts with quotes, commas, line breaks, emoji and padding.
    texts = ['said "ok",\r\nthanks', "ótimo 👍", "  padded  ", "a,b", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, msg string")
    df.write.options(**csv_writer_options()).csv(folder + "/out")
    schema = StructType([StructField("id", LongType()), StructField("msg", StringType())])
    good, rejected = read_csv_by_position(spark, folder + "/out", schema)
    assert sorted((r["id"], r["msg"]) for r in good.collect()) == sorted(enumerate(texts))
    assert rejected.count() == 0
    assert with_upper_header(df).columns == ["ID", "MSG"]


def test_versioned_store_never_overwrites(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="vitrine-wh-"))
    wh.write_table(spark.range(3), "raw", "t")
    first = wh.current("raw", "t")
    wh.write_table(spark.range(5), "raw", "t")
    assert wh.read("raw", "t").count() == 5
    assert first in committed_versions(spark, wh.table_dir("raw", "t"))
    # A folder without the commit marker (a stopped write) is ignored by readers.
    os.makedirs(wh.table_dir("raw", "t").replace("file:", "") + "/v99999999999999999999-partial")
    assert wh.read("raw", "t").count() == 5
