import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from vitrine.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="vitrine-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vitrine-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def raw_frame(spark, name, text):
    """Raw table from CSV-like text: a header naming some columns, then rows; omitted
    columns and empty fields are NULL."""
    schema = RAW_SCHEMAS[name]
    lines = [line for line in text.strip().splitlines()]
    header = lines[0].split(",")
    rows = []
    for line in lines[1:]:
        values = dict(zip(header, line.split(",")))
        row = []
        for f in schema.fields:
            v = values.get(f.name, "")
            if v == "":
                row.append(None)
            elif f.dataType.typeName() == "long":
                row.append(int(v))
            elif f.dataType.typeName() == "double":
                row.append(float(v))
            else:
                row.append(v)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)
