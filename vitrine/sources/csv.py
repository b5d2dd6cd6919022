"""CSV exchange: headed, quoted files written by Spark and read back by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, StructField, StructType, TimestampNTZType

from vitrine.sources.raw import normalize_nulls

_CORRUPT = "_corrupt_record"

# Options shared by writer and reader so values survive the round trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def with_upper_header(df: DataFrame) -> DataFrame:
    """Same rows with upper-case column names, for tools that expect them."""
    return df.toDF(*[c.upper() for c in df.columns])


def csv_writer_options() -> dict[str, str]:
    return dict(CSV_OPTIONS)


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read CSV by column position (the header line is skipped, not matched) with a schema.

    Returns (good, rejected). Every field is read as text first; null tokens become
    NULL; a line is rejected when its field count differs from the schema or a
    non-NULL numeric, boolean or date field does not parse. Rejected lines keep their
    raw text. ``multi_line`` honours quoted line breaks but makes each file one split,
    so keep it for tables with free text.
    """
    text_schema = StructType(
        [StructField(f.name, StringType(), True) for f in schema.fields] + [StructField(_CORRUPT, StringType(), True)]
    )
    reader = spark.read.schema(text_schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
    reader = reader.option("columnNameOfCorruptRecord", _CORRUPT).option("enforceSchema", "true")
    parsed = reader.option("multiLine", "true" if multi_line else "false").csv(path)
    texts = normalize_nulls(parsed)

    def typed(f: StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            return c
        return c.try_cast(f.dataType)

    def bad(f: StructField):
        if isinstance(f.dataType, (NumericType, BooleanType, DateType, TimestampNTZType)):
            return F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        return F.lit(False)

    bad_any = F.lit(False)
    for f in schema.fields:
        bad_any = bad_any | bad(f)
    flagged = texts.withColumn("_rejected", F.col(_CORRUPT).isNotNull() | bad_any)
    good = flagged.where(~F.col("_rejected")).select(*[typed(f).alias(f.name) for f in schema.fields])
    rejected = flagged.where(F.col("_rejected")).select(
        F.coalesce(F.col(_CORRUPT), F.concat_ws(",", *[F.col(f.name) for f in schema.fields])).alias("line")
    )
    return good, rejected
