"""Raw extracts: one Parquet file or folder per table under a source folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.text import NULL_TOKENS, null_tokens_to_null
from vitrine.sources.schemas import MODEL_TABLES, RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def normalize_nulls(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn exact-match null tokens in every text column into NULL; other columns pass through."""
    texts = set(text_columns(df))
    return df.select(
        *[null_tokens_to_null(F.col(c), tokens).alias(c) if c in texts else F.col(c) for c in df.columns]
    )


def null_token_metrics(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> list:
    """Aggregates ``rows`` and ``null_tokens`` (text cells holding a null token) over ``df``."""
    token_cells = [F.count_if(F.col(c).isin(*tokens)) for c in text_columns(df)]
    total = sum(token_cells[1:], token_cells[0]) if token_cells else F.lit(0)
    return [F.count(F.lit(1)).alias("rows"), total.cast("long").alias("null_tokens")]


def count_null_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One row: rows and text cells holding a null token, in a single pass."""
    return df.agg(*null_token_metrics(df, tokens))


def read_raw_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract as stored, columns in the raw schema's order and types.

    The declared schema spares the planner from reading file footers to infer one.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract with null tokens already turned into NULL."""
    return normalize_nulls(read_raw_extract(spark, source_dir, name))


def read_raw_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str] = MODEL_TABLES
) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in names}
