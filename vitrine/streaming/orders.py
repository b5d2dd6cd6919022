"""Staging orders kept current from a folder where raw order files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.staging import stage_orders
from vitrine.sources.raw import normalize_nulls
from vitrine.sources.schemas import RAW_SCHEMAS


def start_orders_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Stage raw order files as they land and append them to a Parquet sink.

    Cleaning is row by row, so a late row is staged whenever it arrives and no state
    or watermark is needed. The checkpoint records which files each micro-batch took
    and the file sink commits each batch atomically, so a stopped stream restarted
    with the same checkpoint resumes without losing or repeating rows.
    """
    raw = (
        spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    staged = stage_orders(normalize_nulls(raw))
    writer = (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)


def stream_orders_to_staging(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Process every file that has landed so far, then return the staged orders in the sink."""
    query = start_orders_stream(spark, landing_dir, sink_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(sink_dir)
