"""Timestamp cells that hold text but do not parse, kept apart for inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import is_valid_timestamp_text

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIMESTAMPS = ("review_creation_date", "review_answer_timestamp")


def bad_timestamp_cells(raw: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, timestamp column) whose non-NULL text is not a valid timestamp.

    A single scan unpivots the timestamp columns of each row, then filters.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    return (
        raw.select(F.col(key).alias("row_key"), F.inline(cells))
        .where(F.col("raw_value").isNotNull() & ~is_valid_timestamp_text(F.col("raw_value")))
        .select(F.lit(table).alias("source_table"), "row_key", "column_name", "raw_value")
    )


def quarantine_timestamps(raw_orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    return bad_timestamp_cells(raw_orders, "shop_orders", "order_id", ORDER_TIMESTAMPS).unionByName(
        bad_timestamp_cells(raw_reviews, "order_reviews", "review_id", REVIEW_TIMESTAMPS)
    )
