"""Monthly KPIs kept current while order items arrive as files; other tables read as they stand.

Two streams follow each other. The first joins each batch of items to the other tables once,
stores the joined rows and their sums per month. The second reads the joined rows and keeps the
orders and customers already seen in each month in Spark's state store, so only new ones are
counted. A refresh then adds up a few numbers per batch and month, however long the history is.
Late items simply update old months.

Each batch writes versioned, commit-on-success folders named by batch id, so a replayed batch
after a restart supersedes its earlier attempt instead of doubling it. The seen keys are state that
grows with the orders; ``spark.sql.streaming.stateStore.providerClass`` can keep it on disk in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import money, percent, round_half_away
from vitrine.operators.marts import delivered_rows, fact_order_items
from vitrine.operators.staging import stage_order_items
from vitrine.sources.raw import normalize_nulls
from vitrine.sources.schemas import RAW_SCHEMAS
from vitrine.sources.store import Warehouse, latest_committed_children


JOINED = ("order_month", "order_id", "customer_id", "item_price", "freight_value", "review_score", "is_late_delivery")


def _batch_name(batch_id: int) -> str:
    return f"batch_{batch_id:012d}"


def _batch_writer(spark: SparkSession, staging: dict[str, DataFrame], state: Warehouse):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        items = stage_order_items(normalize_nulls(batch))
        fact = fact_order_items(
            items,
            staging["stg_orders"],
            staging["stg_order_payments"],
            staging["stg_products"],
            staging["stg_order_reviews"],
            staging["stg_sellers"],
            staging["stg_customers"],
        )
        rows = delivered_rows(fact).where(F.col("order_month").isNotNull()).select(*JOINED)
        rows = state.write_table(rows, "joined", _batch_name(batch_id))
        partial = rows.groupBy("order_month").agg(
            F.sum(money(F.col("item_price"))).alias("price_sum"),
            F.count("item_price").alias("price_n"),
            F.sum(money(F.col("freight_value"))).alias("freight_sum"),
            F.sum("review_score").alias("review_sum"),
            F.count("review_score").alias("review_n"),
            F.count_if(F.col("is_late_delivery")).alias("late_n"),
        )
        state.write(partial, "partials", _batch_name(batch_id))

    return write_batch


def _count_new_keys(spark: SparkSession, state: Warehouse, checkpoint_dir: str) -> None:
    """Count the orders and customers of the joined rows that their month has not seen before.

    A joined batch may be stored twice after a restart; its keys are known the second time.
    """
    stored = latest_committed_children(spark, f"{state.root}/joined")
    if not stored:
        return
    joined = spark.readStream.schema(spark.read.parquet(stored[0]).schema).parquet(f"{state.root}/joined/*/*")
    keys = joined.select("order_month", F.explode(F.create_map(F.lit("order"), "order_id", F.lit("customer"), "customer_id")).alias("kind", "id"))

    def write_counts(new_keys: DataFrame, batch_id: int) -> None:
        counts = new_keys.groupBy("order_month").agg(
            F.count_if(F.col("kind") == "order").alias("new_orders"),
            F.count_if(F.col("kind") == "customer").alias("new_customers"),
        )
        state.write(counts, "new_keys", _batch_name(batch_id))

    query = (
        keys.where("id is not null").dropDuplicates()
        .writeStream.foreachBatch(write_counts)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def kpis_from_state(spark: SparkSession, state: Warehouse) -> DataFrame:
    """Add up the stored sums and key counts of all batches into the monthly KPI table."""
    def read(layer: str) -> DataFrame | None:
        paths = latest_committed_children(spark, f"{state.root}/{layer}")
        return spark.read.parquet(*paths) if paths else None

    partials, new_keys = read("partials"), read("new_keys")
    if partials is None or new_keys is None:
        return spark.createDataFrame([], "order_month date, total_orders bigint, unique_customers bigint, "
                                         "gross_merchandise_value double, avg_order_value double, "
                                         "total_freight_revenue double, avg_review_score double, "
                                         "late_deliveries bigint, total_delivered bigint, late_delivery_rate_pct double")
    sums = partials.groupBy("order_month").agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.sum("freight_sum").alias("freight_sum"),
        F.sum("review_sum").alias("review_sum"),
        F.sum("review_n").alias("review_n"),
        F.sum("late_n").alias("late_n"),
    )
    keys = new_keys.groupBy("order_month").agg(F.sum("new_orders").alias("total_orders"), F.sum("new_customers").alias("unique_customers"))
    merged = sums.join(keys, "order_month", "left")
    total = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    return merged.select(
        "order_month",
        total.alias("total_orders"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
        F.col("price_sum").cast("double").alias("gross_merchandise_value"),
        F.try_divide(F.col("price_sum").cast("double"), F.col("price_n")).alias("avg_order_value"),
        F.col("freight_sum").cast("double").alias("total_freight_revenue"),
        round_half_away(F.try_divide(F.col("review_sum").cast("double"), F.col("review_n")), 2).alias("avg_review_score"),
        F.col("late_n").cast("long").alias("late_deliveries"),
        total.alias("total_delivered"),
        percent(F.col("late_n"), total).alias("late_delivery_rate_pct"),
    ).orderBy("order_month")


def stream_monthly_kpis(
    spark: SparkSession,
    items_landing_dir: str,
    staging: dict[str, DataFrame],
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Process every item file landed so far, then return the current monthly KPIs."""
    state = Warehouse(spark, state_dir)
    items = (
        spark.readStream.schema(RAW_SCHEMAS["order_items"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(items_landing_dir)
    )
    query = (
        items.writeStream.foreachBatch(_batch_writer(spark, staging, state))
        .option("checkpointLocation", f"{checkpoint_dir}/items")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _count_new_keys(spark, state, f"{checkpoint_dir}/keys")
    return kpis_from_state(spark, state)
