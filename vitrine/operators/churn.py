"""Churn features, labels, a stratified split and standardisation.

The label depends only on the date of a customer's last delivered purchase, and
the features cover the same period with a random split, so model quality here
measures separation, not forecasting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import elapsed_days, money_mean, money_sum

FEATURES = (
    "avg_review_score",
    "avg_delivery_days",
    "total_spent",
    "total_orders",
    "avg_order_value",
    "late_delivery_rate",
    "max_installments",
    "unique_categories",
    "customer_lifespan_days",
)

AGGREGATE_COLUMNS = (
    "avg_review_score",
    "avg_delivery_days",
    "total_spent",
    "total_orders",
    "avg_order_value",
    "late_deliveries",
    "max_installments",
    "unique_categories",
    "first_order_date",
    "last_order_date",
)


def churn_input(fact: DataFrame, customers: DataFrame | None = None, key: str = "customer_id") -> DataFrame:
    """Delivered fact rows with a key; the person key is looked up from staging customers
    (matched rows only, repeated customer rows multiplying fact rows)."""
    rows = fact.where((F.col("order_status") == "delivered") & F.col("customer_id").isNotNull())
    if key != "customer_id":
        if customers is None:
            raise ValueError("a person key needs the staging customers")
        rows = rows.join(customers.select("customer_id", key), "customer_id", "inner")
    return rows.where(F.col(key).isNotNull())


def customer_aggregates(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per key: means, totals, distinct counts and first/last purchase over its rows.

    Categories are few, so a key's are kept as a set. With orders alone as a distinct count, rows
    are summed up by order before they are shuffled; a second one would triple them instead.
    """
    return rows.groupBy(key).agg(
        F.avg("review_score").alias("avg_review_score"),
        F.avg("actual_delivery_days").alias("avg_delivery_days"),
        money_sum(F.col("item_price")).alias("total_spent"),
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        money_mean(F.col("item_price")).alias("avg_order_value"),
        F.count_if(F.col("is_late_delivery")).cast("long").alias("late_deliveries"),
        F.max("payment_installments").cast("long").alias("max_installments"),
        F.size(F.collect_set("product_category")).cast("long").alias("unique_categories"),
        F.min("order_purchased_at").alias("first_order_date"),
        F.max("order_purchased_at").alias("last_order_date"),
    )


def churn_features(aggregates: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add recency (from the table-wide latest purchase), lifespan and late-delivery rate.

    The latest purchase is a scalar subquery: computed once and handed to every task,
    with no join.
    """
    reference = aggregates.select(F.max("last_order_date")).scalar()
    return aggregates.select(
        key,
        *AGGREGATE_COLUMNS,
        elapsed_days(F.col("last_order_date"), reference).alias("days_since_last_order"),
        elapsed_days(F.col("first_order_date"), F.col("last_order_date")).alias("customer_lifespan_days"),
        F.try_divide(F.col("late_deliveries").cast("double"), F.col("total_orders")).alias("late_delivery_rate"),
    )


def churn_labels(features: DataFrame, days: int = 180) -> DataFrame:
    """is_churned = 1 when the last purchase is more than ``days`` before the latest one."""
    return features.withColumn(
        "is_churned", F.when(F.col("days_since_last_order") > days, 1).otherwise(0).cast("int")
    )


def churn_summary(labelled: DataFrame) -> DataFrame:
    y = F.col("is_churned")
    counts = labelled.agg(
        F.count_if(y == 1).cast("long").alias("churned"),
        F.count_if(y == 0).cast("long").alias("active"),
    )
    return counts.select(
        "churned",
        "active",
        F.try_divide(F.col("churned") * 100.0, F.col("churned") + F.col("active")).alias("churn_rate_pct"),
    )


def feature_matrix(labelled: DataFrame, key: str = "customer_id", features: Sequence[str] = FEATURES) -> DataFrame:
    """The model features as doubles with NULL as 0, plus the label. Recency is not a feature."""
    return labelled.select(
        key,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
        "is_churned",
    )


# Rows are ranked by a seeded hash; its top bits cut the hash range into ordered buckets.
_BUCKET_SHIFT = 54  # 2^(64 - 54) = 1024 buckets


def stratified_split(
    df: DataFrame,
    label: str = "is_churned",
    key: str = "customer_id",
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Mark exactly round(test_size x m) rows of each class of size m as test (halves up).

    Test rows are those with the smallest seeded hash of the key, so the set depends
    only on the seed and the data, never on partitioning. Ranks are computed in two
    levels: a row number inside each (class, hash bucket) plus the number of rows of
    that class in lower buckets, taken from a table of at most classes x 1024 rows.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.select(key, label, h.alias("_h")).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    class_order = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        label,
        "_b",
        F.coalesce(F.sum("_n").over(class_order), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(label)).alias("_m"),
    )
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    ranked = hashed.join(F.broadcast(offsets), [label, "_b"], "inner").withColumn(
        "_rank", F.col("_offset") + within
    )
    n_test = F.floor(F.col("_m") * F.lit(test_size) + F.lit(0.5))
    return ranked.select(key, F.col(label).cast("int").alias(label), (F.col("_rank") <= n_test).alias("is_test"))


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over training rows (zero or undefined
    deviation becomes 1). One aggregation; only 2 x features numbers reach the driver."""
    row = train.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in features],
    ).first()
    params = {}
    for c in features:
        mean = row[f"mean_{c}"]
        std = row[f"std_{c}"]
        params[c] = (0.0 if mean is None else float(mean), 1.0 if not std else float(std))
    return params


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], keep: Sequence[str]) -> DataFrame:
    return df.select(
        *keep, *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{c}_scaled") for c, (m, s) in params.items()]
    )


def standard_scale(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    train_flag: str = "is_test",
    key: str = "customer_id",
) -> DataFrame:
    """(x - mean) / population deviation, both fitted on training rows only; zero deviation -> 1."""
    params = fit_scaler(df.where(~F.col(train_flag)), features)
    return apply_scaler(df, params, (key, train_flag, "is_churned"))
