"""Exploration of the fact table: shape, missing values, frequencies, statistics and revenue.

Nearly every operator is one aggregation (partial aggregation map-side, a small final
merge); results are a handful of rows. Exact ranks come from running totals over ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from vitrine.functions import money, money_sum, round_half_even
from vitrine.operators.marts import FACT_CTES_SQL
from vitrine.operators.ordering import running_totals

DESCRIBED_MEASURES = ("item_price", "freight_value", "review_score", "actual_delivery_days")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(len(df.columns)).cast("long").alias("n_columns"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column with missing values: count of NULL (or NaN for floating columns)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}

    def missing(c: str):
        col = F.col(c)
        return col.isNull() | F.isnan(col) if c in floating else col.isNull()

    counts = df.agg(*[F.count_if(missing(c)).cast("long").alias(c) for c in df.columns])
    long_form = counts.unpivot([], list(df.columns), "column_name", "n_missing")
    return long_form.where(F.col("n_missing") > 0)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value, largest first, then by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy(F.desc("n"), F.asc("value"))
    )


def describe(df: DataFrame, columns: Sequence[str] = DESCRIBED_MEASURES, digits: int = 2) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and max per column.

    The rows are read once and reduced to a count per distinct value. The quartiles are exact:
    running totals of these counts tell which value holds each rank, and they are worked out over
    many tasks, so a column of distinct values needs no task that holds them all.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(values)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counts = running_totals(counts, ["value"], {"before": "n"}, ["column_name"])
    # One row per column.
    x, n = F.col("value"), F.col("n")
    whole = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.try_divide(F.sum(money(x) * n.cast("decimal(18,0)")).cast("double"), F.sum("n")).alias("mean"))
    ranks = counts.join(F.broadcast(whole), "column_name")

    def at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("before") <= rank, x))

    def quantile(share: float) -> Column:
        place = (F.col("count") - 1) * F.lit(share)
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    apart = F.sum(n * F.pow(x - F.col("mean"), 2))
    found = ranks.groupBy("column_name", "count", "mean").agg(
        F.sqrt(F.try_divide(apart, F.nullif(F.col("count") - 1, F.lit(0)))).alias("std"),
        F.min(x).alias("min"), quantile(0.25).alias("q25"), quantile(0.5).alias("median"), quantile(0.75).alias("q75"), F.max(x).alias("max"))
    names = F.array(*[F.lit(c) for c in columns])
    all_columns = df.sparkSession.range(1).select(F.posexplode(names).alias("place", "column_name"))
    rounded = [round_half_even(F.col(c), digits).alias(c) for c in ("mean", "std", "min", "q25", "median", "q75", "max")]
    return all_columns.join(found, "column_name", "left").orderBy("place").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), *rounded)


def category_revenue(fact: DataFrame) -> DataFrame:
    """Sum of item price per non-NULL product category (0 when all prices are NULL), largest first."""
    return (
        fact.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.coalesce(money_sum(F.col("item_price")), F.lit(0.0)).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("product_category"))
    )


def top_k(df: DataFrame, by: str, name: str, k: int = 10) -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``name``, ranked 1..k.

    Planned as a per-partition top-k and a merge of at most k rows per partition.
    """
    ordered = df.orderBy(F.desc(by), F.asc(name)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(by), F.asc(name)))
    return ordered.select(rank.cast("int").alias("rank"), *df.columns)


def top_revenue_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(category_revenue(fact), "revenue", "product_category", k)
    return top.select("rank", "product_category", round_half_even(F.col("revenue"), 2).alias("revenue"))


def late_delivery_rate(fact: DataFrame) -> DataFrame:
    """Percentage of rows with a late flag that are late (rows, not orders)."""
    flag = F.col("is_late_delivery")
    return fact.agg(
        F.try_divide(F.count_if(flag) * 100.0, F.count(flag)).alias("late_rate_pct")
    )


def review_score_by_lateness(fact: DataFrame) -> DataFrame:
    """Mean review score of late and on-time rows, rounded half to even to 2 decimals."""
    return (
        fact.where(F.col("is_late_delivery").isNotNull())
        .groupBy("is_late_delivery")
        .agg(round_half_even(F.avg("review_score"), 2).alias("avg_review_score"))
        .orderBy("is_late_delivery")
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Item revenue per purchase month, all statuses, rounded half to even to 2 decimals."""
    return (
        fact.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(round_half_even(F.coalesce(money_sum(F.col("item_price")), F.lit(0.0)), 2).alias("revenue"))
        .orderBy("order_month")
    )


def slowest_categories(fact: DataFrame, k: int = 3) -> DataFrame:
    """Categories of delivered rows with the largest mean delivery days, ranked 1..k."""
    days = F.col("actual_delivery_days")
    per_category = (
        fact.where((F.col("order_status") == "delivered") & F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.avg(days).alias("avg_delivery_days"), F.count(days).cast("long").alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )
    return top_k(per_category, "avg_delivery_days", "product_category", k)


def capped_extract(fact: DataFrame, n: int = 50_000, key: Sequence[str] = ("order_id", "order_item_id")) -> DataFrame:
    """The first n rows under a total order (key columns, then every other column, NULLs first).

    The cap is the feature: a repeatable extract for exploration and export. Running totals
    of the rows per first key tell which key holds the n-th row, so only rows up to that
    key are sorted: n, and at most those of one more key.
    """
    rest = [c for c in fact.columns if c not in key]
    order = [F.col(c).asc_nulls_first() for c in (*key, *rest)]
    first = key[0]
    sizes = fact.groupBy(first).agg(F.count("*").alias("n"))
    wanted = running_totals(sizes, [first], {"before": "n"}).where(F.col("before") < n)
    last = wanted.agg(F.max(first)).first()[0]
    reached = F.col(first).isNull() if last is None else F.col(first).isNull() | (F.col(first) <= F.lit(last))
    return fact.where(reached).orderBy(*order).limit(n)


def average_order_value(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Headline average order value over delivered orders with a purchase time.

    Each order counts once: order value is the sum of its item prices (and, separately,
    prices plus freight), so neither second reviews nor later payments inflate it.
    ``avg_item_price`` is the per-row mean that the monthly KPIs report.
    """
    delivered = (
        orders.where((F.col("order_status") == "delivered") & F.col("order_purchased_at").isNotNull())
        .select("order_id")
        .distinct()
    )
    per_order = (
        items.join(delivered, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("item_price").cast("decimal(28,6)")).alias("order_value"),
            F.sum(F.col("total_item_value").cast("decimal(28,6)")).alias("order_total"),
            F.sum(F.col("item_price").cast("decimal(28,6)")).alias("price_sum"),
            F.count("item_price").alias("priced_items"),
        )
    )
    return per_order.agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
        F.avg(F.col("order_total").cast("double")).alias("avg_order_value_with_freight"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("priced_items")).alias("avg_item_price"),
    )


def order_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders reaching each stage: purchased, approved, handed to carrier, delivered.

    An order reaches a stage only if it reached all earlier ones, so no share exceeds 100.

    Orders are first reduced to one row each (a shuffle on ``order_id``), then the stage
    flags are summed in one global aggregation, avoiding one distinct count per stage.
    """
    times = {"purchased": "order_purchased_at", "approved": "order_approved_at", "shipped": "delivered_to_carrier_at", "delivered": "delivered_to_customer_at"}
    reached, flags = F.lit(True), []
    for stage, time in times.items():
        reached = reached & F.col(time).isNotNull()
        flags.append(F.max(reached.cast("int")).alias(stage))
    per_order = orders.groupBy("order_id").agg(*flags)
    totals = per_order.agg(
        *[F.sum(c).cast("long").alias(c) for c in ("purchased", "approved", "shipped", "delivered")]
    )
    stages = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("purchased").alias("stage"), F.col("purchased").alias("orders"), F.col("purchased").alias("prev")),
        F.struct(F.lit(2).alias("step"), F.lit("approved").alias("stage"), F.col("approved").alias("orders"), F.col("purchased").alias("prev")),
        F.struct(F.lit(3).alias("step"), F.lit("handed_to_carrier").alias("stage"), F.col("shipped").alias("orders"), F.col("approved").alias("prev")),
        F.struct(F.lit(4).alias("step"), F.lit("delivered").alias("stage"), F.col("delivered").alias("orders"), F.col("shipped").alias("prev")),
    )
    return totals.select(F.col("purchased").alias("base"), F.inline(stages)).select(
        F.col("step").cast("int").alias("step"),
        "stage",
        "orders",
        F.try_divide(F.col("orders") * 100.0, F.col("base")).alias("pct_of_purchased"),
        F.try_divide(F.col("orders") * 100.0, F.col("prev")).alias("pct_of_previous_stage"),
    ).orderBy("step")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts; ``dated`` holds fact rows with a
# purchase time.
# ---------------------------------------------------------------------------

_DATED = FACT_CTES_SQL.rstrip() + ",\ndated AS (SELECT * FROM fact WHERE order_purchased_at IS NOT NULL)\n"

FACT_TABLE_SHAPE_SQL = _DATED + "SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(31 AS BIGINT) AS n_columns FROM dated"

ORDER_STATUS_COUNTS_SQL = _DATED + """
SELECT order_status AS value, CAST(COUNT(*) AS BIGINT) AS n FROM dated
WHERE order_status IS NOT NULL GROUP BY 1 ORDER BY n DESC, value
"""

PAYMENT_TYPE_COUNTS_SQL = _DATED + """
SELECT payment_type AS value, CAST(COUNT(*) AS BIGINT) AS n FROM dated
WHERE payment_type IS NOT NULL GROUP BY 1 ORDER BY n DESC, value
"""

SENTIMENT_COUNTS_SQL = _DATED + """
SELECT sentiment AS value, CAST(COUNT(*) AS BIGINT) AS n FROM dated
WHERE sentiment IS NOT NULL GROUP BY 1 ORDER BY n DESC, value
"""

CATEGORY_REVENUE_SQL = _DATED + """
SELECT product_category, COALESCE(CAST(SUM(CAST(item_price AS DECIMAL(28,6))) AS DOUBLE), 0.0) AS revenue
FROM dated WHERE product_category IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, product_category
"""

TOP_REVENUE_CATEGORIES_SQL = _DATED + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category) AS INTEGER) AS rank,
  product_category, round_even(revenue * 100, 0) / 100 AS revenue
FROM (
  SELECT product_category, COALESCE(CAST(SUM(CAST(item_price AS DECIMAL(28,6))) AS DOUBLE), 0.0) AS revenue
  FROM dated WHERE product_category IS NOT NULL GROUP BY 1
) ORDER BY rank LIMIT 10
"""

LATE_DELIVERY_RATE_SQL = _DATED + """
SELECT COUNT(*) FILTER (WHERE is_late_delivery) * 100.0 / NULLIF(COUNT(is_late_delivery), 0) AS late_rate_pct FROM dated
"""

REVIEW_SCORE_BY_LATENESS_SQL = _DATED + """
SELECT is_late_delivery, round_even(AVG(review_score) * 100, 0) / 100 AS avg_review_score
FROM dated WHERE is_late_delivery IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_SQL = _DATED + """
SELECT order_month, round_even(COALESCE(CAST(SUM(CAST(item_price AS DECIMAL(28,6))) AS DOUBLE), 0.0) * 100, 0) / 100 AS revenue
FROM dated GROUP BY 1 ORDER BY 1
"""

SLOWEST_CATEGORIES_SQL = _DATED + """
SELECT CAST(row_number() OVER (ORDER BY avg_delivery_days DESC, product_category) AS INTEGER) AS rank,
  product_category, avg_delivery_days, n_rows
FROM (
  SELECT product_category, AVG(actual_delivery_days) AS avg_delivery_days,
    CAST(COUNT(actual_delivery_days) AS BIGINT) AS n_rows
  FROM dated WHERE order_status = 'delivered' AND product_category IS NOT NULL GROUP BY 1
) WHERE n_rows > 0 ORDER BY rank LIMIT 3
"""
