"""Raw layer -> typed staging tables.

Inputs are raw tables whose null tokens are already NULL (see
``vitrine.sources.raw.read_raw``). Each cleanup is a single projection with a
key filter, so it runs map-side with no shuffle; only the product cleanup joins
the small category translation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import (
    calendar_days,
    late_flag,
    parse_timestamp,
    sentiment,
    title_case,
    upper_case,
)


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Typed orders with parsed times, calendar-day delivery counts and a late flag."""
    parsed = raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        parse_timestamp(F.col("order_purchase_timestamp")).alias("order_purchased_at"),
        parse_timestamp(F.col("order_approved_at")).alias("order_approved_at"),
        parse_timestamp(F.col("order_delivered_carrier_date")).alias("delivered_to_carrier_at"),
        parse_timestamp(F.col("order_delivered_customer_date")).alias("delivered_to_customer_at"),
        parse_timestamp(F.col("order_estimated_delivery_date")).alias("estimated_delivery_at"),
    )
    return parsed.select(
        "*",
        calendar_days(F.col("order_purchased_at"), F.col("delivered_to_customer_at")).alias(
            "actual_delivery_days"
        ),
        calendar_days(F.col("order_purchased_at"), F.col("estimated_delivery_at")).alias(
            "estimated_delivery_days"
        ),
        late_flag(F.col("delivered_to_customer_at"), F.col("estimated_delivery_at")).alias(
            "is_late_delivery"
        ),
    )


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    """Typed items with a parsed shipping limit and price + freight."""
    return raw_items.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("order_item_id").cast("long").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_timestamp(F.col("shipping_limit_date")).alias("shipping_limit_at"),
        F.col("price").cast("double").alias("item_price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        (F.col("price").cast("double") + F.col("freight_value").cast("double")).alias("total_item_value"),
    )


def stage_order_payments(raw_payments: DataFrame) -> DataFrame:
    """Typed payments; payment type text is kept exactly."""
    return raw_payments.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("payment_sequential").cast("long").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("long").alias("payment_installments"),
        F.col("payment_value").cast("double").alias("payment_value"),
    )


def stage_order_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Typed reviews with parsed times and a sentiment label (NULL score is negative)."""
    score = F.col("review_score").cast("long")
    return raw_reviews.where(F.col("review_id").isNotNull()).select(
        "review_id",
        "order_id",
        score.alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        parse_timestamp(F.col("review_creation_date")).alias("review_created_at"),
        parse_timestamp(F.col("review_answer_timestamp")).alias("review_answered_at"),
        sentiment(score).alias("sentiment"),
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with title-cased city and upper-case state."""
    return raw_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        title_case(F.col("customer_city")).alias("city"),
        upper_case(F.col("customer_state")).alias("state"),
    )


def stage_products(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with an English category (else the original, else 'unknown') and a volume."""
    english = translation.select(
        "product_category_name", "product_category_name_english"
    ).where(F.col("product_category_name").isNotNull())
    # The translation is a small lookup; the planner broadcasts it when its measured size allows.
    joined = raw_products.where(F.col("product_id").isNotNull()).join(
        english, "product_category_name", "left"
    )
    length, height, width = (F.col(c).cast("double") for c in ("product_length_cm", "product_height_cm", "product_width_cm"))
    return joined.select(
        "product_id",
        F.coalesce(
            F.col("product_category_name_english"), F.col("product_category_name"), F.lit("unknown")
        ).alias("category_english"),
        F.col("product_name_length").cast("long").alias("product_name_length"),
        F.col("product_description_length").cast("long").alias("product_description_length"),
        F.col("product_photos_qty").cast("long").alias("product_photos_qty"),
        F.col("product_weight_g").cast("double").alias("weight_g"),
        length.alias("length_cm"),
        height.alias("height_cm"),
        width.alias("width_cm"),
        (length * height * width).alias("volume_cm3"),
    )


def stage_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with title-cased city and upper-case state; junk city text only changes case."""
    return raw_sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code"),
        title_case(F.col("seller_city")).alias("city"),
        upper_case(F.col("seller_state")).alias("state"),
    )


STAGING_TABLES = (
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
    "stg_customers",
    "stg_products",
    "stg_sellers",
)


def build_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven staging tables from the raw tables (keyed by raw table name)."""
    return {
        "stg_orders": stage_orders(raw["shop_orders"]),
        "stg_order_items": stage_order_items(raw["order_items"]),
        "stg_order_payments": stage_order_payments(raw["order_payments"]),
        "stg_order_reviews": stage_order_reviews(raw["order_reviews"]),
        "stg_customers": stage_customers(raw["shop_customers"]),
        "stg_products": stage_products(raw["products"], raw["category_translation"]),
        "stg_sellers": stage_sellers(raw["sellers"]),
    }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts, registered as views under their
# table names. Used by the tests to check the Spark operators.
# ---------------------------------------------------------------------------


def _tok(c: str) -> str:
    """DuckDB: exact-match null tokens to NULL."""
    return f"CASE WHEN {c} IN ('NULL', 'null', '') THEN NULL ELSE {c} END"


def _ts(c: str) -> str:
    """DuckDB: strict timestamp parse of a raw text column."""
    t = _tok(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END"
    )


def _title(c: str) -> str:
    """DuckDB: lower-case, then upper-case each character after whitespace or punctuation other than an apostrophe."""
    t = f"lower({_tok(c)})"
    return (
        f"array_to_string(list_transform(range(1, length({t}) + 1), lambda i: CASE WHEN i = 1 OR "
        f"(regexp_matches(substr({t}, i - 1, 1), '[[:space:][:punct:]]') AND substr({t}, i - 1, 1) <> '''') "
        f"THEN upper(substr({t}, i, 1)) ELSE substr({t}, i, 1) END), '')"
    )


STG_ORDERS_SQL = f"""
SELECT *,
  date_diff('day', CAST(order_purchased_at AS DATE), CAST(delivered_to_customer_at AS DATE)) AS actual_delivery_days,
  date_diff('day', CAST(order_purchased_at AS DATE), CAST(estimated_delivery_at AS DATE)) AS estimated_delivery_days,
  COALESCE(delivered_to_customer_at > estimated_delivery_at, FALSE) AS is_late_delivery
FROM (
  SELECT {_tok('order_id')} AS order_id, {_tok('customer_id')} AS customer_id,
    {_tok('order_status')} AS order_status,
    {_ts('order_purchase_timestamp')} AS order_purchased_at,
    {_ts('order_approved_at')} AS order_approved_at,
    {_ts('order_delivered_carrier_date')} AS delivered_to_carrier_at,
    {_ts('order_delivered_customer_date')} AS delivered_to_customer_at,
    {_ts('order_estimated_delivery_date')} AS estimated_delivery_at
  FROM shop_orders
) o
WHERE order_id IS NOT NULL
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT {_tok('order_id')} AS order_id, order_item_id, {_tok('product_id')} AS product_id,
  {_tok('seller_id')} AS seller_id, {_ts('shipping_limit_date')} AS shipping_limit_at,
  price AS item_price, freight_value, price + freight_value AS total_item_value
FROM order_items
WHERE {_tok('order_id')} IS NOT NULL
"""

STG_ORDER_PAYMENTS_SQL = f"""
SELECT {_tok('order_id')} AS order_id, payment_sequential, {_tok('payment_type')} AS payment_type,
  payment_installments, payment_value
FROM order_payments
WHERE {_tok('order_id')} IS NOT NULL
"""

STG_ORDER_REVIEWS_SQL = f"""
SELECT {_tok('review_id')} AS review_id, {_tok('order_id')} AS order_id, review_score,
  {_tok('review_comment_title')} AS review_comment_title,
  {_tok('review_comment_message')} AS review_comment_message,
  {_ts('review_creation_date')} AS review_created_at,
  {_ts('review_answer_timestamp')} AS review_answered_at,
  CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
FROM order_reviews
WHERE {_tok('review_id')} IS NOT NULL
"""

STG_CUSTOMERS_SQL = f"""
SELECT {_tok('customer_id')} AS customer_id, {_tok('customer_unique_id')} AS customer_unique_id,
  {_tok('customer_zip_code_prefix')} AS zip_code, {_title('customer_city')} AS city,
  upper({_tok('customer_state')}) AS state
FROM shop_customers
WHERE {_tok('customer_id')} IS NOT NULL
"""

STG_PRODUCTS_SQL = f"""
SELECT p.pid AS product_id,
  COALESCE(t.english, p.category, 'unknown') AS category_english,
  p.product_name_length, p.product_description_length, p.product_photos_qty,
  p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
  p.product_height_cm AS height_cm, p.product_width_cm AS width_cm,
  p.product_length_cm * p.product_height_cm * p.product_width_cm AS volume_cm3
FROM (SELECT *, {_tok('product_category_name')} AS category, {_tok('product_id')} AS pid FROM products) p
LEFT JOIN (
  SELECT {_tok('product_category_name')} AS name, {_tok('product_category_name_english')} AS english
  FROM category_translation
) t ON p.category = t.name
WHERE p.pid IS NOT NULL
"""

STG_SELLERS_SQL = f"""
SELECT {_tok('seller_id')} AS seller_id, {_tok('seller_zip_code_prefix')} AS zip_code,
  {_title('seller_city')} AS city, upper({_tok('seller_state')}) AS state
FROM sellers
WHERE {_tok('seller_id')} IS NOT NULL
"""

# Common table expressions that rebuild the staging layer inside one DuckDB query.
STAGING_CTES_SQL = (
    f"stg_orders AS ({STG_ORDERS_SQL}),\n"
    f"stg_order_items AS ({STG_ORDER_ITEMS_SQL}),\n"
    f"stg_order_payments AS ({STG_ORDER_PAYMENTS_SQL}),\n"
    f"stg_order_reviews AS ({STG_ORDER_REVIEWS_SQL}),\n"
    f"stg_customers AS ({STG_CUSTOMERS_SQL}),\n"
    f"stg_products AS ({STG_PRODUCTS_SQL}),\n"
    f"stg_sellers AS ({STG_SELLERS_SQL})"
)
