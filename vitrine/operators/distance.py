"""Delivery time, lateness and freight by the distance between seller and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.marts import FACT_CTES_SQL, delivered_rows

EARTH_RADIUS_KM = 6371.0
ITEM_COLUMNS = ("order_id", "order_item_id", "seller_id", "customer_id", "actual_delivery_days", "is_late_delivery", "freight_value")


def zip_points(geolocation: DataFrame) -> DataFrame:
    """Point of each zip prefix: the mean of its distinct (latitude, longitude) pairs."""
    pairs = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    ).distinct()
    return pairs.groupBy("zip_code").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance (haversine) in kilometres between points in degrees."""
    north = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    east = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(north + east)))


def delivery_by_distance(
    fact: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame, band_km: int = 100
) -> DataFrame:
    """One row per distance band: delivered items, mean delivery days, late share (%) and mean freight.

    An item counts once, however many reviews its order has. Items whose seller or
    customer has no point fall under a NULL band, so items add up to all delivered ones.
    Points are looked up on the seller and customer tables, before these meet the items.
    """
    items = delivered_rows(fact).select(*ITEM_COLUMNS).distinct()
    points = zip_points(geolocation)

    def placed(table: DataFrame, key: str, side: str) -> DataFrame:
        places = table.select(key, "zip_code").distinct().join(points, "zip_code", "left")
        return places.select(key, F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))

    joined = items.join(placed(sellers, "seller_id", "from"), "seller_id", "left").join(
        placed(customers, "customer_id", "to"), "customer_id", "left"
    )
    distance = great_circle_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    # least() skips NULLs, so a missing point is checked for on its own.
    known = F.col("from_lat").isNotNull() & F.col("to_lat").isNotNull()
    band = F.when(known, F.floor(distance / band_km) * band_km).cast("long")
    return (
        joined.groupBy(band.alias("band_km"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("items"),
            F.avg("actual_delivery_days").alias("avg_delivery_days"),
            (F.count_if(F.col("is_late_delivery")) * 100.0 / F.count(F.lit(1))).cast("double").alias("late_rate_pct"),
            F.avg("freight_value").alias("avg_freight"),
        )
        .orderBy(F.asc_nulls_last("band_km"))
    )


# Reference SQL (DuckDB) over the raw extracts registered as views.
DELIVERY_BY_DISTANCE_SQL = FACT_CTES_SQL.rstrip() + """,
points AS (
  SELECT zip_code, AVG(lat) AS lat, AVG(lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip_code, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
  GROUP BY 1
),
delivered AS (
  SELECT DISTINCT order_id, order_item_id, seller_id, customer_id, actual_delivery_days, is_late_delivery, freight_value
  FROM fact WHERE order_status = 'delivered'
),
measured AS (
  SELECT d.*, 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km
  FROM delivered d
  LEFT JOIN stg_sellers s ON d.seller_id = s.seller_id LEFT JOIN points a ON s.zip_code = a.zip_code
  LEFT JOIN (SELECT DISTINCT customer_id, zip_code FROM stg_customers) c ON d.customer_id = c.customer_id
  LEFT JOIN points b ON c.zip_code = b.zip_code
)
SELECT CAST(floor(km / 100) * 100 AS BIGINT) AS band_km, COUNT(*) AS items, AVG(actual_delivery_days) AS avg_delivery_days,
  COUNT(*) FILTER (WHERE is_late_delivery) * 100.0 / COUNT(*) AS late_rate_pct, AVG(freight_value) AS avg_freight
FROM measured GROUP BY 1
"""
