"""Categories to recommend to a buyer, from what buyers of the same categories also bought.

Recommendations depend only on the set of categories a person has bought. Persons are
counted per set first; scores are worked out once per set and then handed to its persons,
so the work on pairs of categories follows the number of different sets, not of persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.marts import FACT_CTES_SQL, delivered_rows

PERSON = "customer_unique_id"


def bought_categories(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person, the sorted set ``bought`` of known categories in delivered orders."""
    persons = customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()).distinct()
    rows = delivered_rows(fact).where(F.col("product_category") != "unknown").select("customer_id", "product_category")
    return rows.join(persons, "customer_id").groupBy(PERSON).agg(F.array_sort(F.collect_set("product_category")).alias("bought"))


def recommend_by_set(baskets: DataFrame, k: int) -> DataFrame:
    """Per set of categories, the ``k`` others with the highest score as an array ``best``.

    ``baskets`` has each set as ``bought`` and its number of persons. The score of a category is the sum,
    over the categories in the set, of the number of persons who bought both.
    """
    one, other = F.explode("bought").alias("category"), F.explode("bought").alias("other")
    pairs = baskets.where(F.size("bought") > 1).select("bought", "persons", one).select("category", "persons", other)
    together = pairs.where("category != other").groupBy("category", "other").agg(F.sum("persons").alias("together"))
    scores = (
        baskets.select("bought", one)
        .join(together, "category")
        .where(~F.array_contains("bought", F.col("other")))
        .groupBy("bought", "other")
        .agg(F.sum("together").cast("long").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("bought").orderBy(F.desc("score"), F.asc("other")))
    top = scores.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.groupBy("bought").agg(F.collect_list(F.struct("rank", F.col("other").alias("product_category"), "score")).alias("best"))


def recommend_categories(persons: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` categories per person that they have not bought, best first; ties by name.

    ``persons`` is the result of ``bought_categories``; it is read several times, so store it first.
    """
    baskets = persons.groupBy("bought").agg(F.count(F.lit(1)).alias("persons"))
    return persons.join(recommend_by_set(baskets, k), "bought").select(PERSON, F.inline("best"))


# Reference SQL (DuckDB) over the raw extracts registered as views.
RECOMMEND_NEXT_CATEGORIES_SQL = FACT_CTES_SQL.rstrip() + """,
bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, f.product_category AS category
  FROM fact f JOIN stg_customers c ON f.customer_id = c.customer_id
  WHERE f.order_status = 'delivered' AND f.product_category <> 'unknown' AND c.customer_unique_id IS NOT NULL
),
together AS (
  SELECT a.category, b.category AS other, COUNT(*) AS n
  FROM bought a JOIN bought b ON a.person = b.person AND a.category <> b.category GROUP BY 1, 2
),
scores AS (
  SELECT b.person, t.other, CAST(SUM(t.n) AS BIGINT) AS score
  FROM bought b JOIN together t ON b.category = t.category
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.person = b.person AND x.category = t.other)
  GROUP BY 1, 2
)
SELECT person AS customer_unique_id, CAST(row_number() OVER (PARTITION BY person ORDER BY score DESC, other) AS INTEGER) AS rank,
  other AS product_category, score
FROM scores QUALIFY rank <= 3
"""
