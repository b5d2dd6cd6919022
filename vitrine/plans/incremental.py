"""Warehouse kept up to date batch by batch: only what a batch touches is worked out again.

Staging tables are stored per batch and the fact per purchase month. A batch may bring new rows of
any table, for old orders and months too. The orders it touches are joined anew; months
without such an order keep their files. Per-customer sums, persons and monthly KPIs are renewed for the
customers, persons and months touched, and copied for all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.churn import churn_input, customer_aggregates
from vitrine.operators.marts import dim_customers, dim_from_staging, fact_from_staging, monthly_kpis
from vitrine.operators.matching import matching
from vitrine.operators.staging import STAGING_TABLES, build_staging
from vitrine.plans.common import run_together
from vitrine.plans.stored_fact import analyze_fact
from vitrine.sources.raw import normalize_nulls
from vitrine.sources.schemas import MODEL_TABLES, RAW_SCHEMAS
from vitrine.sources.store import Warehouse

FACT, CUSTOMER_SUMS = "fact_order_items", "customer_churn_aggregates"
KEPT_TABLES = (*STAGING_TABLES, FACT, "dim_customers", "monthly_kpis", CUSTOMER_SUMS)


def fact_month() -> Column:
    """Part of the fact that a row belongs to."""
    return F.coalesce(F.date_format("order_month", "yyyy-MM"), F.lit("none"))


def _union(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


class IncrementalWarehouse:
    """Staging tables, marts and churn sums that take in raw rows batch by batch."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark, self.wh = spark, warehouse
        empty = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in MODEL_TABLES}
        staging = build_staging(empty)
        fact = fact_from_staging(staging)
        self._schemas = {name: rows.schema for name, rows in staging.items()} | {FACT: fact.schema}
        self._empty = {"monthly_kpis": monthly_kpis(fact), CUSTOMER_SUMS: customer_aggregates(churn_input(fact)),
                       "dim_customers": dim_customers(staging["stg_customers"], staging["stg_orders"], staging["stg_order_payments"])}

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A table as it stands; staging tables and the fact also by part (batch or month)."""
        if name in self._schemas:
            return self.wh.read_parts("staging" if name in STAGING_TABLES else "analytics", name, self._schemas[name], parts)
        return self.wh.read("analytics", name) if self.wh.exists("analytics", name) else self._empty[name]

    def counts(self) -> dict[str, int]:
        return dict(zip(KEPT_TABLES, run_together([self.read(name).count for name in KEPT_TABLES])))

    def take(self, batch: str, raw: dict[str, DataFrame]) -> None:
        """Take in a batch of raw rows, given by table name; tables without new rows may be left out.

        Taking a batch again under its old name replaces its rows, so the same rows change nothing, and a
        run that stopped is simply started again. Batches are taken one at a time.
        """
        given = {name: normalize_nulls(raw[name]) if name in raw else self.spark.createDataFrame([], RAW_SCHEMAS[name]) for name in MODEL_TABLES}
        before = {name: self.read(name, [batch]) for name in STAGING_TABLES}
        run_together([lambda name=name, rows=rows: self.wh.write_parts(rows, "staging", name, F.lit(batch), [batch])
                      for name, rows in build_staging(given).items()])
        stg = {name: self.read(name) for name in STAGING_TABLES}
        if not self.wh.parts("analytics", FACT):
            self._build(stg)
            return
        # Rows that an earlier try of this batch brought count as touched, too.
        new = {name: before[name].unionByName(self.read(name, [batch])) for name in STAGING_TABLES}

        items = stg["stg_order_items"]
        orders = self.wh.write_table(_union(
            *[new[f"stg_{name}"].select("order_id") for name in ("orders", "order_items", "order_payments", "order_reviews")],
            matching(stg["stg_orders"], new["stg_customers"].select("customer_id")).select("order_id"),
            matching(items, new["stg_products"].select("product_id")).select("order_id"),
            matching(items, new["stg_sellers"].select("seller_id")).select("order_id"),
        ).distinct(), "work", "touched_orders")
        touched = {name: matching(stg[name], orders) for name in ("stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews")}
        rebuilt = self.wh.write_table(fact_from_staging(stg | touched), "work", "rebuilt_fact")
        replaced = matching(self.read(FACT).select("order_id", "customer_id", "order_month"), orders)
        both = self.wh.write_table(_union(*[rows.select("customer_id", "order_month") for rows in (rebuilt, replaced)]).distinct(),
                                   "work", "touched_customers")
        months = [row[0] for row in both.select(fact_month()).distinct().collect()]
        customers = both.select("customer_id").distinct()
        kept = matching(self.read(FACT, months), orders, "left_anti")
        self.wh.write_parts(kept.unionByName(rebuilt), "analytics", FACT, fact_month(), months)

        run_together([
            lambda: self._renew("monthly_kpis", monthly_kpis(self.read(FACT, months)), both.select("order_month").distinct()),
            lambda: self._renew(CUSTOMER_SUMS, customer_aggregates(churn_input(matching(self.read(FACT), customers))), customers),
            lambda: self._renew_persons(stg, new, touched["stg_orders"]),
        ])

    def _build(self, stg: dict[str, DataFrame]) -> None:
        """The tables that follow from staging, from all of its rows: nothing stored can be kept."""
        self.wh.write_parts(fact_from_staging(stg), "analytics", FACT, fact_month())
        fact = self.read(FACT)
        run_together([
            lambda: self.wh.write(monthly_kpis(fact), "analytics", "monthly_kpis"),
            lambda: self.wh.write(customer_aggregates(churn_input(fact)), "analytics", CUSTOMER_SUMS),
            lambda: self.wh.write(dim_from_staging(stg), "analytics", "dim_customers"),
        ])

    def _renew(self, name: str, renewed: DataFrame, keys: DataFrame) -> None:
        self.wh.write(matching(self.read(name), keys, "left_anti").unionByName(renewed), "analytics", name)

    def _renew_persons(self, stg: dict[str, DataFrame], new: dict[str, DataFrame], orders: DataFrame) -> None:
        def stored(rows: DataFrame, name: str) -> DataFrame:
            return self.wh.write_table(rows, "work", name)

        customers = stored(orders.select("customer_id").unionByName(new["stg_customers"].select("customer_id")).distinct(), "touched_accounts")
        persons = matching(stg["stg_customers"], customers).select("customer_unique_id")
        persons = stored(persons.unionByName(new["stg_customers"].select("customer_unique_id")).distinct(), "touched_persons")
        own = stored(matching(stg["stg_customers"], persons), "accounts_of_touched_persons")
        placed = stored(matching(stg["stg_orders"], own.select("customer_id")), "orders_of_touched_persons")
        paid = matching(stg["stg_order_payments"], placed.select("order_id"))
        self._renew("dim_customers", dim_customers(own, placed, paid), persons)

    def analyze(self) -> DataFrame:
        """Store and return all analyses of the fact as it stands."""
        return self.wh.write_table(analyze_fact(self.read(FACT)), "analytics", "fact_analyses")
