"""Two-arm completion-rate experiment: credit card (control) against boleto (treatment).

All counts come from one aggregation over the fact rows into a single summary row;
z-test, intervals, effect size and revenue projection are column arithmetic on that
row, and per-arm rows are produced by unpivoting it. No join is needed.

Items of one order are counted as separate trials, as the reported figures do;
they are not independent, so p-values are optimistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money_mean, normal_two_sided_p
from vitrine.operators.marts import FACT_CTES_SQL

CONTROL = "credit_card"
TREATMENT = "boleto"
# Two-sided 95% critical value of the standard normal.
Z_975 = 1.959964


def arm_summary(
    df: DataFrame,
    arm: str = "payment_type",
    success: str = "order_status",
    success_value: str = "delivered",
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """One row: rows and successes per arm, all rows, and the mean item price of all rows."""
    is_c = F.col(arm) == control
    is_t = F.col(arm) == treatment
    ok = F.col(success) == success_value
    s = df.agg(
        F.count_if(is_c).cast("long").alias("n_c"),
        F.count_if(is_c & ok).cast("long").alias("x_c"),
        F.count_if(is_t).cast("long").alias("n_t"),
        F.count_if(is_t & ok).cast("long").alias("x_t"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        money_mean(F.col("item_price")).alias("avg_order_value"),
    )
    return s.select(
        "*",
        F.lit(control).alias("control_type"),
        F.lit(treatment).alias("treatment_type"),
        F.try_divide(F.col("x_c").cast("double"), F.col("n_c")).alias("p_c"),
        F.try_divide(F.col("x_t").cast("double"), F.col("n_t")).alias("p_t"),
    )


def _both_arms() -> F.Column:
    return (F.col("n_c") > 0) & (F.col("n_t") > 0)


def ztest_columns() -> list[F.Column]:
    """Pooled two-sided z-test (control - treatment), no continuity correction."""
    q = F.try_divide((F.col("x_c") + F.col("x_t")).cast("double"), F.col("n_c") + F.col("n_t"))
    se = F.sqrt(q * (F.lit(1.0) - q) * (F.lit(1.0) / F.col("n_c") + F.lit(1.0) / F.col("n_t")))
    z = F.when(_both_arms() & (se > 0), (F.col("p_c") - F.col("p_t")) / se)
    return [z.alias("z"), normal_two_sided_p(z).alias("p_value")]


def cohens_h_columns() -> list[F.Column]:
    h = F.when(
        _both_arms(),
        F.lit(2.0) * F.asin(F.sqrt(F.col("p_c"))) - F.lit(2.0) * F.asin(F.sqrt(F.col("p_t"))),
    )
    return [h.alias("h"), F.abs(h).alias("abs_h")]


def revenue_columns(months: int = 23) -> list[F.Column]:
    """Lift (treatment - control) projected on all rows per month at the mean item price."""
    lift = F.when(_both_arms(), F.col("p_t") - F.col("p_c"))
    monthly_orders = F.col("rows") / F.lit(float(months))
    monthly = lift * monthly_orders * F.col("avg_order_value")
    return [
        lift.alias("lift"),
        F.col("avg_order_value"),
        monthly_orders.alias("monthly_orders"),
        monthly.alias("monthly_impact"),
        (monthly * 12.0).alias("annual_impact"),
    ]


def arm_rows(summary: DataFrame) -> DataFrame:
    """One row per non-empty arm, with the summary's columns kept alongside."""
    arms = F.array(
        F.struct(F.lit("control").alias("arm"), F.col("control_type").alias("payment_type"),
                 F.col("n_c").alias("n"), F.col("x_c").alias("successes"), F.col("p_c").alias("rate")),
        F.struct(F.lit("treatment").alias("arm"), F.col("treatment_type").alias("payment_type"),
                 F.col("n_t").alias("n"), F.col("x_t").alias("successes"), F.col("p_t").alias("rate")),
    )
    return summary.select("*", F.inline(arms)).where(F.col("n") > 0)


def interval_columns(alpha_critical: float = Z_975) -> list[F.Column]:
    """Wald interval of the arm rate, clipped to [0, 1]; margin is rate - low."""
    p = F.col("rate")
    half = F.lit(alpha_critical) * F.sqrt(p * (F.lit(1.0) - p) / F.col("n"))
    low = F.greatest(F.lit(0.0), p - half)
    high = F.least(F.lit(1.0), p + half)
    return [low.alias("low"), high.alias("high"), (p - low).alias("margin")]


def payment_arm_rates(summary: DataFrame) -> DataFrame:
    return arm_rows(summary).select("arm", "payment_type", "n", "successes", "rate").orderBy("arm")


def two_proportion_ztest(summary: DataFrame) -> DataFrame:
    return summary.select(*ztest_columns())


def arm_confidence_intervals(summary: DataFrame, critical: float = Z_975) -> DataFrame:
    return arm_rows(summary).select("arm", *interval_columns(critical)).orderBy("arm")


def cohens_h(summary: DataFrame) -> DataFrame:
    return summary.select(*cohens_h_columns())


def significance(ztest: DataFrame, alpha: float = 0.05) -> DataFrame:
    """TRUE only when the p-value is strictly below alpha; an undefined p-value is not significant."""
    return ztest.select(
        "p_value",
        F.lit(alpha).alias("alpha"),
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("is_significant"),
    )


def revenue_impact(summary: DataFrame, months: int = 23) -> DataFrame:
    return summary.select(*revenue_columns(months))


def experiment_report(summary: DataFrame, alpha: float = 0.05, months: int = 23) -> DataFrame:
    """One row per non-empty arm with its rate and interval plus the shared test results."""
    stats = summary.select("*", *ztest_columns(), *cohens_h_columns(), *revenue_columns(months)[:1], *revenue_columns(months)[4:])
    stats = stats.withColumn("is_significant", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))
    return arm_rows(stats).select(
        "arm",
        "n",
        "successes",
        "rate",
        *[c.alias(f"ci_{name}") for c, name in zip(interval_columns()[:2], ("low", "high"))],
        "z",
        "p_value",
        "abs_h",
        "is_significant",
        "lift",
        "annual_impact",
    ).orderBy("arm")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts.
# ---------------------------------------------------------------------------

PAYMENT_ARM_RATES_SQL = FACT_CTES_SQL + """
SELECT CASE payment_type WHEN 'credit_card' THEN 'control' ELSE 'treatment' END AS arm, payment_type,
  CAST(COUNT(*) AS BIGINT) AS n,
  CAST(COUNT(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS successes,
  COUNT(*) FILTER (WHERE order_status = 'delivered') * 1.0 / COUNT(*) AS rate
FROM fact WHERE order_purchased_at IS NOT NULL AND payment_type IN ('credit_card', 'boleto')
GROUP BY payment_type ORDER BY arm
"""
