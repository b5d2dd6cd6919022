"""Payment-method experiment from a folder of raw extracts (dated fact rows, all statuses)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import experiment as ex
from vitrine.plans.common import dated_fact


def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.arm_summary(dated_fact(spark, source_dir))


def arm_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.payment_arm_rates(_summary(spark, source_dir))


def ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.two_proportion_ztest(_summary(spark, source_dir))


def intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.arm_confidence_intervals(_summary(spark, source_dir))


def effect_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.cohens_h(_summary(spark, source_dir))


def significance_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.significance(ztest(spark, source_dir))


def revenue_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.revenue_impact(_summary(spark, source_dir))


def experiment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.experiment_report(_summary(spark, source_dir))
