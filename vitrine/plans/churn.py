"""Churn modelling from a folder of raw extracts: features, labels, split, models, evaluation.

The model inputs (features, label and split flag per customer) are stored before
any training, so every fitting pass and every scoring reads stored rows rather
than recomputing the fact joins, and a lost executor does not replay them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from vitrine.operators import churn as ch
from vitrine.operators import evaluation as ev
from vitrine.operators import models as md
from vitrine.operators.marts import fact_from_staging
from vitrine.plans.common import run_together, staging_tables
from vitrine.session import default_warehouse
from vitrine.sources.store import Warehouse


def _features(spark: SparkSession, source_dir: str, key: str = "customer_id") -> DataFrame:
    """Churn features over stored aggregates: the latest purchase is read from these, so the fact joins run once."""
    stg = staging_tables(spark, source_dir)
    rows = ch.churn_input(fact_from_staging(stg), stg["stg_customers"], key)
    aggregates = default_warehouse(spark).write_table(ch.customer_aggregates(rows, key), "work", "churn_aggregates")
    return ch.churn_features(aggregates, key)


def _labelled(spark: SparkSession, source_dir: str, key: str = "customer_id") -> DataFrame:
    return ch.churn_labels(_features(spark, source_dir, key))


def churn_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_tables(spark, source_dir)
    return ch.customer_aggregates(ch.churn_input(fact_from_staging(stg)))


def churn_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _features(spark, source_dir)


def churn_label_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _labelled(spark, source_dir)


def person_churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = _labelled(spark, source_dir, "customer_unique_id")
    return labelled.select("customer_unique_id", "total_orders", "days_since_last_order", "is_churned")


def churn_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.churn_summary(_labelled(spark, source_dir))


def churn_model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.feature_matrix(_labelled(spark, source_dir))


def churn_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.stratified_split(churn_model_inputs(spark, source_dir))


def scaled_churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ChurnRun.prepare(spark, source_dir).scaled


@dataclass
class ChurnRun:
    """One churn modelling run: stored model inputs and the fitted models."""

    spark: SparkSession
    inputs: DataFrame  # customer_id, nine features, is_churned, is_test (stored)
    scaled: DataFrame
    warehouse: Warehouse
    _logistic: md.LogisticRegressionModel | None = None
    _forest: md.RandomForestClassificationModel | None = None

    @classmethod
    def prepare(cls, spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, seed: int = 42) -> "ChurnRun":
        wh = warehouse or default_warehouse(spark)
        matrix = wh.write_table(churn_model_inputs(spark, source_dir), "models", "churn_matrix")
        split = ch.stratified_split(matrix, seed=seed).select("customer_id", "is_test")
        inputs = wh.write_table(matrix.join(split, "customer_id", "inner"), "models", "churn_inputs")
        return cls(spark, inputs, ch.standard_scale(inputs), wh)

    def train(self) -> DataFrame:
        return self.inputs.where(~F.col("is_test"))

    def test(self) -> DataFrame:
        return self.inputs.where(F.col("is_test"))

    def logistic(self) -> md.LogisticRegressionModel:
        if self._logistic is None:
            fitted = md.fit_logistic(self.scaled.where(~F.col("is_test")))
            self._logistic = self.warehouse.save_model(fitted, "models", "churn_logistic")
        return self._logistic

    def forest(self) -> md.RandomForestClassificationModel:
        if self._forest is None:
            self._forest = self.warehouse.save_model(md.fit_forest(self.train()), "models", "churn_forest")
        return self._forest

    def scores(self) -> DataFrame:
        run_together([self.logistic, self.forest])
        lr = md.score(self.logistic(), self.scaled.where(F.col("is_test")), "logistic_regression", md.SCALED_FEATURES)
        rf = md.score(self.forest(), self.test(), "random_forest", ch.FEATURES)
        return lr.unionByName(rf)


def logistic_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    run = ChurnRun.prepare(spark, source_dir)
    return md.logistic_coefficients(spark, run.logistic())


def forest_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    run = ChurnRun.prepare(spark, source_dir)
    return md.forest_trees(spark, run.forest()).select("tree_index", "n_nodes")


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    run = ChurnRun.prepare(spark, source_dir)
    return run.warehouse.write_table(run.scores(), "models", "churn_scores")


def forest_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    run = ChurnRun.prepare(spark, source_dir)
    return md.feature_importance(spark, run.forest())


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.compare_models(model_scores(spark, source_dir))


def model_evaluation(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fit both models, store the ROC curve of each, and store and return their reports with confusion matrices."""
    run = ChurnRun.prepare(spark, source_dir, warehouse)
    scores = run.warehouse.write_table(run.scores(), "models", "churn_scores")
    run.warehouse.write(ev.roc_curve(scores, "probability", "is_churned", ("model",)), "models", "churn_roc_curves")
    return run.warehouse.write_table(ev.model_reports(scores), "models", "churn_reports")


def churn_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Whole churn job; stores inputs, scores and per-model metrics, returns the metrics."""
    run = ChurnRun.prepare(spark, source_dir, warehouse)
    scores = run.warehouse.write_table(run.scores(), "models", "churn_scores")
    counts = run.inputs.agg(
        F.count_if(~F.col("is_test")).cast("long").alias("n_train"),
        F.count_if(F.col("is_test")).cast("long").alias("n_test"),
    ).first()
    best = {r["model"]: r for r in ev.compare_models(scores).collect()}
    rows = []
    for name in sorted(best):
        report = {
            r["label"]: r
            for r in ev.classification_report(scores.where(F.col("model") == name), "is_churned", "prediction").collect()
        }
        rows.append(
            (name, counts["n_train"], counts["n_test"], best[name]["auc"], report["accuracy"]["f1"],
             report["1"]["f1"], best[name]["is_best"])
        )
    schema = StructType(
        [
            StructField("model", StringType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("auc", DoubleType()),
            StructField("accuracy", DoubleType()),
            StructField("f1_churned", DoubleType()),
            StructField("is_best", BooleanType()),
        ]
    )
    return run.warehouse.write_table(spark.createDataFrame(rows, schema), "models", "churn_metrics")
