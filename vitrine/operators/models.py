"""Churn classifiers on pyspark.ml: penalised logistic regression and a random forest.

Fitting runs Spark jobs over the training rows; callers should store the split
first so each training pass reads it instead of recomputing features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from vitrine.functions import round_half_even
from vitrine.operators.churn import FEATURES

SCALED_FEATURES = tuple(f"{c}_scaled" for c in FEATURES)


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(df)


def fit_logistic(
    train: DataFrame,
    columns: Sequence[str] = SCALED_FEATURES,
    label: str = "is_churned",
    c: float = 1.0,
    max_iter: int = 1000,
) -> LogisticRegressionModel:
    """Minimise 1/(2C) ||b||^2 + sum of log-losses, the intercept unpenalised.

    MLlib minimises mean log-loss + regParam/2 ||b||^2, so regParam = 1 / (C x rows).
    Features are already standardised, so MLlib's own standardisation is off.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=max_iter,
        regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-12,
    )
    return lr.fit(assemble(train.withColumn(label, F.col(label).cast("double")), columns))


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel, columns: Sequence[str] = FEATURES) -> DataFrame:
    """One row per term: the intercept and one coefficient per feature (model metadata, ten rows)."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(columns, model.coefficients.toArray())
    ]
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])
    return spark.createDataFrame(rows, schema)


def forest_partitions(rows: int) -> int:
    """Partitions of the forest's input. The samples of the trees depend on the layout, so it
    follows from the rows alone and not from a session setting.

    At each level every partition sends statistics of nearly every node, however few its rows.
    So partitions are small only until there are a dozen, and then mostly grow with the input.
    """
    return min(1 + rows // 20_000, 12 + rows // 200_000)


def deterministic_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by key and sort within partitions so row placement and order repeat
    across runs; the forest's bootstrap samples are seeded per partition."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_forest(
    train: DataFrame,
    columns: Sequence[str] = FEATURES,
    label: str = "is_churned",
    key: str = "customer_id",
    num_trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    partitions: int | None = None,
) -> RandomForestClassificationModel:
    """Gini forest with bootstrap samples and a square-root share of features per split.

    Each row's node ids are kept between levels (and checkpointed to the session's
    checkpoint folder) instead of being recomputed by walking every tree, and each
    pass over the rows gathers statistics for more nodes; neither changes the trees.
    The rows are laid out once and kept while the forest is fitted, which reads them several times.
    """
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )
    if partitions is None:
        partitions = forest_partitions(train.count())
    laid_out = deterministic_layout(train.withColumn(label, F.col(label).cast("double")), key, partitions)
    rows = assemble(laid_out, columns).select("features", label).persist()
    try:
        return rf.fit(rows)
    finally:
        rows.unpersist()


def forest_trees(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: index, node count and depth (model metadata, one row per tree)."""
    rows = [(i, int(t.numNodes), int(t.depth)) for i, t in enumerate(model.trees)]
    schema = StructType(
        [StructField("tree_index", IntegerType()), StructField("n_nodes", LongType()), StructField("depth", IntegerType())]
    )
    return spark.createDataFrame(rows, schema)


def feature_importance(spark: SparkSession, model: RandomForestClassificationModel, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importances (mean of per-tree normalised Gini decrease), largest first."""
    values = model.featureImportances.toArray()
    schema = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
    df = spark.createDataFrame([(name, float(v)) for name, v in zip(columns, values)], schema)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return df.select(
        rank.cast("int").alias("rank"), "feature", round_half_even(F.col("importance"), 4).alias("importance")
    ).orderBy("rank")


def score(model, df: DataFrame, name: str, columns: Sequence[str], key: str = "customer_id", label: str = "is_churned") -> DataFrame:
    """Probability of class 1 and the class predicted above 0.5, per row."""
    scored = model.transform(assemble(df, columns))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        F.lit(name).alias("model"),
        key,
        F.col(label).cast("int").alias(label),
        p.alias("probability"),
        (p > 0.5).cast("int").alias("prediction"),
    )
