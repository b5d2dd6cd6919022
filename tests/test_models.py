"""Fitted churn models against exact or known answers on rows built here."""

import numpy as np

from vitrine.operators import evaluation as ev
from vitrine.operators import models as mo


def logistic_rows(n=400, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logits = 0.4 + x @ np.array([1.5, -0.8, 0.0])
    y = (rng.random(n) < 1.0 / (1.0 + np.exp(-logits))).astype(int)
    return x, y


def newton_logistic(x, y, c):
    """Exact minimiser of ||b||^2 / (2C) + sum of log-losses, intercept unpenalised."""
    design = np.hstack([np.ones((len(x), 1)), x])
    penalty = np.eye(design.shape[1]) / c
    penalty[0, 0] = 0.0
    w = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-design @ w))
        grad = design.T @ (p - y) + penalty @ w
        hess = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_fit_equals_exact_penalised_solution(spark):
    x, y = logistic_rows()
    columns = ["a", "b", "c"]
    rows = [(f"k{i}", *map(float, x[i]), int(y[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double, is_churned int")
    for c in (1.0, 0.05):
        model = mo.fit_logistic(df.repartition(3), columns, c=c)
        expected = newton_logistic(x, y, c)
        got = np.concatenate([[model.intercept], model.coefficients.toArray()])
        assert np.allclose(got, expected, atol=1e-5), (got, expected)


def test_forest_finds_the_informative_feature(spark):
    rng = np.random.default_rng(11)
    n = 600
    signal, noise = rng.normal(size=n), rng.normal(size=(n, 2))
    y = (signal + 0.3 * rng.normal(size=n) > 0).astype(int)
    rows = [(f"k{i}", float(signal[i]), float(noise[i, 0]), float(noise[i, 1]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, s double, u double, v double, is_churned int")
    train, test = df.where("customer_id < 'k4'"), df.where("customer_id >= 'k4'")
    model = mo.fit_forest(train, ["s", "u", "v"], num_trees=20, max_depth=4, partitions=3)
    importances = {r["feature"]: r for r in mo.feature_importance(spark, model, ["s", "u", "v"]).collect()}
    assert importances["s"]["rank"] == 1
    assert abs(sum(r["importance"] for r in importances.values()) - 1.0) < 1e-3
    scored = mo.score(model, test, "forest", ["s", "u", "v"])
    assert ev.roc_auc(scored, "probability", "is_churned").first()["auc"] > 0.85
    again = mo.fit_forest(train.repartition(5), ["s", "u", "v"], num_trees=20, max_depth=4, partitions=3)
    assert np.allclose(again.featureImportances.toArray(), model.featureImportances.toArray())


def test_large_forest_inputs_have_large_partitions():
    assert [mo.forest_partitions(n) for n in (0, 19_999, 20_000, 200_000)] == [1, 1, 2, 11]
    assert mo.forest_partitions(20_000_000) == 112


def test_stored_model_scores_after_observed_metrics(spark, tmp_path):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from vitrine.sources.store import Warehouse

    x, y = logistic_rows(n=120)
    columns = ["a", "b", "c"]
    rows = [(f"k{i}", *map(float, x[i]), int(y[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double, is_churned int")
    # Observed metrics make the session part of any fitted model's training summary.
    seen = Observation("rows")
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(str(tmp_path / "observed"))
    assert seen.get["n"] == 120
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    fitted = mo.fit_logistic(df, columns)
    stored = wh.save_model(fitted, "models", "logistic")
    assert np.allclose(stored.coefficients.toArray(), fitted.coefficients.toArray())
    scored = mo.score(stored, df, "logistic", columns).collect()
    design = np.hstack([np.ones((len(x), 1)), x])
    expected = 1.0 / (1.0 + np.exp(-design @ np.concatenate([[fitted.intercept], fitted.coefficients.toArray()])))
    got = {r["customer_id"]: r["probability"] for r in scored}
    assert np.allclose([got[f"k{i}"] for i in range(len(y))], expected, atol=1e-9)
    forest = wh.save_model(mo.fit_forest(df, columns, num_trees=5, max_depth=3, partitions=2), "models", "forest")
    assert mo.score(forest, df, "forest", columns).count() == 120
