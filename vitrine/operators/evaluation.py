"""Binary classifier evaluation as aggregations over a scored DataFrame.

ROC AUC and the ROC curve need, for every distinct score, how many positives and
negatives score below it. These are running totals over ranges of the scores that hold
about as many scores each, so no task gets nearly all of them, however they are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import running_totals


def score_counts(
    scored: DataFrame, score: str = "score", label: str = "label", group: Sequence[str] = ()
) -> DataFrame:
    """Per (group, distinct score): positives, negatives, and those scoring strictly lower,
    plus the group's totals P and N."""
    per_score = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*group, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )
    below = running_totals(per_score, ["score"], {"pos_below": "pos", "neg_below": "neg"}, group)
    totals = below.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if not group:
        return below.select("*", *[totals.select(c).scalar().alias(c) for c in ("P", "N")])
    # One row per group (models, not customers).
    return below.join(F.broadcast(totals), list(group))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", group: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve; a tied positive-negative pair counts one half. NULL if a class is empty."""
    counts = score_counts(scored, score, label, group)
    pairs = F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)
    src = counts.groupBy(*group) if group else counts.groupBy()
    agg = src.agg(F.sum(pairs).alias("_w"), F.max("P").alias("_P"), F.max("N").alias("_N"))
    return agg.select(
        *group,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_w") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label", group: Sequence[str] = ()) -> DataFrame:
    """One point per distinct score s (share of each class scoring >= s) plus the origin, per group."""
    counts = score_counts(scored, score, label, group)
    points = counts.select(
        *group,
        F.col("score").alias("threshold"),
        F.try_divide((F.col("N") - F.col("neg_below")).cast("double"), F.col("N")).alias("fpr"),
        F.try_divide((F.col("P") - F.col("pos_below")).cast("double"), F.col("P")).alias("tpr"),
    )
    starts = scored.select(*group).distinct() if group else scored.sparkSession.range(1)
    origin = starts.select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points).orderBy(*group, F.col("fpr"), F.col("tpr"), F.desc_nulls_first("threshold"))


def confusion_counts(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", group: Sequence[str] = ()
) -> DataFrame:
    """One row (per group) with the four cells: tn, fp, fn, tp."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """All four (actual, predicted) cells, 0 when empty."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return confusion_counts(scored, label, prediction).select(F.inline(cells)).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), "n"
    )


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))


def _f1(p, r):
    return F.coalesce(F.try_divide(2.0 * p * r, p + r), F.lit(0.0))


def report_columns() -> dict[str, F.Column]:
    """Per-class and overall metric columns over a one-row confusion table."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    acc = _ratio(tp + tn, total)
    return {
        "p0": p0, "r0": r0, "f0": f0, "s0": s0,
        "p1": p1, "r1": r1, "f1": f1, "s1": s1,
        "acc": acc, "total": total,
        "wp": _ratio(p0 * s0 + p1 * s1, total),
        "wr": _ratio(r0 * s0 + r1 * s1, total),
        "wf": _ratio(f0 * s0 + f1 * s1, total),
    }


def classification_report(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", group: Sequence[str] = ()
) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages, per group."""
    m = report_columns()

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", m["p0"], m["r0"], m["f0"], m["s0"]),
        row("1", m["p1"], m["r1"], m["f1"], m["s1"]),
        row("accuracy", m["acc"], m["acc"], m["acc"], m["total"]),
        row("macro avg", (m["p0"] + m["p1"]) / 2, (m["r0"] + m["r1"]) / 2, (m["f0"] + m["f1"]) / 2, m["total"]),
        row("weighted avg", m["wp"], m["wr"], m["wf"], m["total"]),
    )
    return confusion_counts(scored, label, prediction, group).select(*group, F.inline(rows))


def model_reports(scored: DataFrame, label: str = "is_churned", prediction: str = "prediction", model: str = "model") -> DataFrame:
    """Classification report of each model with the confusion matrix beside its class rows.

    ``predicted_active`` and ``predicted_churned`` count the rows of that actual class by
    predicted class; they are NULL on the rows that sum up both classes.
    """
    cells = F.array(
        F.struct(F.lit("0").alias("label"), F.col("tn").alias("predicted_active"), F.col("fp").alias("predicted_churned")),
        F.struct(F.lit("1").alias("label"), F.col("fn").alias("predicted_active"), F.col("tp").alias("predicted_churned")),
    )
    matrix = confusion_counts(scored, label, prediction, (model,)).select(model, F.inline(cells))
    return classification_report(scored, label, prediction, (model,)).join(matrix, [model, "label"], "left")


def compare_models(scored: DataFrame, score: str = "probability", label: str = "is_churned", model: str = "model") -> DataFrame:
    """AUC per model; the best has the largest AUC, ties going to the name first in order."""
    aucs = roc_auc(scored, score, label, group=(model,))
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), F.asc(model))) == 1
    return aucs.select(model, "auc", best.alias("is_best")).orderBy(model)
