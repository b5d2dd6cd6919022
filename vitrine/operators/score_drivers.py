"""What drives review scores: least squares with levels for category, state and month."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.marts import delivered_rows

TERMS = ("is_late_delivery", "actual_delivery_days", "item_price", "freight_value")
LEVELS = ("product_category", "customer_state", "order_month")
SCORE = "review_score"


def review_score_drivers(fact: DataFrame) -> DataFrame:
    """Points of score per unit of each term with all others held equal, and the effect of a typical difference.

    One aggregation sums squares and products per level and pair of levels; what reaches the
    driver grows with the square of the number of levels, not with the rows. A coefficient
    that the rows don't determine is NULL.
    """
    spark, values = fact.sparkSession, [*TERMS, SCORE]
    rows = delivered_rows(fact).where(" and ".join(f"{c} is not null" for c in (SCORE, *TERMS[1:], *LEVELS)))
    rows = rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in values], *[F.col(c).cast("string").alias(c) for c in LEVELS])
    means = rows.agg(*[F.avg(c).alias(c) for c in values]).first().asDict()
    if means[SCORE] is None:
        return spark.createDataFrame([(i + 1, t, None, None) for i, t in enumerate(sorted(TERMS))], "rank int, term string, coefficient double, effect double")
    # Sums around the mean keep their digits.
    centred = rows.select(*[(F.col(c) - means[c]).alias(c) for c in values], *LEVELS)
    products = list(combinations_with_replacement(values, 2))
    sums = [F.count("*").alias("n"), *[F.sum(c).alias(c) for c in values], *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in products]]
    pairs = [(), *[(a,) for a in LEVELS], (LEVELS[0], LEVELS[1]), (LEVELS[0], LEVELS[2]), (LEVELS[1], LEVELS[2])]
    found = centred.groupingSets([[F.col(c) for c in p] for p in pairs], *LEVELS).agg(*sums).collect()

    # Columns of the model: the terms, a constant, and one per level.
    place = {name: i for i, name in enumerate((*TERMS, None))}
    for row in found:
        own = [(c, row[c]) for c in LEVELS if row[c] is not None]
        if len(own) == 1:
            place[own[0]] = len(place)
    squares, target = np.zeros((len(place), len(place))), np.zeros(len(place))
    for row in found:
        own = [place[c, row[c]] for c in LEVELS if row[c] is not None]
        if len(own) == 2:
            squares[own[0], own[1]] = squares[own[1], own[0]] = row["n"]
            continue
        at, constant = own[0] if own else place[None], place[None]
        squares[at, at] = squares[at, constant] = squares[constant, at] = row["n"]
        target[at] = row[SCORE]
        for i, term in enumerate(TERMS):
            squares[at, i] = squares[i, at] = row[term]
        if not own:
            n = row["n"]
            for a, b in products:
                if b == SCORE and a != SCORE:
                    target[place[a]] = row[f"{a}*{b}"]
                elif b != SCORE:
                    squares[place[a], place[b]] = squares[place[b], place[a]] = row[f"{a}*{b}"]
    scale = np.sqrt(np.maximum(squares.diagonal(), 0))
    scale[scale == 0] = 1
    scaled = squares / scale / scale[:, None]
    inverse = np.linalg.pinv(scaled, rcond=1e-10, hermitian=True)
    solution, known = inverse @ (target / scale) / scale, np.isclose((inverse @ scaled).diagonal(), 1, atol=1e-6)
    result = []
    for i, term in enumerate(TERMS):
        coefficient = float(solution[i]) if known[i] and squares[i, i] > 0 else None
        result.append((term, coefficient, coefficient if coefficient is None else coefficient * float(np.sqrt(squares[i, i] / n))))
    result.sort(key=lambda r: (r[2] is None, -abs(r[2] or 0), r[0]))
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(result)], "rank int, term string, coefficient double, effect double")
