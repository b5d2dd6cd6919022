"""Clusters around centroids, with bounds that spare most distances after the first round."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import stored

ROWS = 4096  # vectors handled at once
SLACK = 1e-6  # covers the rounding of stored distances
LARGEST = 1 << 27  # of a component in grid steps, so that squared distances fit into a long


class Clusters(NamedTuple):
    """``rows`` has the key, ``cluster`` and squared ``distance`` of every vector."""

    rows: DataFrame
    centroids: list[list[int]]


def squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = points - centroid
    return (apart * apart).sum(axis=1)


def nearest(points: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest of the newest centroids of each point, its distances to all, and their round."""
    exact = np.stack([squared(points, c) for c in history[-1]], axis=1)
    return exact.argmin(axis=1), np.sqrt(exact), np.full(exact.shape, len(history) - 1)


def reassign(points: np.ndarray, cluster: np.ndarray, known: np.ndarray, since: np.ndarray, history: np.ndarray) -> int:
    """Bring assignments up to date with the newest centroids, in place; returns the distances computed.

    ``known[i, j]`` is the distance of point i to centroid j as it stood in round
    ``since[i, j]``. The centroid has moved by one vector since then, whatever way it took, so
    the distance has changed by no more than that vector's length. Where these bounds can't
    rule a centroid out, its distance is computed exactly.
    """
    now, k, at = len(history) - 1, history.shape[1], np.arange(len(points))
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=2))
    drift = moved[since, np.arange(k)]
    low = known - drift
    own = known[at, cluster]
    reach = own + drift[at, cluster]
    others = np.arange(k) != cluster[:, None]
    near = others & (low <= (reach + SLACK * (1 + own + reach))[:, None] + SLACK * known)
    rows = np.flatnonzero(near.any(axis=1))
    exact = np.full((len(rows), k), np.iinfo(np.int64).max)
    exact[np.arange(len(rows)), cluster[rows]] = squared(points[rows], history[-1][cluster[rows]])
    reach = np.sqrt(exact[np.arange(len(rows)), cluster[rows]])
    near = near[rows] & (low[rows] <= (reach + SLACK * (1 + reach))[:, None] + SLACK * known[rows])
    for j in range(k):
        found = np.flatnonzero(near[:, j])
        exact[found, j] = squared(points[rows[found]], history[-1][j])
    near[np.arange(len(rows)), cluster[rows]] = True
    some, j = np.nonzero(near)
    known[rows[some], j], since[rows[some], j] = np.sqrt(exact[some, j]), now
    cluster[rows] = exact.argmin(axis=1)
    return len(some)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """One round: rows of (key, point) or of an earlier round, with their cluster and bounds."""
    schema = state.select("key", "point", F.expr("0 as cluster"), F.expr("array(cast(0 as float)) as known"), F.expr("array(0) as since")).schema
    first = len(state.columns) == 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), ROWS):
                batch = whole.slice(i, ROWS)
                points = _matrix(batch.column(1), np.int64)
                if first:
                    cluster, known, since = nearest(points, history)
                else:
                    cluster = batch.column(2).to_numpy().astype(np.int64)
                    known, since = _matrix(batch.column(3), float), _matrix(batch.column(4), np.int64)
                    reassign(points, cluster, known, since, history)
                ends = pa.array(np.arange(len(batch) + 1) * known.shape[1], pa.int32())
                bounds = [pa.ListArray.from_arrays(ends, pa.array(x.ravel(), kind)) for x, kind in ((known.astype(np.float32), pa.float32()), (since, pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), *bounds], schema.names)

    return state.mapInArrow(assign, schema)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after moving to the floor of their points' mean; those without points stay.

    Each task sums its own points, so one row per task and cluster is shuffled.
    """
    shape = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)
        for batch in batches:
            points, cluster = _matrix(batch.column(1), np.int64), batch.column(0).to_numpy()
            for j in np.unique(cluster):
                own = points[cluster == j]
                sums[j] += own.sum(axis=0)
                counts[j] += len(own)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used].tolist(), pa.list_(pa.int64())), pa.array(counts[used])], ["cluster", "sums", "n"])

    parts = state.select("cluster", "point").mapInArrow(add, "cluster long, sums array<long>, n long")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
    moved = centroids.copy()
    # As many rows as all centroids have components.
    for row in parts.groupBy("cluster", "at").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect():
        moved[row["cluster"], row["at"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, steps: int = 64, seed: int = 1,
                    vector: str = "embedding", key: str = "vec_id") -> Clusters:
    """Clusters of all vectors with ``size`` finite components, and the final centroids.

    Vectors are laid on a grid of ``steps`` per unit, where all sums and squared distances are
    exact integers, so the result depends on neither the order nor the partitions of the rows.
    The first centroids are the ``k`` vectors with the smallest hash of seed and key. In each
    round every vector joins its nearest centroid (of equally near ones the first), then
    every centroid moves to the floor of the mean of its vectors; at last the vectors are
    assigned once more. All earlier centroids are kept, and stored distances are loosened by how
    far a centroid has moved in total since; only where that can't decide is a distance computed.

    Left out are null vectors, those of another size, those with a null or non-finite component
    and those with a component of 2**27 grid steps or more, whose distances don't fit into a
    long. Repeated rows are clustered each on their own; rows with a null key are chosen as first
    centroids only if too few others exist. With fewer than ``k`` vectors there are fewer clusters,
    and an empty table gives no rows. Other columns aren't read.
    """
    component = f"cast(x as double) * {steps}"
    # NaN is larger than any number here.
    usable = F.expr(f"size(`{vector}`) = {size} and forall(`{vector}`, x -> x is not null and abs({component}) < {LARGEST})")
    rows = vectors.where(usable).select(F.col(key).alias("key"), F.expr(f"transform(`{vector}`, x -> cast(floor({component}) as int))").alias("point"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    chosen = rows.orderBy(drawn.asc_nulls_last(), "point").limit(k).collect()
    history = [np.array([row["point"] for row in chosen], np.int64).reshape(len(chosen), size)]
    if not chosen:
        return Clusters(rows.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    state = rows
    for _ in range(rounds):
        state = stored(_assigned(state, np.stack(history)), "clusters")
        history.append(_moved(state, history[-1]))
    state, last = _assigned(state, np.stack(history)), history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = squared(_matrix(batch.column(1), np.int64), last[batch.column(2).to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(apart)], [key, "cluster", "distance"])

    schema = state.select(F.col("key").alias(key), "cluster", F.expr("0L as distance")).schema
    found = state.select("key", "point", "cluster").mapInArrow(measure, schema)
    return Clusters(stored(found, "clustered"), last.tolist())
