"""Near duplicates among embeddings: a pigeonhole join over low-dimensional blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, paired_chunks, stored

BLOCK_SIZE = 16  # dimensions in a block; larger ones mean fewer copies of each row and fewer chance meetings
GRID_SIZE = 2  # of them, those that span the grid of the range join
TILE = 1024  # rows compared at once
SLACK = 1e-9  # for rounding, on squared distances


def rotated_units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 and rotated, padded with zeros to whole blocks.

    Random signs and a Hadamard transform spread every direction over all blocks. Only
    additions of whole columns are used, so a vector gives the same bits in every task.
    """
    size = max(BLOCK_SIZE, 1 << (vectors.shape[1] - 1).bit_length())
    rows = np.zeros((len(vectors), size))
    rows[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    rows *= np.where(np.random.default_rng(7).random(size) < 0.5, -1.0, 1.0)
    half = 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), size)
        half *= 2
    return rows / np.sqrt(size)


def cells(units: np.ndarray, budget: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: the rows that enter a cell, the cells, and whether a row only visits it.

    A cell is twice the block's radius wide. A row lives in one and visits the smaller ones
    within the radius, so two rows within the radius of each other meet in exactly one cell.
    """
    radius = np.sqrt(budget) + SLACK
    width = 2.001 * radius
    number = lambda places: ((places[:, 0] + (1 << 19)) << 20) + places[:, 1] + (1 << 19)
    for block in range(units.shape[1] // BLOCK_SIZE):
        at = units[:, block * BLOCK_SIZE: block * BLOCK_SIZE + GRID_SIZE]
        low, high = (np.floor((at + move) / width).astype(np.int64) for move in (-radius, radius))
        home = number(np.floor(at / width).astype(np.int64))
        yield block, np.arange(len(units)), home, np.zeros(len(units), bool)
        for corner in product((False, True), repeat=GRID_SIZE):
            # The same cell reached by two corners counts for the lower one.
            new = ~((low == high) & np.array(corner)).any(axis=1)
            there = number(np.where(corner, high, low))
            rows = np.flatnonzero(new & (there < home))
            yield block, rows, there[rows], np.ones(len(rows), bool)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after joining the rows ``a[i]`` and ``b[i]``."""
    while True:
        one, two = labels[a], labels[b]
        if (one == two).all():
            return labels
        to = np.arange(len(labels))
        np.minimum.at(to, np.maximum(one, two), np.minimum(one, two))
        while (to != to[to]).any():
            to = to[to]
        labels = to[labels]


def count_links(units: np.ndarray, copies: np.ndarray, visits: np.ndarray, side: np.ndarray, block: int,
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row within one cell, and component labels made of these links.

    Rows of one ``side`` aren't compared if there are two sides. A pair within budget in
    an earlier block was counted there.
    """
    budget = 2 * (1 - least) / (units.shape[1] // BLOCK_SIZE) + SLACK
    links, labels = np.zeros(len(units), np.int64), np.arange(len(units))
    both = side.any() and not side.all()
    own = np.ascontiguousarray(units[:, block * BLOCK_SIZE: (block + 1) * BLOCK_SIZE])
    squares = (own * own).sum(axis=1)
    for i in range(0, len(units), TILE):
        for j in range(i, len(units), TILE):
            a, b = slice(i, i + TILE), slice(j, j + TILE)
            near = squares[a, None] + squares[None, b] - 2 * own[a] @ own[b].T <= budget + SLACK
            near &= ~(visits[a, None] & visits[None, b])
            if both:
                near &= side[a, None] != side[None, b]
            one, two = np.nonzero(near)
            one, two = one + i, two + j
            one, two = one[one < two], two[one < two]
            for first in range(0, len(one), 1 << 16):
                x, y = one[first: first + (1 << 16)], two[first: first + (1 << 16)]
                apart = (units[x] - units[y]) ** 2
                apart = apart.reshape(len(x), -1, BLOCK_SIZE).sum(axis=2) <= budget
                linked = (apart.argmax(axis=1) == block) & apart[:, block] & ((units[x] * units[y]).sum(axis=1) >= least)
                x, y = x[linked], y[linked]
                links += np.bincount(x, copies[y], len(units)).astype(np.int64) + np.bincount(y, copies[x], len(units)).astype(np.int64)
                labels = merge_labels(labels, x, y)
    return links, labels


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, least: float = 0.93, chunk_size: int = 4096, vector: str = "embedding",
                 label: str = "label", key: str = "vec_id") -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked when their cosine, in double precision, is at least
    ``least``. ``n_links`` counts the other rows linked to a row, ``component_id`` is the
    smallest key reachable by links, ``kept`` tells whether that is the row's own.

    The squared distance of linked unit vectors is at most 2 - 2 * ``least``, so it stays
    within an equal share of that in one of the blocks of the rotated vectors at least.
    Rows are joined by grid cells of each block, and each pair is decided on the whole
    vectors in the first block that brings it together; only counts and a spanning forest
    leave a task, never pairs. Equal vectors are compared once. Crowded cells are split
    into chunks of about ``chunk_size`` rows that are compared two at a time.

    Null keys, null labels, and vectors that are null, empty, zero or hold nulls or
    non-finite numbers link with nothing, nor do vectors of different length. Repeated
    rows are linked with each other. Other columns aren't read.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("usable", F.col("key").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
    distinct = rows.where("usable").groupBy("label", "vector").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    # Two vectors may have one key, so a node is named by its key and a hash of its vector.
    distinct = stored(distinct.select(F.struct("key", F.xxhash64("label", "vector").alias("hash")).alias("node"), "label", "vector", "copies"), "vectors")
    inputs = distinct.select("node", "label", "vector", "copies", F.size("vector").alias("size"))

    def enter(batches: Iterator[pa.RecordBatch], with_vectors: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(4).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units = rotated_units(_matrix(part.column(2)))
                for block, at, cell, visits in cells(units, 2 * (1 - least) / (units.shape[1] // BLOCK_SIZE)):
                    taken = part.take(pa.array(at)) if with_vectors else part.select(["label", "size"]).take(pa.array(at))
                    places = [pa.array(np.full(len(at), block, np.int32)), pa.array(cell), pa.array(visits)]
                    yield pa.RecordBatch.from_arrays([*taken.columns, *places], [*taken.schema.names, "block", "cell", "visits"])

    empty = inputs.select("*", F.lit(0).alias("block"), F.lit(0).cast("long").alias("cell"), F.lit(False).alias("visits"))
    entered = inputs.mapInArrow(lambda batches: enter(batches, True), empty.schema)
    places = ["label", "size", "block", "cell"]
    narrow = inputs.mapInArrow(lambda batches: enter(batches, False), empty.select("label", "size", "block", "cell", "visits").schema)
    crowd = narrow.groupBy(*places).agg(F.count("*").alias("rows"), F.count_if(~F.col("visits")).alias("living"))
    crowd = crowd.where("rows > 1 and living > 0").select(*places, F.ceil(F.col("rows") / chunk_size).cast("int").alias("chunks"))
    dealt = paired_chunks(entered.join(crowd, places), "node")

    def compare(table: pa.Table) -> pa.Table:
        units = rotated_units(_matrix(table.column("vector")))
        side = table.column("side").to_numpy()
        if table.column("one")[0].as_py() == table.column("two")[0].as_py():
            side = np.zeros(len(units), bool)
        elif side.all() or not side.any():
            return table.select(["node"]).slice(0, 0).append_column("root", table.column("node").slice(0, 0)).append_column("links", pa.array([], pa.int64()))
        links, labels = count_links(units, table.column("copies").to_numpy(), table.column("visits").to_numpy(), side, table.column("block")[0].as_py(), least)
        found = pa.array(np.flatnonzero(links))
        return pa.table({"node": table.column("node").take(found), "root": table.column("node").take(pa.array(labels[found.to_numpy()])), "links": links[found.to_numpy()]})

    schema = inputs.select("node", F.col("node").alias("root"), F.lit(0).cast("long").alias("links")).schema
    found = stored(dealt.groupBy(*places, "one", "two").applyInArrow(compare, schema), "vector-links")
    components = connected_components(found.select("node", "root"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component.key", "node.key").alias("component"))
    linked = rows.where("usable").join(known, ["label", "vector"]).select("key", "links", "component")
    alone = rows.where("not usable").select("key", F.lit(0).cast("long"), "key")
    return linked.union(alone).select(
        F.col("key").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("key").eqNullSafe(F.col("component")).alias("kept"))
