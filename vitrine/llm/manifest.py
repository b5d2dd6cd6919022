"""Merkle tree over a dataset: one digest for all rows, and a proof for each of them.

Every group of rows (a source, say) has a tree of its own, and their roots are the leaves of one more
tree. A tree is held in blocks of four levels, each built in one task; the roots of one tier
of blocks are the leaves of the next. Inside a block the nodes lie in van Emde Boas order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import stored
from vitrine.operators.ordering import running_totals

ARITY = 16  # nodes under one digest
LEVELS = 4  # of a block, leaves and root included
LEAVES = ARITY ** (LEVELS - 1)  # of a block
FOREST = "*"  # the tree over the roots of all others
PATH = "array<struct<before: string, after: string>>"  # siblings on both sides of a node, from its own level upwards


def tree_size(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (0 is the root) of a tree with ``levels`` levels.

    Van Emde Boas order: the tree is cut at half its height; the upper part is laid out
    first, then the lower ones from left to right, each cut in the same way. A node and its
    nearest relatives then lie close together whatever the size of a page or cache line.
    """
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth, index)
    below = ARITY ** (depth - upper)
    return tree_size(upper) + index // below * tree_size(levels - upper) + addresses(levels - upper, depth - upper, index % below)


def row_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 in lower-case hex over the columns' text, each led by its length in bytes; ``-`` is a null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def build_nodes(leaves: list[str], levels: int) -> bytes:
    """All nodes of a block as 32-byte digests; places without a node hold zeros."""
    nodes, row = np.zeros((tree_size(levels), 32), np.uint8), leaves
    for depth in reversed(range(levels)):
        nodes[addresses(levels, depth, np.arange(len(row)))] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        row = [sha256("".join(row[i: i + ARITY]).encode()).hexdigest() for i in range(0, len(row), ARITY)]
    return nodes.tobytes()


def paths(nodes: bytes, levels: int, n_leaves: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of a block its siblings before and after it, level by level up to the block's root."""
    table, rows, count = np.frombuffer(nodes, np.uint8).reshape(-1, 32), [], n_leaves
    for depth in range(levels - 1, 0, -1):
        rows.append((table[addresses(levels, depth, np.arange(count))].tobytes().hex(), count))
        count = -(-count // ARITY)
    for i in range(n_leaves):
        path = []
        for row, count in rows:
            first = i - i % ARITY
            path.append((row[64 * first: 64 * i], row[64 * (i + 1): 64 * min(first + ARITY, count)]))
            i //= ARITY
        yield path


def _blocks(nodes: DataFrame) -> DataFrame:
    """One tier of blocks over nodes (tree, position, digest, n), n being the nodes of the tree at this level."""
    rows = nodes.select("tree", F.expr(f"position div {LEAVES}").alias("block"), "position", "digest", "n")

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        n, size, levels = table.column("n")[0].as_py(), len(table), LEVELS
        if n <= LEAVES:
            levels = next(k for k in range(1, LEVELS + 1) if ARITY ** (k - 1) >= n)
        found = build_nodes(table.column("digest").to_pylist(), levels)
        return pa.table({**{k: table.column(k)[:1] for k in ("tree", "block")}, "size": [size], "levels": [levels], "nodes": [found],
                         "digest": [found[:32].hex()], "n": [-(-n // LEAVES)]})

    return rows.groupBy("tree", "block").applyInArrow(build, "tree string, block long, size long, levels long, nodes binary, digest string, n long")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over the nodes, blocks over the roots of these, and so on until each tree has one root."""
    tiers = [stored(_blocks(nodes), "manifest")]
    while not (open_ := tiers[-1].where("n > 1")).isEmpty():
        tiers.append(stored(_blocks(open_.withColumnRenamed("block", "position")), "manifest"))
    return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """Columns ``tree`` and ``digest`` of all finished trees."""
    found = [tier.where("n = 1").select("tree", "digest") for tier in tiers]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def _climb(blocks: DataFrame) -> DataFrame:
    """Path of every leaf (tree, position) of the blocks up to the very top; blocks have their own as ``path``."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [path + [(s["before"], s["after"]) for s in row["path"]] for path in paths(row["nodes"], row["levels"], row["size"])]
                steps = [[{"before": b, "after": a} for b, a in path] for path in found]
                first = row["block"] * LEAVES
                kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(found), pa.string()), pa.array(range(first, first + len(found)), pa.int64()), pa.array(steps, kind)], ["tree", "position", "path"])

    return blocks.select("tree", "block", "size", "levels", "nodes", "path").mapInArrow(climb, f"tree string, position long, path {PATH}")


def _with_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with their paths; ``tops`` has the path of each tree's root."""
    blocks = None
    for tier in reversed(tiers):
        own = tier.where("n = 1").join(tops, "tree")
        if blocks is not None:
            own = own.unionByName(tier.where("n > 1").join(_climb(blocks).withColumnRenamed("position", "block"), ["tree", "block"]))
        blocks = own
    return blocks


class Manifest(NamedTuple):
    """``leaves``: tree, position, key, digest; ``tiers`` and ``forest``: blocks of the trees and of the tree over
    their roots, lowest first; ``roots``: position, tree and digest of each tree."""

    leaves: DataFrame
    tiers: list[DataFrame]
    roots: DataFrame
    forest: list[DataFrame]


def build_manifest(rows: DataFrame, columns: Iterable[str], group: str = "source", key: str = "doc_id",
                   presented: Column | None = None) -> Manifest:
    """Merkle tree over ``rows``: a digest of ``columns`` per row, a tree per ``group``, one over all groups.

    In a group the rows ascend by ``key``, null first, and repeated keys by digest; groups ascend
    bytewise, null first. Every 16 consecutive digests become one until one is left. Empty and very
    long texts need no special care; a null differs from an empty text. Rows repeated exactly are leaves
    of their own. An empty table has an empty manifest. ``presented`` is a digest to hold
    against the manifest later (by default the row's own). Other columns aren't read.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    digest = row_digest(columns)
    leaves = stored(rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), (digest if presented is None else presented).alias("presented"), F.lit(1).alias("one")), "leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    placed = running_totals(leaves, ["key", "digest"], {"position": "one"}, ["tree"])
    placed = stored(placed.join(sizes, "tree").drop("one"), "leaves")
    tiers = _tiers(placed)
    roots = running_totals(_roots(tiers).withColumn("one", F.lit(1)), ["tree"], {"position": "one"}).drop("one")
    over = roots.select(F.lit(FOREST).alias("tree"), "position", "digest", F.lit(roots.count()).cast("long").alias("n"))
    return Manifest(placed, tiers, roots, _tiers(over))


def check_rows(manifest: Manifest) -> DataFrame:
    """One row per leaf: ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    The proof of a leaf is its siblings at every level; ``proof_sha256`` is their digest. Folding the
    digest that was presented with the proof gives ``folded_root``, which equals the root only if the row is unchanged.
    """
    spark = manifest.leaves.sparkSession
    top = _roots(manifest.forest).first()
    root = top["digest"] if top else None
    path = _climb(_with_paths(manifest.forest, spark.createDataFrame([(FOREST, [])], f"tree string, path {PATH}")))
    tops = path.select("position", "path").join(manifest.roots, "position").select("tree", "path", F.col("digest").alias("subroot"))
    blocks = _with_paths(manifest.tiers, tops.drop("subroot")).join(tops.select("tree", "subroot"), "tree")
    leaves = manifest.leaves.withColumn("block", F.expr(f"position div {LEAVES}"))
    schema = leaves.select("key", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified")).schema

    def check(own: pa.Table, block: pa.Table) -> pa.Table:
        own, about = own.sort_by("position"), block.to_pylist()[0]
        above = [(s["before"].encode(), s["after"].encode()) for s in about["path"]]
        rest, proofs, folded = b"".join(b + a for b, a in above), [], []
        for digest, path in zip(own.column("presented").to_pylist(), paths(about["nodes"], about["levels"], about["size"])):
            steps = [(b.encode(), a.encode()) for b, a in path]
            proofs.append(sha256(b"".join([b + a for b, a in steps] + [rest])).hexdigest())
            for before, after in steps + above:
                digest = sha256(before + digest.encode() + after).hexdigest()
            folded.append(digest)
        same = [[value] * len(own) for value in (about["subroot"], root)]
        return pa.table([own.column("key"), own.column("digest"), *same, proofs, folded, [d == root for d in folded]], schema.names)

    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, schema)
