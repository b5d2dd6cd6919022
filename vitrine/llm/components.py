"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder in the cluster's shared folder and read again.

    Later steps then start from files that outlive any executor.
    """
    path = f"{shared_folder(rows.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def paired_chunks(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each group into chunks and bring every two chunks together.

    ``rows`` has the group's number of chunks as ``chunks``; a row's chunk follows from a hash
    of ``key``. The chunks ``one`` and ``two`` meet under these numbers, and ``side`` tells
    them apart; with ``one`` = ``two`` a chunk is alone. So all pairs of a large group can be
    compared in many tasks of bounded size.
    """
    dealt = rows.withColumn("own", F.pmod(F.xxhash64(key), "chunks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    sides = {"one": F.least("own", "other"), "two": F.greatest("own", "other"), "side": F.col("own") > F.col("other")}
    return dealt.withColumns(sides).drop("chunks", "own", "other")


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has two columns of node ids of one type; their direction, repeated links and
    links of a node to itself don't matter, and links with a null are left out. The
    component is named by its smallest node. Each step hangs all neighbours of a node on
    the smallest one among them, first larger neighbours, then smaller ones, until only
    stars are left; that takes few steps even for long chains. Nodes with very many links
    only enter through minima, which combine before the shuffle, and joins.
    """
    first, second = (F.col(f"`{name}`") for name in links.columns)
    edges = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(first != second)
    edges = stored(edges.distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = _smallest(both).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _smallest(larger)
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least).distinct(), "links")
        # Stars: every node hangs on one other, which hangs on none.
        hung = edges.groupBy("a").count()
        open_ = hung.where("count > 1").select("a").union(edges.join(hung.select(F.col("a").alias("b")), "b", "left_semi").select("a"))
        if open_.isEmpty():
            break
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).toDF("node", "component")
