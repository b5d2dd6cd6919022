"""Packing documents into fixed-length training sequences with hardly any padding."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from vitrine.llm.byte_pairs import read_vocabulary, tokenizer_file
from vitrine.llm.components import stored
from vitrine.llm.token_counts import encoder

ROW_BYTES = 16  # that a row counts besides its text
RUN = 100  # copies of a row that one task writes out in a row

Piece = tuple[int, int, int]  # document, start, length


class BinTree:
    """Tournament tree over bins: each node knows the largest free space below it."""

    def __init__(self, n_bins: int, capacity: int):
        self.leaves = 1 << max(0, (n_bins - 1).bit_length())
        self.free = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put an item into the first bin with room for it and return that bin's number."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        free[node] -= size
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return bin_


def first_fit_decreasing(items: list[Piece], capacity: int) -> list[list[Piece]]:
    """Put the largest items first, each into the first bin that has room for it."""
    tree, bins = BinTree(len(items), capacity), []
    for item in sorted(items, key=lambda piece: (-piece[2], piece)):
        at = tree.take(item[2])
        if at == len(bins):
            bins.append([])
        bins[at].append(item)
    return bins


def fill_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fill the gaps of fuller bins from the emptiest ones, cutting a piece where needed.

    At most one bin stays below capacity. Its pieces are cut into bins whose lengths are
    powers of two, which need no padding.
    """
    bins = sorted(bins, key=lambda pieces: -sum(p[2] for p in pieces))
    giver = len(bins) - 1
    for taker, pieces in enumerate(bins):
        gap = capacity - sum(p[2] for p in pieces)
        while gap and taker < giver:
            doc, start, length = bins[giver].pop()
            moved = min(gap, length)
            pieces.append((doc, start + length - moved, moved))
            if moved < length:
                bins[giver].append((doc, start, length - moved))
            gap -= moved
            giver -= not bins[giver]
    bins = [pieces for pieces in bins if pieces]
    if bins and (rest := sum(p[2] for p in bins[-1])) < capacity:
        pieces = bins.pop()[::-1]
        for bit in reversed(range(rest.bit_length())):
            room = rest & 1 << bit
            if room:
                bins.append([])
            while room:
                doc, start, length = pieces.pop()
                moved = min(room, length)
                bins[-1].append((doc, start, moved))
                if moved < length:
                    pieces.append((doc, start + moved, length - moved))
                room -= moved
    return bins


def pack_lengths(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every position of every document exactly once."""
    full = [[(doc, start, capacity)] for doc, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rests = [(doc, n - n % capacity, n % capacity) for doc, n in enumerate(lengths) if n % capacity]
    return full + fill_gaps(first_fit_decreasing(rests, capacity), capacity)


def deal_rows(docs: DataFrame, group_bytes: int, text: str, key: str) -> DataFrame:
    """``group``, ``key`` and ``text`` of all rows, dealt by hash into groups of about ``group_bytes``.

    Rows that repeat so often that they would fill half a group are counted, and the copies
    dealt one by one by their number, so a rerun gives the same groups.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("hash"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    sums = rows.groupBy("hash").agg(F.count("*").alias("n"), F.sum(size).alias("bytes"))
    sums = stored(sums.groupBy(F.when((F.col("n") > 1) & (F.col("bytes") > group_bytes / 2), F.col("hash")).alias("hash")).agg(F.sum("bytes").alias("bytes")), "repeated")
    groups = max(1, math.ceil((sums.agg(F.sum("bytes")).first()[0] or 0) / group_bytes))
    # At most two for each group.
    often = F.broadcast(sums.where("hash is not null").select("hash"))
    dealt = [F.pmod("hash", F.lit(groups)).alias("group"), "key", "text"]
    if sums.where("hash is not null").isEmpty():
        return rows.select(*dealt)
    single = rows.join(often, "hash", "left_anti").select(*dealt)
    counted = rows.join(often, "hash", "left_semi").groupBy("hash", "key", "text").agg(F.count("*").alias("n"))
    # Runs of copy numbers go to many tasks before the rows are written out.
    runs = counted.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(RUN).cast("long"))))
    runs = runs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "hash", "first")
    copies = runs.withColumn("copy", F.explode(F.sequence("first", F.least(F.col("first") + RUN, F.col("n")) - 1)))
    return single.union(copies.select(F.pmod(F.xxhash64("hash", "copy"), F.lit(groups)).alias("group"), "key", "text"))


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 1024, end_id: int = 0,
                   group_bytes: int = 2_000_000, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of all documents, packed into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``; a null or empty text is that id
    alone. Documents are dealt at random (by a hash of key and text) into groups of about
    ``group_bytes`` of text, and each group is packed on its own: whole runs of
    ``capacity`` tokens first, then first-fit decreasing for what is left, then gaps are
    filled by cutting. A sequence is full or a power of two long, so none needs padding.

    One row per piece: ``key``, ``start`` (the document's tokens before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are packed as separate documents; other
    columns are not read. An empty table gives no rows. A task holds one group; only a
    single document longer than that makes a larger one.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path or tokenizer_file()))
    rows = deal_rows(docs, group_bytes, text, key)
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([rows.schema["key"], StructField("token_ids", BinaryType()), *(StructField(name, LongType()) for name in longs)])

    def pack(table: pa.Table) -> pa.Table:
        # A fixed order, so that a task that runs again gives the same sequences.
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        ids, counts = encoder(vocabulary.value).encode(table.column("text").to_pylist())
        ends = np.cumsum(counts)
        ids = np.insert(ids, ends, end_id).astype("<u4")
        counts = counts + 1
        firsts = np.cumsum(counts) - counts
        first_sequence = table.column("group")[0].as_py() << 32
        docs_, starts, sizes, sequences, offsets = [], [], [], [], []
        for number, pieces in enumerate(pack_lengths(counts.tolist(), capacity)):
            offset = 0
            for doc, start, size in pieces:
                docs_.append(doc)
                starts.append(start)
                sizes.append(size)
                sequences.append(first_sequence + number)
                offsets.append(offset)
                offset += size
        data = [ids[firsts[doc] + start: firsts[doc] + start + size].tobytes() for doc, start, size in zip(docs_, starts, sizes)]
        return pa.table({
            "key": table.column("key").take(pa.array(docs_, pa.int64())), "token_ids": pa.array(data, pa.binary()),
            "start": starts, "length": sizes, "doc_tokens": counts[docs_], "sequence_id": sequences, "offset": offsets})

    packed = rows.groupBy("group").applyInArrow(pack, schema)
    return packed.select(F.col("key").alias(key), "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")
