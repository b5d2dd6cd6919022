"""Near duplicates among texts: Order MinHash finds candidates, banded alignment decides."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_arrays as ta
from vitrine.llm.components import connected_components, paired_chunks, stored

SHORT = 80, 100  # words: below the first, texts are sketched by word pairs, above the second by longer runs
BLOCK = 256  # words aligned before the band moves on
SKETCH_CELLS = 500_000  # shingles times sketches held at once
CHUNK_BYTES, CHUNK_TEXTS = 4_000_000, 1000  # of a bucket, compared in one task


def shingles(words: ta.Words, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n_words`` lower-case words, and the number of them in each text.

    A text with fewer words is one shingle, one without a word none.
    """
    sizes = np.diff(words.offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - n_words + 1, 1), 0)
    starts = ta.ragged_positions(words.offsets[:-1], counts)
    ends = np.minimum(starts + n_words, np.repeat(words.offsets[1:], counts))
    return ta.range_hashes(words.hashes, starts, ends), counts


def label_occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Make repeated shingles of one text distinct: the first, second, ... occurrence differ."""
    owned = ta.mix(hashes + np.repeat(np.arange(len(counts), dtype=np.uint64), counts) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(owned, kind="stable")
    at = np.arange(len(order))
    new = np.concatenate(([True], np.diff(owned[order]) != 0))[: len(order)]
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return ta.mix(hashes + occurrence * np.uint64(0xA0761D6478BD642F), 1)


def word_lists(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Hashes of the lower-case words of each text."""
    words = ta.Words(texts)
    return np.split(words.hashes, words.offsets[1:-1])


def order_sketches(words: ta.Words, n_words: int, n_sketches: int, n_minima: int) -> list[np.ndarray]:
    """Order MinHash of each text: per sketch, the ``n_minima`` smallest shingles in text order.

    Two texts agree in a sketch with a probability near the ``n_minima``-th power of their
    similarity, and only if the shingles stand in the same order.
    """
    hashes, counts = shingles(words, n_words)
    labels = label_occurrences(hashes, counts)
    factors = ta.mix(np.arange(n_sketches, dtype=np.uint64), 2) | np.uint64(1)
    place = ta.mix(np.arange(n_minima, dtype=np.uint64), 3) | np.uint64(1)
    sketches, first = [], 0
    for n in counts.tolist():
        own = labels[first: first + n]
        first += n
        if not n:
            sketches.append(np.zeros(0, np.int64))
            continue
        if n > n_minima:
            # A few sketches at a time if the text is long.
            parts = np.array_split(factors[:, None], min(n_sketches, 1 + n_sketches * n // SKETCH_CELLS))
            chosen = np.sort(np.concatenate([np.argpartition(own * part, n_minima - 1, axis=1)[:, :n_minima] for part in parts]), axis=1)
        else:
            chosen = np.broadcast_to(np.arange(n), (n_sketches, n))
        sketches.append(ta.mix((own[chosen] * place[: chosen.shape[1]]).sum(axis=1, dtype=np.uint64) ^ factors).view(np.int64))
    return sketches


def text_sketches(texts: Sequence[str | None], n_words: int, n_sketches: int, n_minima: int) -> list[np.ndarray]:
    """Sketches of runs of ``n_words`` words, and of word pairs for short texts, where one change breaks most longer runs.

    Texts of middle length have both, so that they meet shorter and longer ones.
    """
    words = ta.Words(texts)
    sizes = np.diff(words.offsets)
    found = order_sketches(words, n_words, n_sketches, n_minima)
    if (sizes <= SHORT[1]).any():
        pairs = order_sketches(words, 2, n_sketches, n_minima + 1)
        found = [p if n < SHORT[0] else np.concatenate((f, p)) if n <= SHORT[1] else f for n, f, p in zip(sizes, found, pairs)]
    return found


def common_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence whose places differ by at most about ``band``.

    A row of the alignment is one integer of which every bit stands for a place in ``a``
    within the band, so memory follows the band, not the texts.
    """
    where: dict[int, list[int]] = {}
    for i, value in enumerate(a.tolist()):
        where.setdefault(value, []).append(i)
    common = low = high = row = 0
    for first in range(0, len(b), BLOCK):
        top = min(len(a), first + BLOCK + band)
        row |= ((1 << (top - high)) - 1) << (high - low)
        gone = min(max(0, first - band), top) - low
        common += gone - (row & ((1 << gone) - 1)).bit_count()
        row, low, high = row >> gone, low + gone, top
        full, places = (1 << (high - low)) - 1, {}
        for value in b[first: first + BLOCK].tolist():
            if value not in places:
                places[value] = sum(1 << (i - low) for i in where.get(value, ()) if low <= i < high)
            if hit := row & places[value]:
                row = ((row + hit) | (row - hit)) & full
    return common + (high - low) - row.bit_count()


def are_similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether words in common order are at least the share ``least`` of all words of both."""
    total = len(a) + len(b)
    needed = least * total / (1 + least) - 1e-9
    if not total or min(len(a), len(b)) < needed:
        return False
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b, n = a[head:], b[head:], n - head
    differ = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    same = head + tail
    if same + min(np.isin(a, b).sum(), np.isin(b, a).sum()) < needed:
        return False
    return same >= needed or same + common_in_order(a, b, int(total - 2 * needed) + 1) >= needed


def _sketched(docs: DataFrame, key: str, text: str, n_words: int, n_sketches: int, n_minima: int) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), F.unhex(F.md5(text)).alias("copy"), F.octet_length(text).alias("size"), F.col(text).alias("text"))
    schema = rows.select("key", "copy", "size", F.expr("cast(null as array<bigint>)").alias("sketches")).schema

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3).to_pylist()
            found = [s for a, b in ta.chunks(texts) for s in text_sketches(texts[a:b], n_words, n_sketches, n_minima)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], schema.names)

    return rows.mapInArrow(sketch, schema)


def _similar_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those pairs (a, b) of texts that pass the alignment."""
    first, second = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    rows = pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            both = [batch.column(2).to_pylist(), batch.column(3).to_pylist()]
            for i in range(0, len(batch), 64):
                passed += [are_similar(a, b, least) for a, b in zip(*(word_lists(texts_[i: i + 64]) for texts_ in both))]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return rows.mapInArrow(align, pairs.select("a", "b").schema)


def shared_counts(labels: np.ndarray, counts: np.ndarray, width: int = 4096) -> np.ndarray:
    """Number of labels that every two texts share; the labels of one text are distinct."""
    _, column, uses = np.unique(labels, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(counts)), counts)[uses[column] > 1]
    _, column = np.unique(column[uses[column] > 1], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, n = np.zeros((len(counts), len(counts)), np.float32), int(column[-1]) + 1 if len(column) else 0
    for first in range(0, n, width):
        own = slice(*np.searchsorted(column, (first, first + width)))
        holds = np.zeros((len(counts), min(width, n - first)), np.float32)
        holds[owner[own], column[own] - first] = 1
        shared += holds @ holds.T
    return shared


def links_between(texts: Sequence[str], groups: np.ndarray, side: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join different groups of texts: (i, j), until no pair of groups is left to join.

    Counts of shared words rule out nearly all pairs; the rest are aligned. Texts of one
    side aren't compared if there are two sides.
    """
    parts = word_lists(texts)
    hashes, counts = np.concatenate(parts), np.array([len(p) for p in parts])
    total = counts[:, None] + counts
    needed = least * total / (1 + least)
    open_ = (shared_counts(label_occurrences(hashes, counts), counts) >= needed - 1e-3) & (groups[:, None] != groups) & (total > 0)
    if side.any() and not side.all():
        open_ &= side[:, None] != side
    groups, found = groups.copy(), []
    for i, j in zip(*np.nonzero(np.triu(open_))):
        if groups[i] != groups[j] and are_similar(parts[i], parts[j], least):
            found.append((int(i), int(j)))
            groups[groups == groups[j]] = groups[i]
    return found


def _links_between_components(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between components whose texts meet in a bucket.

    Only buckets that hold several components are read, and of those with the same members
    only one.
    """
    whole = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.sum("size").alias("bytes"),
        F.bit_xor(F.xxhash64("copy")).alias("set"), F.bit_xor(F.xxhash64(F.lit(1), "copy")).alias("set2"))
    chunks = F.ceil(F.greatest(F.col("n") / CHUNK_TEXTS, F.col("bytes") / CHUNK_BYTES)).cast("int").alias("chunks")
    open_ = whole.where("low < high").groupBy("n", "set", "set2", "bytes").agg(F.min("bucket").alias("bucket")).select("bucket", chunks)
    dealt = paired_chunks(members.select("bucket", "copy", "component").join(open_, "bucket"), "copy").join(texts, "copy")

    def compare(table: pa.Table) -> pa.Table:
        # A fixed order, so that a task that runs again finds the same links.
        table = table.sort_by("copy")
        side = table.column("side").to_numpy()
        component = table.column("component").combine_chunks()
        alone = table.column("one")[0].as_py() == table.column("two")[0].as_py()
        found = []
        if alone or (side.any() and not side.all()):
            groups = component.dictionary_encode().indices.to_numpy()
            found = links_between(table.column("text").to_pylist(), groups, side, least)
        return pa.table({name: component.take(pa.array([link[at] for link in found], pa.int64())) for at, name in enumerate("ab")})

    schema = members.select(F.col("component").alias("a"), F.col("component").alias("b")).schema
    return dealt.groupBy("bucket", "one", "two").applyInArrow(compare, schema)


def group_near_duplicates(docs: DataFrame, least: float = 0.8, n_words: int = 5, n_sketches: int = 40, n_minima: int = 2,
                          text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``group_id``, ``copy`` (a digest of its text) and ``kept``.

    Two texts are linked when the words that they share in the same order are at least
    ``least`` of all words of both. Letter case and punctuation don't count. Groups are the
    connected components of the links, named by their smallest key; ``kept`` is true for the
    document of that key. Candidates are texts that agree in one of ``n_sketches`` sketches of
    runs of ``n_words`` words. If the changed words are spread evenly, a pair at a similarity of
    0.8 is missed about once in 500, one at 0.85 once in 100,000.

    Exact copies are compared once, as one text. In each bucket (texts with one sketch in
    common) all texts are first aligned with the one that meets the most others, which
    joins most groups of copies by as many alignments as they have members. Buckets that
    then still hold several groups are compared as a whole, in chunks of bounded size, so
    no link between groups is lost; only links leave these tasks, never all pairs.

    Null texts are in no group (``group_id`` is their own key) and kept. Texts without a
    word are only grouped with exact copies. Rows repeated exactly have equal results. A
    null key is used only if no copy of the text has another. Other columns aren't read.
    """
    sketched = stored(_sketched(docs, key, text, n_words, n_sketches, n_minima), "sketches")
    nodes = sketched.where("copy is not null").groupBy("copy").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("sketches").alias("sketches"))
    members = nodes.select("copy", "key", "size", F.explode("sketches").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    # The text that meets the most others is the likeliest origin of the copies around it.
    meetings = members.groupBy("copy").agg(F.sum("n").alias("meetings"))
    hubs = members.join(meetings, "copy").groupBy("bucket").agg(F.max(F.struct("meetings", "copy")).alias("hub"))
    pairs = members.join(hubs, "bucket").select(F.col("hub.copy").alias("a"), F.col("copy").alias("b")).where("a != b").distinct()

    wanted = members.select("copy", F.col("key").alias("first_key")).distinct()
    texts = docs.select(F.unhex(F.md5(text)).alias("copy"), F.col(key).alias("own_key"), F.col(text).alias("text"))
    # Joined on the key as well, so that the copies of a frequent text are spread over tasks.
    texts = texts.join(wanted.withColumnRenamed("copy", "own_copy"), (F.col("copy") == F.col("own_copy")) & F.col("own_key").eqNullSafe(F.col("first_key")))
    texts = stored(texts.select("copy", "text").dropDuplicates(["copy"]), "texts")

    components = connected_components(_similar_pairs(pairs, texts, least)).toDF("copy", "component")
    members = members.join(components, "copy", "left").select("bucket", "copy", "size", F.coalesce("component", "copy").alias("component"))
    joined = connected_components(_links_between_components(members, texts, least)).toDF("found", "joined")

    named = nodes.select("copy", "key").join(components, "copy", "left").withColumn("found", F.coalesce("component", "copy"))
    named = named.join(joined, "found", "left").select("copy", "key", F.coalesce("joined", "found").alias("component"))
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "copy")).alias("first")
    heads = named.groupBy("component").agg(first)
    heads = named.join(heads, "component").select("copy", F.col("first.key").alias("group_id"), F.col("first.copy").alias("first_copy"))
    found = sketched.select("key", "copy").join(heads, "copy", "left")
    alone = F.col("copy").isNull()
    return found.select(
        F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("group_id")).alias("group_id"), "copy",
        (alone | (F.col("copy") == F.col("first_copy")) & F.col("key").eqNullSafe(F.col("group_id"))).alias("kept"))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all documents with a null text stay.

    Settings are those of ``group_near_duplicates``. Of rows repeated exactly one stays.
    """
    groups = group_near_duplicates(docs, text=text, key=key, **settings)
    digest, own = "vitrine_copy", "vitrine_key"
    kept = groups.where("kept and copy is not null").select(F.col("copy").alias("vitrine_kept"), F.col(key).alias(own)).distinct()
    chosen = docs.withColumn(digest, F.unhex(F.md5(text)))
    chosen = chosen.join(kept, (F.col(digest) == F.col("vitrine_kept")) & F.col(key).eqNullSafe(F.col(own))).dropDuplicates([digest])
    return chosen.select(*docs.columns).union(docs.where(F.col(text).isNull()))
