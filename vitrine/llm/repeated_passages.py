"""Byte strings that occur more than once in a corpus, found by merging Burrows-Wheeler transforms.

Only windows that share their anchor (the 128 bytes in them with the smallest hash) can be equal.
So stretches of text around anchors that occur once are left out, and the rest is dealt by
anchor into buckets. A bucket is cut into shards; each is sorted on its own, and the
transforms of the shards are then merged without sorting their suffixes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_arrays as ta
from vitrine.llm.components import stored

ANCHOR = 128  # bytes
STEP = 100  # bytes of one symbol of the transforms
PIECE = 1 << 20  # bytes of a long text handled at once
SHARD = 1 << 17  # bytes sorted at once
BUCKET = 1 << 19  # bytes of the stretches that meet in one task
HOT = 1 << 20  # bytes of stretches with one anchor, above which these are dealt by whole windows


def _byte_values() -> np.ndarray:
    return ta.mix(np.arange(256, dtype=np.uint64), 5)


def anchored_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of all runs of windows with the same anchor, and the anchors' hashes."""
    found = []
    for at in range(0, max(0, len(data) - length + 1), PIECE):
        piece = np.frombuffer(data, np.uint8)[at: at + PIECE + length - 1]
        places = np.arange(len(piece) - ANCHOR + 1)
        hashes = ta.range_hashes(_byte_values()[piece], places, places + ANCHOR)
        # Of equal hashes the first place counts: it stands in the low bits.
        low = np.uint64((1 << 22) - 1)
        keys = (hashes & ~low) | places.astype(np.uint64)
        # The smallest key of every window, from smallest ones since and until block borders.
        width, n = length - ANCHOR + 1, len(piece) - length + 1
        blocks = np.pad(keys, (0, -len(keys) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
        until = np.minimum.accumulate(blocks, axis=1).ravel()
        since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = (np.minimum(since[:n], until[width - 1: width - 1 + n]) & low).astype(np.int64)
        firsts = np.flatnonzero(np.diff(anchors, prepend=-1))
        found.append((firsts + at, np.append(firsts[1:], n) - 1 + at, hashes[anchors[firsts]].view(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**31."""
    return (np.sort((values.astype(np.uint64) << np.uint64(32)) | np.arange(len(values), dtype=np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of numbers below 2**31."""
    return np.unique((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64), return_inverse=True)[1]


def transform(symbols: np.ndarray, ends: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of a shard and the symbol before each: its Burrows-Wheeler transform.

    ``symbols`` has the symbol that starts at each place (0 where less than a symbol is left); texts
    end at ``ends``, which are places too. The symbol before the first ``step`` places of a text is 0.
    """
    n = len(symbols)
    text = np.searchsorted(ends, np.arange(n))
    ranks, reach = symbols, step
    while True:
        after = np.minimum(np.arange(n) + reach, n - 1)
        inside = text[after] == text
        ranks = _ranks(ranks, np.where(inside & (symbols > 0), ranks[after] + 1, 0))
        if reach >= np.diff(ends, prepend=-1).max():
            break
        reach *= 2
    suffixes = _order(ranks)
    before = np.maximum(suffixes - step, 0)
    return suffixes, np.where((suffixes >= step) & (text[before] == text[suffixes]), symbols[before], 0)


def merge_transforms(transforms: list[np.ndarray], n_short: list[int], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the sorted suffixes of all shards from their transforms alone.

    The interleave starts with one shard after the other. Each round reads the transforms in its
    order and deals the suffixes out by the symbol before them, which sorts by one more
    symbol. A border between neighbours appears in the round in which their common prefix ends, so
    suffixes that no border parts after ``rounds`` rounds share so many symbols. ``n_short``
    of each shard's suffixes, the first ones, are shorter than a symbol. Returns the shard of each
    suffix in merged order and the number of its group of equal prefixes.
    """
    whole = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.int16), [len(t) for t in transforms])
    short = np.repeat(np.arange(len(transforms), dtype=np.int16), n_short)
    group = np.zeros(len(whole), np.int64)
    for _ in range(rounds):
        read = np.empty_like(whole)
        read[np.argsort(shard, kind="stable")] = whole
        led = np.flatnonzero(read)
        led = led[_order(read[led])]
        border = np.append(True, (np.diff(read[led]) != 0) | (np.diff(group[led]) != 0))[: len(led)]
        shard = np.concatenate((short, shard[led]))
        # Short suffixes are alone in their groups.
        group = np.cumsum(np.concatenate((np.ones(len(short), bool), border)))
    return shard, group


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int, step: int = STEP, shard_size: int = SHARD) -> list[np.ndarray]:
    """For each text the places where a string of ``length`` bytes starts that occurs at least twice.

    A text counts as often as ``copies`` says.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    data = _byte_values()[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
    text = np.repeat(np.arange(len(texts)), sizes)
    left = ends[text] - np.arange(len(data))
    full = np.flatnonzero(left >= step)
    symbols = np.zeros(len(data), np.int64)
    symbols[full] = np.unique(ta.range_hashes(data, full, full + step), return_inverse=True)[1] + 1
    cuts = np.unique(np.searchsorted(ends, np.arange(0, len(data), shard_size)))
    shards, places = [], []
    for first, last in zip(cuts, np.append(cuts[1:], len(texts))):
        start, end = (ends[first - 1] + 1 if first else 0), ends[last - 1] + 1
        suffixes, before = transform(symbols[start:end], ends[first:last] - start, step)
        shards.append(before)
        places.append(suffixes + start)
    n_short = [int((symbols[p] == 0).sum()) for p in places]
    shard, group = merge_transforms(shards, n_short, length // step)
    place = np.empty(len(shard), np.int64)
    place[np.argsort(shard, kind="stable")] = np.concatenate(places)
    uses = np.bincount(group, copies[text[place]])
    starts = np.sort(place[(uses[group] > 1) & (left[place] >= length)])
    return np.split(starts - (ends - sizes + 1)[text[starts]], np.searchsorted(starts, ends[:-1]))


def _spans(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """Bytes covered by windows at sorted ``starts``, one span per run of windows that touch."""
    new = np.flatnonzero(np.diff(starts, prepend=-2 * length) > length)
    last = np.append(new[1:], len(starts)) - 1
    return [{"start": int(a), "end": int(b) + length} for a, b in zip(starts[new], starts[last])] if len(starts) else []


def stretch_spans(texts: list[bytes], copies: np.ndarray, anchors: np.ndarray, length: int) -> list[list[dict[str, int]]]:
    """Spans of repeated strings in each stretch.

    A stretch that occurs twice is repeated as a whole. So transforms are merged only for anchors
    that have a stretch which occurs once.
    """
    spans = [[{"start": 0, "end": len(t)}] for t in texts]
    open_ = np.flatnonzero(np.isin(anchors, anchors[copies == 1]))
    if len(open_):
        for i, starts in zip(open_, repeated_starts([texts[i] for i in open_], copies[open_], length)):
            spans[i] = _spans(starts, length)
    return spans


SPANS = "array<struct<start: long, end: long>>"
SPAN_LISTS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
STRETCH = ["anchor", "digest"]  # name a stretch: the windows in a row with one anchor


def _joined(places: DataFrame, others: DataFrame, names: list[str]) -> DataFrame:
    """``places`` joined with a stored table that has each key once and its number of ``uses``.

    The most used keys, at most 1000, are broadcast, so no task has to hold all places of one of them.
    """
    most = F.broadcast(others.orderBy(F.desc("uses"), *names).limit(1000))
    rest = places.join(most.select(*names), names, "left_anti").join(others, names)
    return places.join(most, names).unionByName(rest)


def _places(rows: DataFrame, length: int) -> DataFrame:
    """Where stretches lie whose anchor occurs again: copy, first_key, n, anchor, digest, start and end.

    ``rows`` has the copy, key and text of each document; copies are taken as one text that counts n times.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(2):
                data = value.as_py().encode()
                first, last, anchors = anchored_runs(data, length)
                digests = ta.range_hashes(_byte_values()[np.frombuffer(data, np.uint8)], first, last + length).view(np.int64)
                found.append((anchors, digests, first, last + length))
            ends = pa.array(np.cumsum([0] + [len(f[0]) for f in found]), pa.int32())
            columns = [pa.array(np.concatenate(part)) for part in zip(*found)] if found else [pa.array([], pa.int64())] * 4
            stretches = pa.StructArray.from_arrays(columns, [*STRETCH, "start", "end"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(ends, stretches)], ["copy", "key", "stretches"])

    schema = rows.select("copy", "key", F.expr("array(struct(0L as anchor, 0L as digest, 0L as start, 0L as end)) as stretches")).schema
    texts = rows.mapInArrow(find, schema).groupBy("copy").agg(F.min("key").alias("first_key"), F.count("*").alias("n"), F.any_value("stretches").alias("stretches"))
    places = stored(texts, "stretches").select("copy", "first_key", "n", F.inline("stretches"))
    common = stored(places.groupBy("anchor").agg(F.sum("n").alias("uses")).where("uses > 1"), "anchors")
    return stored(_joined(places, common, ["anchor"]).drop("uses"), "places")


def _stretches(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Each different stretch once, with its bytes, its number of uses and its bucket, which is null for hot anchors."""
    each = places.groupBy(*STRETCH).agg(F.sum("n").alias("n"), F.min(F.struct("copy", "first_key", "start", "end")).alias("at"))
    each = stored(each.select("*", (F.col("at.end") - F.col("at.start")).alias("size")), "stretches")
    buckets = 1 + (each.agg(F.sum("size")).first()[0] or 0) // BUCKET
    hot = each.groupBy("anchor").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > HOT)
    each = each.join(hot, "anchor", "left").withColumn("bucket", F.when(F.col("bytes").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(buckets))))
    wanted = each.groupBy(F.col("at.copy").alias("own"), F.col("at.first_key").alias("first_key")).agg(
        F.collect_list(F.struct(*STRETCH, "n", "bucket", "at.start", "at.end")).alias("wanted"))
    # Joined on the key as well, so that the copies of a frequent text are spread over tasks.
    rows = rows.join(wanted, (F.col("copy") == F.col("own")) & F.col("key").eqNullSafe(F.col("first_key"))).select("text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.slice(i, 64)
                stretches = []
                for value, own in zip(*part.columns):
                    data = value.as_py().encode()
                    stretches += [data[s["start"]: s["end"]] for s in own.as_py()]
                about = part.column(1).flatten()
                yield pa.RecordBatch.from_arrays([*[about.field(c) for c in names[:-1]], pa.array(stretches, pa.binary())], names)

    names = [*STRETCH, "n", "bucket", "stretch"]
    return stored(rows.mapInArrow(cut, "anchor long, digest long, n long, bucket long, stretch binary"), "stretches")


def _repeats_in_buckets(stretches: DataFrame, length: int) -> DataFrame:
    """Spans (anchor, digest, uses, spans) of repeated strings in stretches, each bucket merged in one task."""
    def merge(table: pa.Table) -> pa.Table:
        found = stretch_spans(table.column("stretch").to_pylist(), table.column("n").to_numpy(), table.column("anchor").to_numpy(), length)
        return pa.table({**{c: table.column(c) for c in STRETCH}, "uses": table.column("n"), "spans": pa.array(found, SPAN_LISTS)})

    # Rows repeated exactly send their stretches more than once.
    once = stretches.repartition("bucket").dropDuplicates(["bucket", *STRETCH])
    return once.groupBy("bucket").applyInArrow(merge, f"anchor long, digest long, uses long, spans {SPANS}").where("size(spans) > 0")


def _repeats_by_window(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different stretches for one task: equal windows meet by their digest."""
    windows = stretches.dropDuplicates(STRETCH).select(*STRETCH, "n", "stretch", F.expr(f"explode(sequence(0L, length(stretch) - {length}L))").alias("start"))
    windows = windows.select(*STRETCH, "n", "start", F.unhex(F.md5(F.expr(f"substring(stretch, cast(start + 1 as int), {length})"))).alias("window"))
    common = windows.groupBy("window").agg(F.sum("n").alias("uses")).where("uses > 1").select("window")
    span = F.struct("start", (F.col("start") + length).alias("end"))
    return windows.join(common, "window").groupBy(*STRETCH).agg(F.max("n").alias("uses"), F.collect_list(span).alias("spans"))


def find_repeats(docs: DataFrame, length: int = 400, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Spans of the distinct texts of ``docs`` that hold repeated strings: ``copy`` (the text's MD5) and ``spans``."""
    if length % STEP or length < ANCHOR:
        raise ValueError(f"length must be a multiple of {STEP} and at least {ANCHOR}")
    rows = docs.where(F.octet_length(text) >= length).select(F.unhex(F.md5(text)).alias("copy"), F.col(key).alias("key"), F.col(text).alias("text"))
    places = _places(rows, length)
    stretches = _stretches(rows, places)
    found = _repeats_in_buckets(stretches.where("bucket is not null"), length).union(_repeats_by_window(stretches.where("bucket is null"), length))
    found = stored(found, "repeats")
    shifted = F.expr("transform(spans, s -> struct(start + s.start as start, start + s.end as end))")
    return _joined(places.select("copy", "start", *STRETCH), found, STRETCH).groupBy("copy").agg(F.flatten(F.collect_list(shifted)).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, removed ``spans`` and ``kept``, the bytes that are left.

    Texts are taken as UTF-8. Every byte covered by a string of ``length`` bytes that also starts at
    another place, in the same document or another, is removed, so all copies of a passage go.
    Strings are judged on the whole texts, not on what is left. Spans are maximal and ascend.

    Null texts count as empty; texts shorter than ``length`` stay whole. Rows repeated exactly hold the same
    strings, so of a longer text repeated in this way nothing is left. ``kept`` may start or
    end inside a character. An empty table gives no rows. Other columns aren't read.
    """
    rows = docs.select(F.unhex(F.md5(text)).alias("copy"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = stored(find_repeats(docs, length, text, key), "repeats").withColumnRenamed("copy", "own")
    rows = rows.join(found, F.col("copy") == F.col("own"), "left").select("key", "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for value, repeats in zip(batch.column(1), batch.column(2)):
                data, own, at, left = value.as_py().encode(), [], 0, []
                for span in sorted(repeats.as_py() or [], key=lambda s: s["start"]):
                    if own and span["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], span["end"])
                    else:
                        own.append(span)
                for span in own:
                    left.append(data[at: span["start"]])
                    at = span["end"]
                sizes.append(len(data))
                spans.append(own)
                kept.append(b"".join([*left, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, SPAN_LISTS), pa.array(kept, pa.binary())], schema.names)

    schema = rows.select(F.col("key").alias(key), F.expr("0L as n_bytes"), F.expr(f"cast(null as {SPANS}) as spans"), F.expr("cast(null as binary) as kept")).schema
    return rows.mapInArrow(remove, schema)
