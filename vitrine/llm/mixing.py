"""Mixing sources to target weights: raked token weights decide how likely a document is drawn."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_arrays as ta
from vitrine.llm.byte_pairs import read_vocabulary, tokenizer_file
from vitrine.llm.components import stored
from vitrine.llm.languages import cluster, unit_rows
from vitrine.llm.token_counts import encoder

N_FEATURES = 256
FINE = 2.0**30  # vectors are summed as whole multiples of 1 / FINE, so sums do not depend on the order of rows
MAX_CELLS = 200_000  # combinations of source, language and topic that are raked on the driver


def word_vectors(texts: Sequence[str | None]) -> np.ndarray:
    """Unit vectors of hashed words of at least four characters; zero for texts without one."""
    words = ta.Words(texts)
    long = np.flatnonzero(words.ends - words.starts >= 4)
    owner = np.searchsorted(words.offsets, long, side="right") - 1
    flat = owner * N_FEATURES + (words.hashes[long] % np.uint64(N_FEATURES)).astype(np.int64)
    return unit_rows(np.sqrt(np.bincount(flat, minlength=len(texts) * N_FEATURES).reshape(len(texts), N_FEATURES)))


@dataclass(frozen=True)
class TopicModel:
    """Topics are clusters of word vectors after the mean of the text's language was taken off."""

    means: dict[str | None, np.ndarray]
    centroids: np.ndarray

    def assign(self, texts: Sequence[str | None], languages: Sequence[str | None]) -> np.ndarray:
        """Number of the nearest topic for each text; -1 for texts without a word to judge by."""
        vectors = word_vectors(texts)
        rest = np.zeros(N_FEATURES)
        centred = vectors - np.array([self.means.get(name, rest) for name in languages]).reshape(-1, N_FEATURES)
        topics = (centred @ self.centroids.T).argmax(axis=1) if len(self.centroids) else np.zeros(len(texts), int)
        return np.where(vectors.any(axis=1), topics, -1)


def _sums_by_group(vectors: DataFrame, group: Callable[[np.ndarray, list], tuple[list, np.ndarray]], kind: str) -> dict:
    """Number and mean of the vectors of each group, from partial sums of the tasks.

    ``group`` turns vectors and their languages into groups and the vectors to sum.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            names, rows = group(_read_vectors(batch.column(1)), batch.column(0).to_pylist())
            coded = pa.array(names).dictionary_encode(null_encoding="encode")
            which, whole = coded.indices.to_numpy(), np.rint(rows * FINE).astype(np.int64)
            for i, name in enumerate(coded.dictionary.to_pylist()):
                own = which == i
                sums[name] = sums.get(name, 0) + np.append(whole[own].sum(axis=0), own.sum())
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"name": pa.array([name] * len(total), pa.string() if kind == "string" else pa.int64()),
                                              "feature": np.arange(len(total)), "total": total})

    parts = vectors.select("language", "vector").mapInArrow(add, f"name {kind}, feature bigint, total bigint")
    found: dict = {}
    for row in parts.groupBy("name", "feature").agg(F.sum("total").alias("total")).collect():
        found.setdefault(row["name"], np.zeros(N_FEATURES + 1))[row["feature"]] = row["total"]
    return {name: (total[-1], total[:-1] / FINE / total[-1]) for name, total in found.items()}


def _read_vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, N_FEATURES).astype(float)


def fit_topics(docs: DataFrame, n_topics: int = 6, rounds: int = 10, start_size: int = 5000, text: str = "text", language: str = "lang",
               key: str = "doc_id") -> TopicModel:
    """Cluster all documents into topics by k-means.

    The means of the languages and every round cover all documents. Only the centroids that
    the first round starts from come from about ``start_size`` documents, picked by a hash of
    key and text.
    """
    rows = docs.select(F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(key, text).alias("hash")).where("text is not null")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [word_vectors(texts[a:b]).astype(np.float32) for a, b in ta.chunks(texts, max_texts=4096)]
            vectors = pa.array([v.tobytes() if v.any() else None for part in found for v in part], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), vectors, batch.column(2)], ["language", "vector", "hash"])

    vectors = stored(rows.mapInArrow(encode, "language string, vector binary, hash bigint").where("vector is not null"), "word_vectors")
    means = {name: mean for name, (_, mean) in _sums_by_group(vectors, lambda rows, languages: (languages, rows), "string").items()}
    if not means:
        return TopicModel(means, np.zeros((0, N_FEATURES)))

    def centred(rows: np.ndarray, languages: list) -> np.ndarray:
        return rows - np.array([means[name] for name in languages]).reshape(-1, N_FEATURES)

    share = start_size / vectors.count()
    first = vectors.where((F.col("hash") / 2.0**64 + 0.5 < share) | F.lit(share >= 1)).toArrow().sort_by([("hash", "ascending"), ("vector", "ascending")])
    if not len(first):
        first = vectors.orderBy("hash", "vector").limit(start_size).toArrow()
    centroids = cluster(centred(_read_vectors(first.column("vector")), first.column("language").to_pylist()), n_topics)
    for _ in range(rounds):

        def nearest(rows: np.ndarray, languages: list) -> tuple[list, np.ndarray]:
            rows = centred(rows, languages)
            return (rows @ centroids.T).argmax(axis=1).tolist(), rows

        before, centroids = centroids, centroids.copy()
        for name, (_, mean) in _sums_by_group(vectors, nearest, "bigint").items():
            centroids[name] = unit_rows(mean[None])[0]
        if np.abs(centroids - before).max() < 1e-6:
            break
    return TopicModel(means, centroids)


def with_topics(docs: DataFrame, topics: TopicModel, column: str = "topic", tokens: str | None = None, vocabulary_path: str | None = None,
                text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with each document's topic and, if ``tokens`` names a column for it, its number of tokens."""
    added = [column] + ([tokens] if tokens else [])
    rows = docs.drop(*added)
    text_at, language_at = rows.columns.index(text), rows.columns.index(language)
    schema = rows.withColumns({name: F.lit(0).cast("long") for name in added}).schema
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path or tokenizer_file()) if tokens else "")
    shared = docs.sparkSession.sparkContext.broadcast(topics)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, languages = batch.column(text_at).to_pylist(), batch.column(language_at).to_pylist()
            found = [np.zeros(0, int)] + [shared.value.assign(texts[a:b], languages[a:b]) for a, b in ta.chunks(texts, max_texts=4096)]
            new = [pa.array(np.concatenate(found), pa.int64())]
            if tokens:
                new.append(pa.array(encoder(vocabulary.value).count(texts)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return rows.mapInArrow(add, schema)


def tempered_targets(tokens: np.ndarray, groups: np.ndarray, power: float) -> np.ndarray:
    """Target share of each group: its share of tokens to ``power``, so that small groups gain."""
    sums = np.bincount(groups, tokens)
    raised = np.where(sums > 0, sums, 0) ** power
    return raised / max(raised.sum(), 1e-300)


def rake(tokens: np.ndarray, margins: Sequence[np.ndarray], targets: Sequence[np.ndarray], share: float,
         passes: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Draw probability of each cell, by iterative proportional fitting.

    ``margins[m][i]`` is the group of cell ``i`` in margin ``m`` and ``targets[m]`` the share
    of drawn tokens each group should have. About ``share`` of all tokens is drawn. No
    probability exceeds 1; what a full cell can't give is made up for by the other cells of
    its groups.
    """
    chances = np.full(len(tokens), float(share))
    for _ in range(passes):
        before = chances
        for groups, target in zip(margins, targets):
            drawn = np.bincount(groups, tokens * chances, len(target))
            factor = share * tokens.sum() * target / np.where(drawn > 0, drawn, 1)
            chances = np.minimum(chances * factor[groups], 1)
        if np.abs(chances - before).max(initial=0) < tolerance:
            break
    return chances


def largest_share(miss: Callable[[float], float], slack: float = 0.01) -> float:
    """Largest share of all tokens that can be drawn while the targets are met, to within a hundredth.

    ``miss`` tells which part of the wanted tokens groups can't give at a share. ``slack``
    of it is allowed, so that a group with hardly any tokens is drawn whole instead of
    holding back all others. Where targets contradict each other, the miss that even the
    smallest draw has is allowed as well.
    """
    allowed = miss(1e-6) + slack
    if miss(1.0) <= allowed:
        return 1.0
    low, high = 1e-6, 1.0
    while high - low > 0.01 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if miss(middle) <= allowed else (low, middle)
    return low


def missed(tokens: np.ndarray, margins: Sequence[np.ndarray], targets: Sequence[np.ndarray], share: float) -> float:
    """Part of the wanted tokens that groups can't give when ``share`` is drawn, in the worst margin."""
    drawn, wanted = tokens * rake(tokens, margins, targets, share), share * tokens.sum()
    return max(np.maximum(wanted * target - np.bincount(groups, drawn, len(target)), 0).sum() for groups, target in zip(margins, targets)) / max(wanted, 1e-300)


def _rake_table(cells: DataFrame, share: float | None, power: float, targets: Mapping[str, Mapping], margins: Sequence[str],
                passes: int = 200, tolerance: float = 1e-4) -> DataFrame:
    """``rake`` and ``largest_share`` for a table of combinations of any size, which stays on the executors."""
    spark, total = cells.sparkSession, cells.agg(F.sum("tokens")).first()[0] or 0.0
    names = [f"group_{i}" for i in range(len(margins))]
    cells = cells.toDF(*names, "tokens")
    goals = []
    for name, margin in zip(names, margins):
        sums = cells.groupBy(name).agg(F.sum("tokens").alias("goal"))
        if margin in targets:
            given = spark.createDataFrame([(value, float(goal)) for value, goal in targets[margin].items()],
                                          cells.select(F.col(name).alias("value"), F.lit(0.0).alias("given")).schema)
            sums = sums.join(given, F.col(name).eqNullSafe(F.col("value")), "left").select(name, F.coalesce("given", F.lit(0.0)).alias("goal"))
        else:
            sums = sums.withColumn("goal", F.pow("goal", F.lit(power)))
        whole = sums.agg(F.sum("goal")).first()[0] or 1.0
        goals.append(stored(sums.select(F.col(name).alias("value"), (F.col("goal") / whole).alias("goal")), "targets"))

    def compared(rows: DataFrame, name: str, goal: DataFrame) -> DataFrame:
        drawn = rows.groupBy(name).agg(F.sum(F.col("tokens") * F.col("chance")).alias("drawn"))
        return drawn.join(goal, F.col(name).eqNullSafe(F.col("value"))).select("value", "drawn", "goal")

    def raked(part: float) -> DataFrame:
        rows = cells.withColumn("chance", F.lit(float(part)))
        for _ in range(passes):
            rows = rows.withColumn("before", F.col("chance"))
            for name, goal in zip(names, goals):
                factor = part * total * F.col("goal") / F.when(F.col("drawn") > 0, F.col("drawn")).otherwise(1.0)
                factors = compared(rows, name, goal).select("value", factor.alias("factor"))
                rows = rows.join(factors, F.col(name).eqNullSafe(F.col("value")))
                rows = stored(rows.withColumn("chance", F.least(F.col("chance") * F.col("factor"), F.lit(1.0))).drop("value", "factor"), "raked")
            change = rows.agg(F.max(F.abs(F.col("chance") - F.col("before")))).first()[0]
            rows = rows.drop("before")
            if change < tolerance * part:
                break
        return rows

    def miss(part: float) -> float:
        rows, wanted = raked(part), max(part * total, 1e-300)
        lacking = F.sum(F.greatest(wanted * F.col("goal") - F.col("drawn"), F.lit(0.0)))
        return max(compared(rows, name, goal).agg(lacking).first()[0] for name, goal in zip(names, goals)) / wanted

    return raked(largest_share(miss) if share is None else share).select(*names, "chance").toDF(*margins, "probability")


def draw_chances(measured: DataFrame, share: float | None = None, power: float = 0.7, targets: Mapping[str, Mapping] | None = None,
                 margins: Sequence[str] = ("source", "lang", "topic"), tokens: str = "n_tokens") -> DataFrame:
    """Draw probability of every combination of ``margins``: these columns and ``probability``.

    About ``share`` of all tokens is drawn; without it, as many as the targets allow (see
    ``largest_share``). ``targets`` may give shares by value for a margin; a margin without them gets each
    value's share of tokens to ``power``. Tokens are summed per combination on the
    executors; more than ``MAX_CELLS`` combinations are raked there as well.
    """
    table = stored(measured.groupBy(*margins).agg(F.sum(tokens).cast("double").alias("tokens")), "cells")
    if table.count() > MAX_CELLS:
        return _rake_table(table, share, power, targets or {}, margins)
    cells = table.toArrow().sort_by([(name, "ascending") for name in margins])
    counts = np.array(cells.column("tokens").to_pylist(), float)
    groups, shares = [], []
    for name in margins:
        coded = cells.column(name).combine_chunks().dictionary_encode(null_encoding="encode")
        groups.append(coded.indices.to_numpy(zero_copy_only=False))
        wanted = (targets or {}).get(name)
        if wanted is None:
            shares.append(tempered_targets(counts, groups[-1], power))
        else:
            given = np.array([float(wanted.get(value, 0)) for value in coded.dictionary.to_pylist()])
            shares.append(given / max(given.sum(), 1e-300))
    if share is None:
        share = largest_share(lambda tried: missed(counts, groups, shares, tried))
    chances = rake(counts, groups, shares, share)
    result = cells.select(list(margins)).append_column("probability", pa.array(chances))
    schema = measured.select(*margins, F.lit(0.0).alias("probability")).schema
    return measured.sparkSession.createDataFrame(result, schema)


def _with_chance(rows: DataFrame, chances: DataFrame, columns: Sequence[str], luck: str, to: str) -> DataFrame:
    """``rows`` with the probability of their combination as ``to``, and ``luck`` turned into whether it was drawn."""
    named = chances.toDF(*(f"vitrine_cell_{i}" for i in range(len(columns))), "vitrine_chance")
    same = [F.col(name).eqNullSafe(F.col(f"vitrine_cell_{i}")) for i, name in enumerate(columns)]
    joined = rows.join(F.broadcast(named) if chances.count() <= MAX_CELLS else named, same)
    drawn = F.col(luck) / 2.0**64 + 0.5 < F.col("vitrine_chance")
    return joined.withColumns({to: F.col("vitrine_chance"), luck: drawn}).drop(*named.columns)


def _measured(docs: DataFrame, topics: TopicModel, vocabulary_path: str | None, text: str, source: str, language: str, key: str) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(language).alias("lang"),
                       F.col(text).alias("text"), F.xxhash64(key, text).alias("kept"))
    return stored(with_topics(rows, topics, tokens="n_tokens", vocabulary_path=vocabulary_path).drop("text"), "measured")


def mix_sources(docs: DataFrame, share: float | None = None, power: float = 0.7, targets: Mapping[str, Mapping] | None = None,
                vocabulary_path: str | None = None, text: str = "text", source: str = "source", language: str = "lang", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, source, lang, topic, n_tokens, its draw probability and ``kept``.

    Tokens are raked to target shares of sources, languages and topics at once, and as many
    are drawn as these allow unless ``share`` is given (see ``draw_chances``). Then every document is drawn on its own by a hash of key and text, so
    the drawn tokens meet all three targets in expectation and a rerun draws the same
    documents; repeated rows share their fate. Dividing by the probability gives unbiased
    totals. Null sources and languages are groups of their own, null and empty texts have no
    tokens and topic -1. Other columns aren't read. An empty table gives no rows.
    """
    measured = _measured(docs, fit_topics(docs, text=text, language=language, key=key), vocabulary_path, text, source, language, key)
    chances = draw_chances(measured, share, power, targets)
    drawn = _with_chance(measured, chances, ("source", "lang", "topic"), "kept", "probability")
    return drawn.select(F.col("key").alias(key), "source", "lang", "topic", "n_tokens", "probability", "kept")


def draw_documents(docs: DataFrame, share: float | None = None, power: float = 0.7, targets: Mapping[str, Mapping] | None = None,
                   vocabulary_path: str | None = None, text: str = "text", source: str = "source", language: str = "lang", key: str = "doc_id") -> DataFrame:
    """The documents that ``mix_sources`` keeps, with all their columns and without a shuffle of texts."""
    topics = fit_topics(docs, text=text, language=language, key=key)
    chances = draw_chances(_measured(docs, topics, vocabulary_path, text, source, language, key), share, power, targets)
    rows = with_topics(docs, topics, "vitrine_topic", text=text, language=language).withColumn("vitrine_drawn", F.xxhash64(key, text))
    drawn = _with_chance(rows, chances, (source, language, "vitrine_topic"), "vitrine_drawn", "vitrine_probability")
    return drawn.where("vitrine_drawn").select(*docs.columns)
