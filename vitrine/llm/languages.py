"""Language identification: the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_arrays as ta

UNKNOWN = "und"


def ngram_counts(texts: Sequence[str | None], n_features: int) -> np.ndarray:
    """Counts of hashed letter trigrams, one row per text; word edges count as a letter."""
    # A break before the first text, so that its first letter counts like that of any other.
    points = ta.lower_case()[np.append(np.uint32(ta.BREAK), ta.code_points(texts))]
    letters = ta.char_classes()[points] == ta.LETTER
    owner = np.cumsum(points == ta.BREAK) - 1
    points = np.where(letters, points, 0x20).astype(np.uint64)
    grams = points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + points[2:] * np.uint64(0x165667B19E3779F9)
    buckets = (grams * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)).astype(np.int64) % n_features
    inside = letters[1:-1]
    flat = (owner[1:-1] * n_features + buckets)[inside]
    return np.bincount(flat, minlength=len(texts) * n_features).reshape(len(texts), n_features).astype(np.float32)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.maximum(norms, 1e-12)[:, None]


def cluster(vectors: np.ndarray, n_clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from vectors far from each other, so it needs no random numbers."""
    centres = [unit_rows(vectors.mean(axis=0, keepdims=True))[0]]
    nearest = vectors @ centres[0]
    while len(centres) < min(n_clusters, len(vectors)):
        centres.append(vectors[int(np.argmin(nearest))])
        nearest = np.maximum(nearest, vectors @ centres[-1])
    found = np.array(centres)
    for _ in range(rounds):
        own = np.argmax(vectors @ found.T, axis=1)
        found = unit_rows(np.array([vectors[own == k].mean(axis=0) if (own == k).any() else found[k] for k in range(len(found))]))
    return found


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: inverse document frequency by feature; ``languages[i]`` owns ``centroids[i]``."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray

    def vectors(self, texts: Sequence[str | None]) -> np.ndarray:
        return unit_rows(np.sqrt(ngram_counts(texts, len(self.weights))) * self.weights)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of the nearest centroid and the cosine to it; ``und`` and 0 without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        names, scores = [], [np.zeros(0)]
        for first, end in ta.chunks(texts, max_texts=256):
            vectors = self.vectors(texts[first:end])
            cosines = np.clip(vectors @ self.centroids.T, 0, 1)
            best = cosines.argmax(axis=1)
            top = cosines.max(axis=1).astype(float)
            names += [self.languages[k] if lettered else UNKNOWN for k, lettered in zip(best, vectors.any(axis=1))]
            scores.append(top)
        return names, np.concatenate(scores)


def fit_languages(docs: DataFrame, n_features: int = 4096, n_clusters: int = 4, sample_size: int = 2000,
                  text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn centroids from documents with a known language.

    Document frequencies cover all rows. The centroids of a language are clustered from
    about ``sample_size`` of its documents, picked by a hash of key and text; all of them
    where there are fewer. Rows without a text or language are left out. What reaches the
    driver is bounded by features and languages, not by rows.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(key, text).alias("hash")).where(
        F.col("text").isNotNull() & F.col("language").isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(n_features, np.int64), 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            rows += len(texts)
            for first, end in ta.chunks(texts, max_texts=256):
                found += np.count_nonzero(ngram_counts(texts[first:end], n_features), axis=0)
        yield pa.RecordBatch.from_pydict({"feature": np.append(np.arange(n_features), -1), "n": np.append(found, rows)})

    counted = known.select("text").mapInArrow(frequencies, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n"))
    counts = {row["feature"]: row["n"] for row in counted.collect()}
    n_rows = counts.get(-1, 0)
    weights = np.log((1 + n_rows) / (1 + np.array([counts.get(i, 0) for i in range(n_features)])) + 1).astype(np.float32)

    sizes = {row["language"]: row["count"] for row in known.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel(weights, [], np.zeros((0, n_features), np.float32))
    share = F.coalesce(*(F.when(F.col("language") == name, F.lit(sample_size / n)) for name, n in sizes.items()))
    model = spark.sparkContext.broadcast(LanguageModel(weights, [], np.zeros((0, n_features), np.float32)))

    def centres(table: pa.Table) -> pa.Table:
        texts = table.sort_by("hash").column("text").to_pylist()
        vectors = np.concatenate([model.value.vectors(texts[a:b]) for a, b in ta.chunks(texts, max_texts=256)])
        found = cluster(vectors[vectors.any(axis=1)], n_clusters) if vectors.any() else np.zeros((0, n_features), np.float32)
        return pa.table({"language": pa.array([table.column("language")[0].as_py()] * len(found), pa.string()),
                         "centroid": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary())})

    picked = known.where((F.col("hash").cast("double") / 2.0**64 + 0.5) < share)
    rows = picked.groupBy("language").applyInArrow(centres, "language string, centroid binary").collect()
    rows = sorted(rows, key=lambda row: (row["language"], bytes(row["centroid"])))
    centroids = np.array([np.frombuffer(row["centroid"], np.float32) for row in rows]).reshape(-1, n_features)
    return LanguageModel(weights, [row["language"] for row in rows], centroids)


def identify_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.2, full_length: int = 400,
                       text: str = "text") -> DataFrame:
    """All rows and columns plus ``lang_pred``, ``lang_score`` and ``lang_rejected``.

    Only the text decides. Texts that are null or have no letter get ``und``, a score of 0
    and are rejected. Others are rejected when their best cosine is below ``least_score``;
    shorter texts have fewer n-grams in common with any centroid, so below ``full_length``
    characters the bound falls with the length. New columns replace columns of the same name.
    """
    added = {"lang_pred": "string", "lang_score": "double"}
    rows = docs.drop(*added, "lang_rejected")
    at = rows.columns.index(text)
    schema = rows.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], schema.names)

    bound = least_score * F.least(F.lit(1.0), F.length(text) / full_length)
    rejected = (F.col("lang_pred") == UNKNOWN) | (F.col("lang_score") < bound)
    return rows.mapInArrow(predict, schema).withColumn("lang_rejected", F.coalesce(rejected, F.lit(True)))


def fold(key: Column, n: int) -> Column:
    """Fold of a row by the CRC of its key as text, so it does not depend on other rows."""
    return F.crc32(key.cast("string").cast("binary")) % n
