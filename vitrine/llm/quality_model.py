"""Text quality learned from document labels: gated attention over all passages of a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_arrays as ta
from vitrine.llm.toxicity import sample_by_label

PASSAGE = 512  # characters
FORMS = 48  # kinds of characters told apart
N_FEATURES = FORMS + 49 + 6


def _forms() -> np.ndarray:
    """Kind of every code point: lower case, upper case, digits, white space, each ASCII sign, other signs."""
    classes = ta.char_classes()
    table = np.full(len(classes), FORMS - 1, np.int32)
    upper = ta.lower_case() != np.arange(len(table))
    table[classes == ta.LETTER] = 0
    table[(classes == ta.LETTER) & upper] = 1
    table[classes == ta.NUMBER] = 2
    table[classes == ta.SPACE] = 3
    table[0x20], table[0x0A] = 4, 5
    signs = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
    table[signs] = 6 + np.arange(len(signs))
    table[ta.BREAK] = FORMS
    return table


_FORM_TABLE = _forms()
_COARSE = np.minimum(np.arange(FORMS + 1, dtype=np.int32), 6)
_COARSE[FORMS] = 7


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct hashes of each owner; 40 bits of a hash tell the words of one text apart."""
    keys = np.sort(owner.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    new = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)


def encode_passages(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of ``PASSAGE`` characters, and passages per text.

    Features are shares of character kinds and of their pairs, word length, and how often
    words repeat in the passage and in the text. An empty text has no passage.
    """
    points = ta.code_points(texts)
    ends = np.flatnonzero(points == ta.BREAK)
    lengths = np.diff(np.concatenate(([-1], ends))) - 1
    counts = -(-lengths // PASSAGE)
    total = int(counts.sum())
    # Lengths of the passages, with the BREAK after a text in its last one.
    sizes = np.full(total, PASSAGE)
    filled = counts > 0
    last = np.cumsum(counts)[filled] - 1
    sizes[last] = lengths[filled] - (counts[filled] - 1) * PASSAGE
    spans = sizes.copy()
    spans[last] += 1
    kinds = _FORM_TABLE[points[np.repeat(filled, lengths + 1)]]
    passage = np.repeat(np.arange(total, dtype=np.int32), spans)
    shares = np.bincount(passage * (FORMS + 1) + kinds, minlength=total * (FORMS + 1)).reshape(total, FORMS + 1)[:, :FORMS]
    coarse = _COARSE[kinds]
    pairs = np.bincount(passage[:-1] * 64 + coarse[:-1] * 8 + coarse[1:], minlength=total * 64).reshape(total, 8, 8)[:, :7, :7]

    points = points[np.repeat(filled, lengths + 1)]
    starts, stops = ta.runs(kinds < 3)
    home, hashes, length = passage[starts], ta.char_hashes(points, starts, stops), stops - starts
    text = np.repeat(np.arange(len(texts)), counts)
    words = np.bincount(home, minlength=total)
    few = np.maximum(words, 1)
    in_text = np.maximum(np.bincount(text, words, len(texts)), 1)
    more = np.stack((
        np.bincount(home, length, total) / few / 10, np.log1p(words) / 5, _distinct(home, hashes, total) / few,
        (_distinct(text[home], hashes, len(texts)) / in_text)[text],
        np.bincount(home, length > 20, total) / few, np.log1p(lengths)[text] / 10), axis=1)
    parts = np.sqrt(shares / sizes[:, None]), np.sqrt(pairs.reshape(total, 49) / sizes[:, None]), more
    return np.concatenate(parts, axis=1).astype(np.float32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class AttentionModel:
    """Passages are scaled, weighted by gated attention, summed and scored.

    ``weights`` holds V and U of the gate, its output w, and the linear classifier.
    """

    means: np.ndarray
    spreads: np.ndarray
    weights: dict[str, np.ndarray]
    prior: float

    def forward(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Scores of texts that have at least one passage each."""
        w = self.weights
        firsts = np.cumsum(counts) - counts
        h = np.clip((features - self.means) / self.spreads, -8, 8)
        tanh, gate = np.tanh(h @ w["v"]), _sigmoid(h @ w["u"])
        energy = (tanh * gate) @ w["w"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, firsts), counts))
        attention = energy / np.repeat(np.add.reduceat(energy, firsts), counts)
        text = np.add.reduceat(h * attention[:, None], firsts)
        scores = _sigmoid(text @ w["classifier"] + w["bias"])
        return scores, {"h": h, "tanh": tanh, "gate": gate, "attention": attention, "text": text}

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        features, counts = encode_passages(texts)
        scores = np.full(len(texts), self.prior)
        if len(features):
            scores[counts > 0] = self.forward(features, counts[counts > 0])[0]
        return scores


def train_attention(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, votes: np.ndarray, hidden: int = 16,
                    passes: int = 40, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on texts with passages; ``votes`` weighs the texts. The same input gives the same model."""
    random = np.random.default_rng(5)
    size = features.shape[1]
    weights = {"v": random.normal(0, size**-0.5, (size, hidden)), "u": random.normal(0, size**-0.5, (size, hidden)),
               "w": random.normal(0, hidden**-0.5, hidden), "classifier": np.zeros(size), "bias": np.zeros(1)}
    prior = float((labels * votes).sum() / votes.sum())
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.02, weights, prior)
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in weights.items()}
    firsts, votes, step = np.cumsum(counts) - counts, votes / votes.mean(), 0
    for _ in range(passes):
        order = random.permutation(len(counts))
        for first in range(0, len(order), batch):
            own = order[first: first + batch]
            n = counts[own]
            scores, x = model.forward(features[ta.ragged_positions(firsts[own], n)], n)
            error = (scores - labels[own]) * votes[own] / len(own)
            to_text = np.repeat(error, n)[:, None] * weights["classifier"]
            to_attention = (to_text * x["h"]).sum(axis=1)
            mean = np.add.reduceat(to_attention * x["attention"], np.cumsum(n) - n)
            to_energy = x["attention"] * (to_attention - np.repeat(mean, n))
            to_gated = to_energy[:, None] * weights["w"]
            gradients = {
                "v": x["h"].T @ (to_gated * x["gate"] * (1 - x["tanh"] ** 2)),
                "u": x["h"].T @ (to_gated * x["tanh"] * x["gate"] * (1 - x["gate"])),
                "w": (x["tanh"] * x["gate"]).T @ to_energy,
                "classifier": x["text"].T @ error, "bias": error.sum(keepdims=True)}
            step += 1
            for name, gradient in gradients.items():
                gradient = gradient + decay * weights[name]
                one, two = moments[name]
                one += 0.1 * (gradient - one)
                two += 0.001 * (gradient**2 - two)
                weights[name] -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000, max_passages: int = 200, text: str = "text",
                key: str = "doc_id", label: str = "quality") -> AttentionModel:
    """Learn quality from documents whose ``label`` (0 or 1) is in ``labels`` under the same ``key``.

    The model is trained on about ``per_label`` documents of each label, picked by a hash,
    without those of more than ``max_passages`` passages, so what reaches the driver is
    bounded: 410 bytes for each passage of the sample. Scoring has no such bounds.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)").distinct()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text").between(1, max_passages * PASSAGE))
    sized = sample_by_label(marked.withColumn("hash", F.xxhash64("key")), per_label)
    # The sample has about 2 * per_label short rows, so it can go to all executors.
    rows = texts.join(F.broadcast(sized), "key").select("hash", "text", "label", "votes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [encode_passages([t])[0].tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary()), batch.column(2), batch.column(3)], ["hash", "features", "label", "votes"])

    encoded = rows.mapInArrow(encode, "hash bigint, features binary, label int, votes double").toArrow()
    encoded = encoded.sort_by([("hash", "ascending"), ("label", "ascending"), ("features", "ascending")])
    parts = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in encoded.column("features").to_pylist()]
    if not parts:
        empty = {"v": np.zeros((N_FEATURES, 1)), "u": np.zeros((N_FEATURES, 1)), "w": np.zeros(1), "classifier": np.zeros(N_FEATURES), "bias": np.zeros(1)}
        return AttentionModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), empty, 0.5)
    return train_attention(np.concatenate(parts), np.array([len(p) for p in parts]), encoded.column("label").to_numpy(), encoded.column("votes").to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key`` and ``score``, the probability of label 1.

    Only the text decides. Null and empty texts get the share of label 1 among the learned
    documents. Repeated rows give repeated results; other columns aren't read. No shuffle.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key", F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = [shared.value.score(texts[first:end]) for first, end in ta.chunks(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["key", "score"])

    return rows.mapInArrow(score, schema).withColumnRenamed("key", key)
