"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_arrays as ta
from vitrine.llm.components import stored

STEMS = (4, 5)  # a word also counts as its first letters, so inflected forms meet
BLOCK = 64  # examples in a block of the index
COMMON = 0.1  # share of the examples from which on a term is kept for every example of a block


def text_terms(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and then of word beginnings, the text that holds each, and words per text."""
    words = ta.Words(texts)
    sizes = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    terms, owners = [words.hashes], [owner]
    for n in STEMS:
        long = np.flatnonzero(words.ends - words.starts > n)
        terms.append(ta.mix(ta.char_hashes(words.points, words.starts[long], words.starts[long] + n), n))
        owners.append(owner[long])
    return np.concatenate(terms), np.concatenate(owners), sizes


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term hashes and their weights; ``other`` is the weight of a word that isn't among them."""

    terms: np.ndarray
    weights: np.ndarray
    other: float = 1.0

    def find(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (text, term) that occurs as one number, text * (terms + 1) + term, how often, and words per text.

        All words outside the vocabulary share one last term.
        """
        found, owner, sizes = text_terms(texts)
        width = len(self.terms) + 1
        distinct, which = np.unique(found, return_inverse=True)
        at = np.searchsorted(self.terms, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.terms)
        known[inside] = self.terms[at[inside]] == distinct[inside]
        at = np.where(known, at, width - 1)[which]
        used = at < width - 1
        used[: sizes.sum()] = True  # a beginning without a term of its own says nothing new about its word
        return *np.unique(owner[used] * width + at[used], return_counts=True), sizes

    def vectors(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors as (text, term, weight), and the offset of each text in them."""
        cells, counts, sizes = self.find(texts)
        owner, terms = np.divmod(cells, len(self.terms) + 1)
        # Words outside the vocabulary differ from each other, so their squares add up.
        weights = np.where(terms < len(self.terms), counts * np.append(self.weights, 0)[terms], np.sqrt(counts) * self.other)
        norms = np.sqrt(np.bincount(owner, weights**2, len(sizes)))
        return owner, terms, weights / norms[owner], np.searchsorted(owner, np.arange(len(sizes) + 1))


class BlockMaxIndex:
    """Inverted index over example vectors that knows each common term's largest weight in each block.

    The rarer terms are added up for all examples, which are few entries. With the largest
    weights of the common terms that bounds every block. Only blocks that can hold one of the
    nearest examples are read, so results are exact.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[str], keys: Sequence, labels: np.ndarray, votes: np.ndarray):
        self.vocabulary, self.prior = vocabulary, float((labels * votes).sum() / max(votes.sum(), 1e-12))
        width = len(vocabulary.terms) + 1
        parts = [vocabulary.vectors(texts[first:end]) for first, end in ta.chunks(texts, max_chars=500_000)]
        terms, weights = (np.concatenate([np.zeros(0, kind), *(part[at] for part in parts)]) for at, kind in ((1, int), (2, float)))
        offsets = np.cumsum([0, *(size for part in parts for size in np.diff(part[3]))])
        # Examples with the same main term share blocks, which keeps the bounds tight.
        main = [int(terms[a + np.argmax(weights[a:b])]) if b > a else -1 for a, b in zip(offsets, offsets[1:])]
        order = np.array(sorted((i for i in range(len(texts)) if main[i] >= 0), key=lambda i: (main[i], i)), int)
        self.keys, self.labels, self.votes = [keys[i] for i in order], labels[order], votes[order]
        self.n_blocks = max(1, -(-len(order) // BLOCK))
        sizes = np.diff(offsets)[order]
        at = ta.ragged_positions(offsets[:-1][order], sizes)
        example, terms, weights = np.repeat(np.arange(len(order)), sizes), terms[at], weights[at]
        common = np.flatnonzero(np.bincount(terms, minlength=width) > COMMON * len(order))
        self.rows = np.full(width, -1, np.int32)
        self.rows[common] = np.arange(len(common))
        often = self.rows[terms] >= 0
        self.blocks = np.zeros((self.n_blocks, len(common), BLOCK))
        self.blocks[example[often] // BLOCK, self.rows[terms[often]], example[often] % BLOCK] = weights[often]
        self.largest = np.ascontiguousarray(self.blocks.max(axis=2).T)
        rare = np.flatnonzero(~often)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.examples, self.weights = example[rare], weights[rare]
        self.offsets = np.searchsorted(terms[rare], np.arange(width + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine, nearest first, ties by place in the index."""
        return next(self.nearest_of_each([(terms, weights)], k))

    def nearest_of_each(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for several vectors, which read each block together."""
        size = self.n_blocks * BLOCK
        k = min(k, size)
        for group in (vectors[first: first + BLOCK] for first in range(0, len(vectors), BLOCK)):
            common, sums = np.zeros((len(group), len(self.largest))), np.empty((len(group), size))
            for i, (terms, weights) in enumerate(group):
                rows = self.rows[terms]
                often = rows >= 0
                common[i, rows[often]] = weights[often]
                rare = terms[~often]
                starts, sizes = self.offsets[rare], self.offsets[rare + 1] - self.offsets[rare]
                at = ta.ragged_positions(starts, sizes)
                sums[i] = np.bincount(self.examples[at], np.repeat(weights[~often], sizes) * self.weights[at], size)
            # Weights aren't negative, so the k-th largest sum so far can only grow.
            least = np.partition(sums, size - k, axis=1)[:, size - k]
            bounds = sums.reshape(len(group), self.n_blocks, BLOCK).max(axis=2) + common @ self.largest
            for block in range(self.n_blocks):
                near = np.flatnonzero(bounds[:, block] >= least - 1e-9)
                sums[near, block * BLOCK: (block + 1) * BLOCK] += common[near] @ self.blocks[block]
            least = np.partition(sums, size - k, axis=1)[:, size - k]
            for own, kth in zip(sums, least):
                examples = np.flatnonzero((own >= kth - 1e-9) & (own > 0))
                examples = examples[np.lexsort((examples, -np.round(own[examples], 12)))[:k]]
                yield examples, own[examples]

    def score(self, texts: Sequence[str | None], k: int) -> tuple[np.ndarray, list[list]]:
        """Share of votes for label 1 among the nearest examples, and the keys of those with label 1.

        A vote falls with the square of the distance. A text without a word gets the share
        of label 1 among all examples.
        """
        _, terms, weights, offsets = self.vocabulary.vectors(texts)
        known, which = {}, []
        for first, end in zip(offsets, offsets[1:]):
            name = (terms[first:end].tobytes(), np.round(weights[first:end], 12).tobytes())
            which.append(known.setdefault(name, (len(known), first, end))[0])
        results = []
        for examples, cosines in self.nearest_of_each([(terms[first:end], weights[first:end]) for _, first, end in known.values()], k):
            votes = self.votes[examples] / (0.01 + np.maximum(2 - 2 * cosines, 0))
            score = float((votes * self.labels[examples]).sum() / votes.sum()) if len(examples) else self.prior
            results.append((score, [self.keys[e] for e in examples if self.labels[e]]))
        return np.clip([results[i][0] for i in which], 0, 1), [results[i][1] for i in which]


def sample_by_label(rows: DataFrame, per_label: int, label: str = "label") -> DataFrame:
    """About ``per_label`` rows of each label (all where there are fewer), with ``votes``: rows each stands for.

    ``rows`` needs a column ``hash`` of evenly spread 64-bit values.
    """
    sizes = rows.groupBy(F.col(label).alias("size_label")).agg(F.count("*").alias("size"))
    share = F.least(F.lit(1.0), per_label / F.col("size"))
    return rows.join(sizes, F.col(label) == F.col("size_label")).withColumn("votes", 1 / share).where(
        F.col("hash") / 2.0**64 + 0.5 < share).drop("size_label", "size")


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, least_z: float = 5.0,
                 text: str = "text", key: str = "doc_id", label: str = "toxic") -> BlockMaxIndex:
    """Index of labelled examples. ``labels`` has ``key`` and ``label`` (0 or 1) of the rows to learn from.

    Examples are about ``per_label`` documents of each label, picked by a hash. All their
    words are terms, weighted by inverse document frequency over all of ``docs``. What label 1
    holds more often than label 0 by z standard errors, ``least_z`` or more, weighs 1 + z**2
    times as much; word beginnings are terms where they stand out like that. Null texts, keys
    and labels aren't learned from.
    """
    spark = docs.sparkSession
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)").distinct()
    sized = sample_by_label(marked.withColumn("hash", F.xxhash64("key")), per_label)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    # The sample has about 2 * per_label short rows, so it can go to all executors.
    examples = stored(texts.join(F.broadcast(sized.drop("hash")), "key"), "examples")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sample, marks = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for first, end in ta.chunks(sample):
                terms, owner, sizes = text_terms(sample[first:end])
                whole = np.arange(len(terms)) < sizes.sum()
                order = np.lexsort((owner, terms))
                terms, owner, whole = terms[order], owner[order], whole[order]
                new = np.concatenate(([True], (np.diff(terms) != 0) | (np.diff(owner) != 0)))[: len(terms)]
                distinct, at = np.unique(terms[new], return_inverse=True)
                toxic = np.bincount(at, marks[first:end][owner[new]], len(distinct)).astype(np.int64)
                clean = np.bincount(at, minlength=len(distinct)) - toxic
                word = np.bincount(np.searchsorted(distinct, terms), whole, len(distinct)) > 0
                yield pa.RecordBatch.from_pydict({"term": distinct.view(np.int64), "clean": clean, "toxic": toxic, "word": word})

    sizes = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    n_clean, n_toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    counted = examples.select("text", "label").mapInArrow(count_terms, "term bigint, clean bigint, toxic bigint, word boolean")
    counted = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.max("word").alias("word"))
    pooled = (F.col("clean") + F.col("toxic") + 1) / (n_clean + n_toxic + 2)
    z = (F.col("toxic") / n_toxic - F.col("clean") / n_clean) / F.sqrt(pooled * (1 - pooled) * (1 / n_clean + 1 / n_toxic))
    raised = F.when(z >= least_z, 1 + z * z).otherwise(1.0)
    best = counted.select("term", "word", raised.alias("raised")).where("word or raised > 1").toArrow()
    chosen = best.column("term").to_numpy().view(np.uint64)
    order = np.argsort(chosen)
    chosen, factors = chosen[order], best.column("raised").to_numpy()[order]
    shared = spark.sparkContext.broadcast(chosen)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value, np.ones(len(shared.value)))
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for first, end in ta.chunks(rows):
                counts[:-1] += np.bincount(vocabulary.find(rows[first:end])[0] % len(counts), minlength=len(counts))[:-1]
            counts[-1] += len(rows)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"term": held, "n": counts[held]})

    totals = texts.select("text").mapInArrow(frequencies, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(chosen) + 1)
    counts[totals.column("term").to_numpy()] = totals.column("n").to_numpy()
    rarity = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    vocabulary = Vocabulary(chosen, rarity * factors, float(np.log(1 + counts[-1]) + 1))
    rows = examples.toArrow().sort_by([("key", "ascending"), ("text", "ascending"), ("label", "ascending")])
    return BlockMaxIndex(vocabulary, rows.column("text").to_pylist(), rows.column("key").to_pylist(), rows.column("label").to_numpy(), rows.column("votes").to_numpy())


def score_toxicity(docs: DataFrame, index: BlockMaxIndex, k: int = 15, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``score`` (0 to 1) and ``evidence``, the keys of toxic neighbours.

    Only the text decides. Null and empty texts get the share of toxic examples. Repeated
    rows give repeated results; other columns aren't read. No shuffle.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key", F.lit(0.0).alias("score"), F.array("key").alias("evidence")).schema
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            parts = [shared.value.score(texts[first:end], k) for first, end in ta.chunks(texts)]
            scores = np.concatenate([np.zeros(0), *(part[0] for part in parts)])
            evidence = pa.array([found for part in parts for found in part[1]], pa.list_(batch.schema.field(0).type))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), evidence], ["key", "score", "evidence"])

    return rows.mapInArrow(score, schema).withColumnRenamed("key", key)
