"""Repeated strings against a count of all strings."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from vitrine.llm import queries, repeated_passages
from vitrine.llm.repeated_passages import remove_repeats, repeated_starts


def removed(texts, length):
    """Per text a mask of the bytes that a repeated string covers."""
    data = [(t or "").encode() for t in texts]
    uses = Counter(d[i: i + length] for d in data for i in range(len(d) - length + 1))
    masks = []
    for d in data:
        mask = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if uses[d[i: i + length]] > 1:
                mask[i: i + length] = True
        masks.append(mask)
    return data, masks


@pytest.mark.parametrize("shard_size", [1, 300, 10**6])
def test_merged_transforms_find_all_repeated_strings(shard_size):
    dice = random.Random(6)
    parts = [bytes(dice.choices(b"ab", k=dice.randint(1, 9))) for _ in range(6)]
    texts = [b"".join(dice.choices(parts, k=dice.randint(0, 12))) for _ in range(40)]
    copies = np.array([dice.choice([1, 1, 1, 2]) for _ in texts])
    for length, step in ((12, 3), (12, 12), (20, 5)):
        uses = Counter()
        for t, n in zip(texts, copies):
            for i in range(len(t) - length + 1):
                uses[t[i: i + length]] += n
        expected = [[i for i in range(len(t) - length + 1) if uses[t[i: i + length]] > 1] for t in texts]
        assert [s.tolist() for s in repeated_starts(texts, copies, length, step, shard_size)] == expected


def test_only_stretches_that_may_hold_single_strings_are_merged(prose, monkeypatch):
    passage = prose(90, 500).encode()[:450]
    texts = [b"a" + passage, passage + b"b", prose(90, 501).encode()[:420], passage[20:430]]
    merged = []
    monkeypatch.setattr(repeated_passages, "repeated_starts", lambda *args: merged.extend(args[0]) or repeated_starts(*args))
    spans = repeated_passages.stretch_spans(texts, np.array([1, 1, 2, 3]), np.array([7, 7, 8, 7]), 400)
    assert spans == [[{"start": 1, "end": 451}], [{"start": 0, "end": 450}], [{"start": 0, "end": 420}], [{"start": 0, "end": 410}]]
    assert merged == [texts[0], texts[1], texts[3]]


@pytest.fixture(scope="module")
def texts(prose):
    passages = [prose(90, 500 + i) for i in range(4)]
    texts = [prose(200, i) for i in range(12)]
    texts += [f"{prose(20 + i, 100 + i)} {passages[i % 4]} {prose(30, 200 + i)}" for i in range(24)]
    texts += [texts[3], texts[3] + " changed", "x" * 1500, "ab" * 700, "short", "short", "", None, "é" * 150 + passages[0] + "é" * 300, passages[1][:399], passages[1][5:405]]
    return texts


@pytest.mark.parametrize("hot", [0, repeated_passages.HOT])
def test_removed_bytes_equal_brute_force(spark, texts, tmp_path, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT", hot)
    monkeypatch.setattr(repeated_passages, "BUCKET", 5000)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, copy string")
    frame.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_passages(spark, str(tmp_path))
    assert result.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint"), ("kept_sha256", "string")]
    expected = {}
    for i, (data, mask) in enumerate(zip(*removed(texts, 400))):
        kept = bytes(b for b, gone in zip(data, mask) if not gone)
        expected[i] = (len(data), int(mask.sum()), int((np.diff(mask.astype(int), prepend=0) == 1).sum()), sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in result.collect()} == expected
    assert sum(e[1] > 0 for e in expected.values()) > 20


def test_long_texts_are_cut_into_pieces(texts, monkeypatch):
    data = " ".join(t for t in texts if t).encode()
    first, last, anchors = repeated_passages.anchored_runs(data, 400)
    monkeypatch.setattr(repeated_passages, "PIECE", 1000)
    a, b, own = repeated_passages.anchored_runs(data, 400)
    assert (np.repeat(own, b - a + 1) == np.repeat(anchors, last - first + 1)).all() and b[-1] == last[-1] == len(data) - 400


def test_odd_rows(spark, odd_docs, no_docs):
    assert remove_repeats(odd_docs).count() == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0
