"""Operators that compare rows with each other, against brute force on small tables."""

import random

import numpy as np
import pytest

from vitrine.llm import near_duplicates
from vitrine.llm.components import connected_components
from vitrine.llm.near_duplicates import are_similar, common_in_order, group_near_duplicates, keep_one_of_each
from vitrine.llm.near_vectors import link_vectors


def roots(links, nodes):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_noise(spark):
    dice = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200 + dice.randint(0, 60), 200 + dice.randint(0, 60)) for _ in range(40)]
    found = connected_components(spark.createDataFrame(links + [(5, None), (7, 7)], "x long, y long"))
    nodes = {n for link in links if link[0] != link[1] for n in link}
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in roots(links, nodes).items()}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_alignment_equals_the_full_table():
    dice = np.random.default_rng(2)
    for n in (0, 1, 7, 60, 700):
        a = dice.integers(0, max(2, n // 3), n)
        b = np.delete(np.insert(a, dice.integers(0, n + 1, n // 9), 999), slice(0, n // 20))
        assert common_in_order(a, b, n + 400) == longest_common(a.tolist(), b.tolist())
        for least in (0.6, 0.8, 0.9):
            common = longest_common(a.tolist(), b.tolist())
            assert are_similar(a, b, least) == (len(a) + len(b) > 0 and common >= least * (len(a) + len(b) - common) - 1e-9)


def changed(text, n, seed):
    """``text`` with ``n`` words replaced."""
    dice, words = random.Random(seed), text.split()
    for i in dice.sample(range(len(words)), n):
        words[i] = f"new{dice.randint(0, 10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("chunk", [5, near_duplicates.CHUNK_TEXTS])
def test_near_duplicates_equal_brute_force(spark, prose, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", chunk)
    passage, texts = prose(60, 999), []
    for i in range(12):
        base = prose(150, i) + (" " + passage if i % 2 else "")
        texts += [base, base.upper() + "!!"] + [changed(base, n, i) for n in (1, 2, 3, 4, 9, 30)]
    texts += [texts[0]] * 5
    rows = [(i * 7 % 101 + 1000 * (i // 101), t) for i, t in enumerate(texts)]
    hashes = near_duplicates.word_lists([t for _, t in rows])
    links = [(rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(i) if are_similar(hashes[i], hashes[j], 0.8)]
    expected = roots(links, [i for i, _ in rows])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = group_near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in found} == expected
    assert {r.doc_id for r in found if r.kept} == set(expected.values())
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == set(expected.values())


def test_short_texts_with_one_change_meet(prose):
    dice, pairs = random.Random(5), []
    for i in range(3000):
        text = prose(dice.randint(9, 25), i)
        pairs.append((text, changed(text, 1, i) if i % 2 else f"{text} more"))
    first, second = (near_duplicates.text_sketches(side, 5, 40, 2) for side in zip(*pairs))
    assert sum(not np.intersect1d(a, b).size for a, b in zip(first, second)) <= 3


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    found = group_near_duplicates(odd_docs)
    assert found.count() == odd_docs.count()
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(map(str, texts)) == sorted({str(r.text) for r in odd_docs.collect()})
    assert keep_one_of_each(no_docs).count() == group_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("size", [3, 64, 100])
def test_linked_vectors_equal_brute_force(spark, size):
    dice = np.random.default_rng(size)
    centres = dice.normal(size=(12, size))
    vectors = np.concatenate([centres + dice.normal(size=(12, size)) * spread for spread in (0, 0.2, 0.25, 0.3, 0.35)] + [np.repeat(centres[:1], 9, axis=0)])
    labels = dice.integers(0, 2, len(vectors))
    rows = [(i + 1, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    links = [(int(a) + 1, int(b) + 1) for a, b in zip(*np.nonzero(near))]
    root = roots(links, [r[0] for r in rows])
    # Vectors that link with nothing.
    none, wrong = float("nan"), [(900, None, 0), (901, [0.0] * size, 0), (902, [1.0] * (size - 1) + [None], 0), (904, [1.0], 1), (905, vectors[0].tolist(), None), (906, [], 0)]
    wrong += [(903, [none] * size, 0), (907, [float("inf")] * size, 1)]
    frame = spark.createDataFrame(rows + [(*w, "x") for w in wrong], "vec_id long, embedding array<double>, label int, links string")
    for chunk_size in (4096, 8):
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(frame, chunk_size=chunk_size).collect()}
        assert found == {i + 1: (int(near[i].sum()), root[i + 1], root[i + 1] == i + 1) for i in range(len(rows))} | {w[0]: (0, w[0], True) for w in wrong}
    assert link_vectors(frame.where("false")).count() == 0
