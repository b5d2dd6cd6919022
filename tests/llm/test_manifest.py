"""Merkle manifest against a tree built and climbed in plain Python."""

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np

from vitrine.llm import queries
from vitrine.llm.manifest import addresses, build_manifest, check_rows, tree_size


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def leaf(values):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(row):
    """Root of a row of digests, and the siblings before and after each on the way up."""
    at, around = list(range(len(row))), [[] for _ in row]
    while len(row) > 1:
        for i, place in enumerate(at):
            first = place - place % 16
            around[i].append((row[first:place], row[place + 1: first + 16]))
            at[i] = place // 16
        row = [joined(*row[i: i + 16]) for i in range(0, len(row), 16)]
    return row[0], around


def test_addresses_fill_the_tree_and_keep_subtrees_together():
    for levels in (1, 2, 3, 4):
        places = np.concatenate([addresses(levels, depth, np.arange(16**depth)) for depth in range(levels)])
        assert sorted(places) == list(range(tree_size(levels)))
    # The lower half of a block: each root is followed by its 16 children.
    root = addresses(4, 2, np.arange(256))
    assert (addresses(4, 3, np.arange(4096)).reshape(256, 16) == root[:, None] + np.arange(1, 17)).all()


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    texts = [None, "", "Ärger ABC", "plain", "Two\nLines", "x" * 3000]
    rows = [(i * 7 % 4999, "big", "en", i, f"Text {i}") for i in range(4999)]
    rows += [(5000 + i, None if i % 3 else "", None if i % 2 else "de", None, text) for i, text in enumerate(texts)]
    rows += [(6000 + i, f"s{i}", "fr", 3, "One") for i in range(20)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, digest string")
    frame.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))

    groups = defaultdict(list)
    for r in sorted(rows):
        groups[(r[1] is not None, (r[1] or "").encode())].append((r[0], leaf([r[0], r[1], r[2], r[3], r[4]]), r))
    trees = {name: climb([digest for _, digest, _ in own]) for name, own in groups.items()}
    root, above = climb([trees[name][0] for name in sorted(trees)])
    expected = {}
    for place, name in enumerate(sorted(trees)):
        for (key, digest, r), around in zip(groups[name], trees[name][1]):
            steps, folded = around + above[place], digest
            if zlib.crc32(str(key).encode()) % 5 == 0 and r[4] is not None:
                folded = leaf([*r[:4], "".join(c.lower() if c.isascii() else c for c in r[4])])
            for before, after in steps:
                folded = joined(*before, folded, *after)
            proof = joined(*[d for before, after in steps for d in before + after])
            expected[key] = (digest, trees[name][0], root, proof, folded, folded == root)

    found = queries.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    assert 0 < sum(not e[-1] for e in expected.values()) < len(expected)


def test_manifest_of_odd_rows(spark, odd_docs, no_docs):
    columns = ["doc_id", "source", "text"]
    found = check_rows(build_manifest(odd_docs, columns)).collect()
    assert len(found) == odd_docs.count() and all(r.verified for r in found)
    assert check_rows(build_manifest(no_docs, columns)).count() == 0
    alone = check_rows(build_manifest(odd_docs.where("doc_id = 4"), columns)).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == joined()
