"""Learned operators, by held-out accuracy on made-up documents, and raking by its targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import mixing
from vitrine.llm.languages import fit_languages, identify_languages
from vitrine.llm.mixing import draw_chances, draw_documents, fit_topics, mix_sources, rake, word_vectors
from vitrine.llm.quality_model import fit_quality, score_quality
from vitrine.llm.toxicity import BlockMaxIndex, Vocabulary, fit_toxicity, score_toxicity, text_terms

SYLLABLES = {"aa": ["ka", "lo", "mi", "ne", "ru"], "bb": ["schu", "ber", "gen", "ach", "und"], "cc": ["eau", "ille", "que", "oi", "ent"]}


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of three made-up languages; junk has few different words, rude ones hold made-up insults."""
    dice, rows = random.Random(8), []
    for i in range(600):
        lang = dice.choice(sorted(SYLLABLES))
        words = ["".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 4))) for _ in range(dice.randint(20, 150))]
        junk, rude = i % 5 == 0, i % 4 == 0
        if junk:
            words = [w.upper() + "!!" for w in words[:6]] * 8
        if rude:
            for _ in range(4):
                words.insert(dice.randrange(len(words)), dice.choice(["zwurbel", "quaxkopf"]))
        rows.append((i, " ".join(words), lang, f"s{min(i % 7, 3)}", int(not junk), int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, toxic int").cache()


def test_languages_are_told_apart(spark, corpus, odd_docs, no_docs):
    model = fit_languages(corpus.where("doc_id % 3 > 0"))
    found = identify_languages(corpus.where("doc_id % 3 = 0"), model)
    assert found.where("lang = lang_pred and not lang_rejected").count() >= 0.97 * found.count()
    odd = identify_languages(odd_docs, model)
    assert odd.count() == odd_docs.count()
    assert {r.lang_pred for r in odd.where("text is null or text in ('', ' ', '!!! ### $$$')").collect()} == {"und"}
    foreign = "".join(chr(0x4E00 + (i * 7919) % 3000) for i in range(1500))
    assert identify_languages(spark.createDataFrame([("ξψω φθχ " * 100,), (foreign,)], "text string"), model).where("lang_rejected").count() == 2
    assert identify_languages(no_docs, model).count() == 0
    assert identify_languages(odd_docs, fit_languages(no_docs)).where("lang_rejected").count() == odd_docs.count()


def accuracy(scored, corpus, label):
    rows = scored.join(corpus, "doc_id").where("doc_id % 3 = 0").select(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int").alias("right"))
    return rows.agg(F.avg("right")).first()[0]


def test_quality_and_toxicity_on_held_out_documents(spark, corpus, odd_docs, no_docs):
    learn = corpus.where("doc_id % 3 > 0").select("doc_id", "quality", "toxic")
    none = learn.where("false")
    for fit, score, label in ((fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")):
        model = fit(corpus, learn)
        assert accuracy(score(corpus.select("doc_id", "text"), model), corpus, label) >= 0.97
        odd = score(odd_docs, model)
        assert odd.where("score between 0 and 1").count() == odd_docs.count()
        assert score(no_docs, model).count() == 0
        assert score(odd_docs, fit(corpus, none)).where("score between 0 and 1").count() == odd_docs.count()


def test_nearest_examples_equal_brute_force(prose):
    texts = [prose(n, n) for n in range(3, 400)] + ["", "zzzz"]
    terms = np.unique(text_terms(texts)[0])[::3]
    vocabulary = Vocabulary(terms, 1 + np.arange(len(terms)) % 5.0)
    index = BlockMaxIndex(vocabulary, texts, list(range(len(texts))), np.zeros(len(texts), int), np.ones(len(texts)))
    owner, term, weight, offsets = vocabulary.vectors(texts)
    dense = np.zeros((len(texts), len(terms) + 1))
    dense[owner, term] = weight
    for i in range(0, len(texts) - 2, 7):
        own = slice(offsets[i], offsets[i + 1])
        examples, cosines = index.nearest(term[own], weight[own], 9)
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][:9])
        assert np.allclose([dense[index.keys[e]] @ dense[i] for e in examples], cosines)


def test_a_copy_of_an_example_with_rare_insults_finds_it_first(spark, prose):
    # Made-up texts and insults; each rare insult stands in one example only.
    rows = [(i, f"{prose(30, i)} {f'grobian{i}' if i % 40 == 1 else 'zwurbel' if i % 2 else ''}", i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    rare = docs.where("doc_id % 40 = 1")
    found = score_toxicity(rare, fit_toxicity(docs, docs.select("doc_id", "toxic"))).collect()
    assert len(found) == 10 and all(r.evidence[0] == r.doc_id and r.score > 0.5 for r in found)


def test_raking_meets_all_targets():
    dice = np.random.default_rng(4)
    margins = [np.repeat(np.arange(4), 15), np.tile(np.repeat(np.arange(3), 5), 4), np.tile(np.arange(5), 12)]
    tokens = dice.integers(1, 1000, 60).astype(float)
    targets = [np.full(4, 1 / 4), np.array([0.5, 0.3, 0.2]), np.full(5, 1 / 5)]
    chances = rake(tokens, margins, targets, 0.3)
    for groups, target in zip(margins, targets):
        drawn = np.bincount(groups, tokens * chances)
        assert np.allclose(drawn / (0.3 * tokens.sum()), target, rtol=1e-3)
    assert chances.max() <= 1


def test_as_much_is_drawn_as_the_targets_allow(spark):
    measured = spark.createDataFrame([("a", 600), ("b", 300), ("c", 100), ("tiny", 1)], "source string, n_tokens long")
    for targets, share in (({"a": 6, "b": 3, "c": 1}, 1), ({"a": 1, "b": 1, "c": 1}, 0.3), ({"a": 4, "b": 4, "c": 2}, 0.5), ({"a": 1, "b": 1, "tiny": 0.001}, 0.6)):
        drawn = draw_chances(measured, targets={"source": targets}, margins=["source"]).join(measured, "source")
        total = drawn.agg(F.sum(F.col("probability") * F.col("n_tokens"))).first()[0] / 1001
        assert share * 0.98 <= total <= share * 1.05, targets  # the smallest limiting group may lack a hundredth of all


def test_many_combinations_are_raked_alike(spark, monkeypatch):
    dice = random.Random(6)
    rows = [(s, lang, dice.randint(1, 1000)) for s in ("a", "b", "c", None) for lang in ("x", "y", "z")]
    measured = spark.createDataFrame(rows, "source string, lang string, n_tokens long")
    found = []
    for limit in (12, 11):
        monkeypatch.setattr(mixing, "MAX_CELLS", limit)
        chances = draw_chances(measured, 0.4, targets={"lang": {"x": 1, "y": 1, "z": 2}}, margins=["source", "lang"])
        found.append({(r.source, r.lang): r.probability for r in chances.collect()})
    assert found[1] == pytest.approx(found[0], abs=1e-3) and len(found[0]) == 12


def test_topics_cover_all_documents(corpus):
    rare = corpus.where("lang = 'aa'").limit(3).withColumn("lang", F.lit("rare"))
    docs = corpus.union(rare)
    model = fit_topics(docs, rounds=50, start_size=60)
    rows = docs.select("text", "lang").collect()
    vectors, languages = word_vectors([r.text for r in rows]), np.array([r.lang for r in rows])
    assert set(model.means) == set(languages)
    for name, mean in model.means.items():
        assert np.allclose(mean, vectors[languages == name].mean(axis=0), atol=1e-6)
    # The rounds end where each centroid is the mean of all documents that are nearest to it.
    topics = model.assign([r.text for r in rows], languages.tolist())
    centred = vectors - np.array([model.means[name] for name in languages])
    for topic in np.unique(topics):
        mean = centred[topics == topic].mean(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), model.centroids[topic], atol=1e-4)


def test_mixing_draws_towards_its_targets(corpus, odd_docs, no_docs):
    found = mix_sources(corpus, share=0.4, targets={"source": {"s0": 1, "s1": 1, "s2": 1, "s3": 1}})
    sums = {r.source: r.n for r in found.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("probability")).alias("n")).collect()}
    assert max(sums.values()) < 1.05 * min(sums.values())
    drawn = {r.doc_id for r in draw_documents(corpus, share=0.4, targets={"source": {"s0": 1, "s1": 1, "s2": 1, "s3": 1}}).collect()}
    assert drawn == {r.doc_id for r in found.where("kept").collect()}
    assert mix_sources(odd_docs).count() == odd_docs.count()
    assert draw_documents(odd_docs).columns == odd_docs.columns
    assert mix_sources(no_docs).count() == draw_documents(no_docs).count() == 0


def test_pipeline_stages(spark, corpus, odd_docs, no_docs):
    for docs in (corpus, odd_docs, no_docs):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").cache()
            assert docs.columns == columns, name
        last = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert last.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
