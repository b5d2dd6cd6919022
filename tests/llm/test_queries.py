"""Columns, types and held-out rows of the queries over a small folder of tables."""

import random
import zlib

import pytest

from vitrine.llm import queries


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    path, dice = str(tmp_path_factory.mktemp("corpus")), random.Random(4)
    # Made-up words of two alphabets stand for two languages.
    texts = [prose(dice.randint(30, 120), i) if i % 2 else prose(60, i).translate(str.maketrans("aeioklmn", "öäüßwxyz")) for i in range(120)]
    rows = [(i, t, "aa" if i % 2 else "bb", f"s{i % 3}", len(t)) for i, t in enumerate(texts)] + [(500, None, None, None, None), (501, "", "aa", "s1", 0), (502, "12 34", None, "s1", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 4 // 2, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, [dice.gauss(0, 1) for _ in range(64)], i % 2) for i in range(50)], "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


LONG, DOUBLE, TEXT, FLAG, INT = "bigint", "double", "string", "boolean", "int"
FIRST_COLUMNS = {
    queries.token_counts: {"doc_id": LONG, "n_bytes": LONG, "n_tokens": LONG, "over_limit": FLAG},
    queries.packed_sequences: {"doc_id": LONG, "start": LONG, "length": LONG, "ids_crc32": LONG, "doc_tokens": LONG, "sequence_id": LONG, "offset": LONG},
    queries.near_duplicate_groups: {"doc_id": LONG, "group_id": LONG, "kept": FLAG},
    queries.linked_embeddings: {"vec_id": LONG, "n_links": LONG, "component_id": LONG, "kept": FLAG},
    queries.personal_data: {"doc_id": LONG, "n_email": LONG, "n_ip": LONG, "n_card": LONG, "n_phone": LONG, "base_sha256": TEXT, "spans": TEXT},
    queries.quality_verdicts: {"doc_id": LONG, "n_words": LONG, "word_chars": LONG, "n_symbols": LONG, "n_dup_lines": LONG, "n_repeat_words": LONG, "base_failed": FLAG, "kept": FLAG},
    queries.predicted_languages: {"doc_id": LONG, "held_out": FLAG, "lang_pred": TEXT, "score": DOUBLE},
    queries.quality_scores: {"doc_id": LONG, "held_out": FLAG, "score": DOUBLE, "predicted": INT},
    queries.toxicity_scores: {"doc_id": LONG, "held_out": FLAG, "score": DOUBLE, "predicted": INT},
}
HELD_OUT = {queries.predicted_languages: (5, 0), queries.quality_scores: (3, 1), queries.toxicity_scores: (5, 0)}


@pytest.mark.parametrize("query", FIRST_COLUMNS, ids=lambda q: q.__name__)
def test_columns_and_rows(spark, folder, query):
    found, columns = query(spark, folder), FIRST_COLUMNS[query]
    assert dict(found.dtypes[: len(columns)]) == columns
    rows = found.collect()
    key = found.columns[0]
    assert {r[key] for r in rows} == (set(range(50)) if key == "vec_id" else {*range(120), 500, 501, 502})
    if query in HELD_OUT:
        folds, out = HELD_OUT[query]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == out) and 0 <= r.score <= 1 for r in rows)
    if query is queries.predicted_languages:
        names = {r.doc_id: r.lang_pred for r in rows}
        assert all(names[i] == ("aa" if i % 2 else "bb") for i in range(120)) and {names[i] for i in (500, 501, 502)} == {"und"}


def test_a_letter_counts_wherever_its_text_stands(spark, folder):
    from vitrine.llm.languages import fit_languages

    model = fit_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    one, two = model.predict(["a", "b", "a"]), model.predict(["b", "a"])
    assert one[0][0] == one[0][2] == two[0][1] != "und" and one[1][0] == one[1][2] == two[1][1]


def test_documents_without_a_language_pass(spark, folder):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    assert corpus_pipeline.identify_language(spark, docs, folder).count() == docs.count()
