"""Each operator over a folder of tables: functions of (spark, source_dir) returning a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.centroids import cluster_vectors
from vitrine.llm.languages import fit_languages, fold, identify_languages
from vitrine.llm.manifest import build_manifest, check_rows, row_digest
from vitrine.llm.mixing import mix_sources
from vitrine.llm.near_duplicates import group_near_duplicates
from vitrine.llm.near_vectors import link_vectors
from vitrine.llm.packing import pack_documents
from vitrine.llm.personal_data import count_personal_data
from vitrine.llm.quality_model import fit_quality, score_quality
from vitrine.llm.quality_rules import apply_rules
from vitrine.llm.repeated_passages import remove_repeats
from vitrine.llm.token_counts import count_tokens
from vitrine.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(_table(spark, source_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is the one to keep."""
    return group_near_duplicates(_table(spark, source_dir, "documents")).select("doc_id", "group_id", "kept")


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of near duplicates of every embedding of the same label, and its component."""
    return link_vectors(_table(spark, source_dir, "embeddings"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return count_personal_data(_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the quality rules and their verdict on every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return apply_rules(_table(spark, source_dir, "documents")).select(*first, "n_stop_words", "n_lines", "failed_rules")


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the folds that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def _judged(scored: DataFrame, folds: int, held_out: int, *more: str) -> DataFrame:
    return scored.select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *more)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality score of every document; a third of the labels is held out."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return _judged(score_quality(docs, fit_quality(docs, labels)), 3, 1)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw probability of every document for a balanced mix, and whether it is drawn."""
    return mix_sources(_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document and the toxic examples behind it; a fifth of the labels is held out."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return _judged(score_toxicity(docs, fit_toxicity(docs, labels)), 5, 0, "evidence")


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding, with its spread and a digest of its centroid."""
    rows, centroids = cluster_vectors(_table(spark, source_dir, "embeddings"))
    spread = {row["cluster"]: row["spread"] for row in rows.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    total = sum(spread.values())
    named = [(i, spread.get(i, 0), total, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    about = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle proof of every document; in a fifth of them upper-case letters are changed, which the check must notice."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = row_digest([*columns[:-1], F.translate("text", letters, letters.lower())])
    presented = F.when(fold(F.col("doc_id"), 5) == 0, changed).otherwise(row_digest(columns))
    checked = check_rows(build_manifest(_table(spark, source_dir, "documents"), columns, presented=presented))
    return checked.withColumnRenamed("key", "doc_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document that are left once strings of 400 bytes that occur again are removed."""
    found = remove_repeats(_table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
