"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps, with their
columns; the last one returns sequences. ``run`` stores each stage's result before the next
starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import stored
from vitrine.llm.languages import fit_languages, identify_languages
from vitrine.llm.mixing import draw_documents
from vitrine.llm.near_duplicates import keep_one_of_each
from vitrine.llm.packing import pack_documents
from vitrine.llm.personal_data import redact_personal_data


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no known language and sets ``lang`` where it was null.

    Null texts and texts without a letter go, too. If no document names its language, there is nothing to
    learn from and all documents stay as they are.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model).where("not lang_rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, of repeated rows one, and all null texts."""
    return keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind. Null and empty texts stay as they are."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics get their target weights.

    Null and empty texts weigh nothing; an empty table stays empty.
    """
    return draw_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences.

    Null texts count as empty, and long texts are cut over several sequences.
    """
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
