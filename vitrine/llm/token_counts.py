"""Token counts of whole texts by rank-synchronous merging over arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.llm.byte_pairs import ByteBpeEncoder, read_vocabulary, tokenizer_file


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ByteBpeEncoder:
    """One encoder per worker process, so pre-tokens seen in earlier tasks stay known."""
    return ByteBpeEncoder(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 1024,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Counts equal those of the ``tokenizers`` library without added begin or end tokens;
    the vocabulary's special string inside a text counts as one token. A null text counts
    as empty: 0 bytes, 0 tokens. Rows are neither merged nor dropped, so repeated rows
    give repeated results; columns other than ``key`` and ``text`` are not read.
    Without ``vocabulary_path`` the 50k byte-level file in TOKENIZER_DIR is used. The
    vocabulary (about 1.5 MB) is broadcast; no shuffle takes place.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path or tokenizer_file()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = encoder(vocabulary.value)
        for batch in batches:
            tokens = counter.count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens)], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"), F.col(text).alias("text"))
    schema = StructType([rows.schema["key"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(count, schema).select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
