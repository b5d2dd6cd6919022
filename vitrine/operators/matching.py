"""Rows whose key is, or isn't, among a set of keys, without a shuffle of the rows that clearly don't match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 20  # of 64 bits each: at most this many rows are broadcast, however many keys there are


def _place(key: Column) -> tuple[Column, Column]:
    """Word and bit that stand for a key; NULL has a place, too."""
    slot = F.pmod(F.xxhash64(key), F.lit(_WORDS * 64))
    return F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose value of the single column of ``keys`` is among them (or isn't, with left_anti); NULL equals NULL.

    Each key sets a bit in a table of fixed size, which every task gets. Rows whose bit isn't set have no match;
    only the others are joined with the keys. Many more keys than bits make this slower, never wrong.
    """
    name = keys.columns[0]
    word, bit = _place(F.col(name))
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.join(F.broadcast(bits), word == F.col("_word"), "left")
    likely = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    wanted = keys.select(F.col(name).alias("_wanted"))
    found = marked.where(likely).select(*rows.columns).join(wanted, F.col(name).eqNullSafe(F.col("_wanted")), how)
    return found if how == "left_semi" else marked.where(~likely).select(*rows.columns).unionByName(found)
