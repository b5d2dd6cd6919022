"""Document quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words in a window when repeated passages are counted; a power of two
SEPARATORS = "\t\n\x0b\x0c\r"  # besides the space
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "al con de del el en es la las lo los no para por que se su un una y "
    "au aux dans du elle est et il le les ne pas pour qui sur une"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when the measure lies between ``least`` and ``most``."""

    name: str
    measure: Column
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        passed = F.lit(True)
        if self.least is not None:
            passed &= self.measure >= self.least
        if self.most is not None:
            passed &= self.measure <= self.most
        return passed


def base_rules() -> list[Rule]:
    """Least length, and the largest share of words in passages that a text repeats."""
    return [
        Rule("words", F.col("n_words"), least=20),
        Rule("repeated_words", 100 * F.col("n_repeat_words") - 30 * F.col("n_words"), most=0),
    ]


def further_rules() -> list[Rule]:
    """Length, symbol, stop-word and line ratios that running prose keeps to."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("word_length", F.col("word_chars") / words, least=2, most=15),
        Rule("symbols_per_word", F.col("n_symbols") / words, most=0.2),
        Rule("stop_word_share", F.col("n_stop_words") / words, least=0.04),
        Rule("repeated_line_share", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), most=0.5),
    ]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _replaced(text: Column, chars: str, by: str) -> Column:
    """``text`` with each of ``chars`` replaced; a search for one character at a time is fast."""
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(by))
    return text


def _words_in_repeats(windows: Column) -> Column:
    """Number of words covered by windows whose hash occurs at least twice."""

    def repeated(sorted_: Column) -> Column:
        same = lambda x, at: F.get(sorted_, at)["h"].eqNullSafe(x["h"])
        return F.filter(sorted_, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, first, step, lambda sum_: sum_["n"])

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.transform(_with(pairs, repeated), lambda x: x["i"]))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(starts))


def measure_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Counts the rules are written over, one row per document; only built-in functions.

    Words are separated by ASCII white space. A null text has no words and no lines.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    parts = F.split(_replaced(full, SEPARATORS, " "), " ")
    rows = docs.select(
        F.col(key).alias("key"),
        parts.alias("parts"),
        F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(full).alias("n_chars"),
        (F.length(full) - F.length(_replaced(full, SYMBOLS, ""))).alias("n_symbols"),
    )
    words = F.filter("parts", lambda w: w != "")
    rows = rows.select(
        "key", "lines", "n_symbols", words.alias("words"),
        # Each part but the last ends with one separator.
        (F.col("n_chars") - F.size("parts") + 1).alias("word_chars"))
    stop = F.filter("words", lambda w: (F.length(w) <= max(map(len, STOP_WORDS))) & F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))
    rows = rows.select(
        "key", "n_symbols", "word_chars", F.size("words").alias("n_words"), F.size(stop).alias("n_stop_words"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Hashes of 1, 2, 4 and then 8 words, each made of two neighbouring ones of half the length.
    for half in (1, 2, 4):
        pair = F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + half)))
        rows = rows.withColumn("hashes", pair)
    whole = F.slice("hashes", F.lit(1), F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)))
    rows = rows.withColumn("windows", whole)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines"]
    rows = rows.withColumn("n_repeat_words", _words_in_repeats(F.col("windows")))
    return rows.select(F.col("key").alias(key), *(F.col(c).cast("long").alias(c) for c in counts))


def apply_rules(docs: DataFrame, base: Sequence[Rule] | None = None, further: Sequence[Rule] | None = None,
                text: str = "text", key: str = "doc_id") -> DataFrame:
    """Counts of every document, whether a base rule failed, and whether it is kept.

    ``failed_rules`` names the rules it failed. Null and empty texts have no words and
    fail the least length. Every row gives one row, repeated rows too; other columns are
    not read. No shuffle and no Python runs on the executors.
    """
    base = base_rules() if base is None else list(base)
    further = further_rules() if further is None else list(further)
    failed = lambda rules: F.array_compact(F.array(*(F.when(~rule.passes(), F.lit(rule.name)) for rule in rules)))
    counts = measure_texts(docs, text, key)
    verdict = counts.withColumns({"base_failures": failed(base), "further_failures": failed(further)})
    return verdict.select(
        *counts.columns, (F.size("base_failures") > 0).alias("base_failed"),
        (F.size("base_failures") + F.size("further_failures") == 0).alias("kept"),
        F.concat("base_failures", "further_failures").alias("failed_rules"))
