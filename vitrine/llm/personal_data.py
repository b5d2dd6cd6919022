"""Personal data in texts: anchors found by Aho-Corasick, expanded by small local parsers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans with one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
# Words before a secret and before an account number, as in 'password: ...' or 'IBAN: DE12 ...', in
# English, German, French and Spanish. Letter case doesn't matter.
SECRET_CUES = (
    "password", "passwd", "token", "secret", "api key", "api_key", "api-key", "apikey", "access key", "access_key",
    "passwort", "kennwort", "zugangsschlüssel", "mot de passe", "jeton", "clé api", "clé secrète", "contraseña", "clave", "clave api",
)
ACCOUNT_CUES = (
    "iban", "account", "acct", "passport", "ssn", "social security", "konto", "reisepass", "ausweis", "steuer-id",
    "compte", "passeport", "sécurité sociale", "cuenta", "pasaporte", "dni",
)

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What follows the cue of a secret: everything up to white space or a quote. Closing punctuation isn't part of it.
SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["'`]?([^\s"'`<>]{6,}+)""")
# An account number follows a sign or a word for 'number', and may be written in groups.
NUMBER_WORD = r" ?(?:number|no|id|nr|nummer|numéro|número|n°|nº)(?!\w)\.?"
IDENTIFIER = re.compile(
    rf"""["']?(?:(?:{NUMBER_WORD})?\s{{0,3}}[:=#]|{NUMBER_WORD})\s{{0,3}}["']?([A-Za-z0-9](?:[A-Za-z0-9_-]| (?=[A-Z0-9]*[0-9])){{5,}}+)""", re.IGNORECASE)
LOGIN = re.compile(r"://([^\s/:@]++:[^\s/@]++)@")

Span = tuple[int, int, str]  # start, end (exclusive), kind


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text in ("@", "+", "://", *string.digits):
        automaton.add_word(text, (text if text in "@+" else "digit" if text.isdigit() else "scheme", len(text)))
    for kind, cues in (("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        for cue in cues:
            automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def lower_case(text: str) -> str:
    """The text in lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def find_spans(text: str | None) -> list[Span]:
    """All spans in a text, by start and kind. Positions count code points.

    Matches of one kind do not overlap: the leftmost is taken as far as it goes, and what
    fails a check (ranges of an address, check digit, number of digits) is dropped whole.
    Spans of different kinds may overlap. Null and empty texts have none.
    """
    spans: list[Span] = []
    if not text:
        return spans
    resume = dict.fromkeys(KINDS, 0)
    last_digit = -2
    for end, (anchor, length) in anchors().iter(lower_case(text)):
        at = end - length + 1
        if anchor == "digit":
            if at >= resume["card"] and (found := CARD.match(text, at)):
                resume["card"] = found.end()
                digits = found.group().replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((at, found.end(), "card"))
            if (last_digit != at - 1 or at == resume["ip"]) and at >= resume["ip"] and (found := IP.match(text, at)):
                resume["ip"] = found.end()
                if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.group().split(".")):
                    spans.append((at, found.end(), "ip"))
            last_digit = at
        elif anchor == "@":
            start = at
            while start > resume["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at)):
                resume["email"] = found.end()
                spans.append((start, found.end(), "email"))
        elif anchor == "+":
            if at >= resume["phone"] and (found := PHONE.match(text, at)):
                resume["phone"] = found.end()
                if 9 <= sum(c.isdigit() for c in found.group()) <= 15:
                    spans.append((at, found.end(), "phone"))
        elif anchor == "scheme":
            if at >= resume["login"] and (found := LOGIN.match(text, at)):
                resume["login"] = found.end()
                spans.append((*found.span(1), "login"))
        elif end + 1 >= resume["account"] and not (at and text[at - 1].isalnum()) and (found := (SECRET if anchor == "secret" else IDENTIFIER).match(text, end + 1)):
            # Without a digit it is a word of the sentence.
            resume["account"] = found.end()
            value = found.group(1).rstrip(".,;:)]}") if anchor == "secret" else found.group(1)
            if any(c.isdigit() for c in value):
                spans.append((found.start(1), found.start(1) + len(value), "account"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    merged: list[Span] = []
    for start, end, kind in find_spans(text):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2])
        else:
            merged.append((start, end, kind))
    if not merged:
        return text
    parts, at = [], 0
    for start, end, kind in merged:
        parts += [text[at:start], f"<{kind.upper()}>"]
        at = end
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of (kind, start, end).

    Starts and ends are code points, the end exclusive. Null and empty texts have no
    spans; repeated rows give repeated results; other columns are not read. No shuffle.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key", F.expr("cast(null as array<struct<kind:string,start:bigint,end:bigint>>)").alias("spans")).schema
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, e, k in find_spans(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span_type)], ["key", "spans"])

    return rows.mapInArrow(find, schema).withColumnRenamed("key", key)


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document, the number of spans of each base kind, a digest of them, and all spans as text."""
    found = find_personal_data(docs, text, key)
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        key, *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(written_spans(of(*BASE_KINDS)), 256).alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, with personal data in ``text`` replaced by its kind. Null stays null."""
    at = docs.columns.index(text)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([redact(t) for t in columns[at].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(change, docs.schema)
