"""Operators that look at one document at a time, against plain versions of the same rules."""

import os
import random
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from vitrine.llm.byte_pairs import tokenizer_file
from vitrine.llm.packing import pack_documents, pack_lengths
from vitrine.llm.personal_data import BASE_KINDS, count_personal_data, find_spans, passes_luhn, redact, redact_personal_data
from vitrine.llm.quality_rules import apply_rules
from vitrine.llm.token_counts import count_tokens

SIGNS = list(" \n\t\r'’abcstrevmldABCxyz0123456789.,;:!?-_#@é ßü日本😀  ́²½") + ["'s", "'ll", " '", "<|endoftext|>", "  "]


def random_texts(n, seed, signs=SIGNS, longest=60):
    dice = random.Random(seed)
    return ["".join(dice.choices(signs, k=dice.randint(0, longest))) for _ in range(n)]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def keyed(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_counts_equal_the_library(spark, odd_docs, no_docs):
    texts = random_texts(500, 1) + ODD_TEXTS
    found = {r.doc_id: r for r in count_tokens(keyed(spark, texts), limit=20).collect()}
    for i, ids in enumerate(library_ids(texts)):
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((texts[i] or "").encode()), len(ids), len(ids) > 20)
    assert count_tokens(odd_docs).count() == odd_docs.count()
    assert count_tokens(no_docs).count() == 0


def test_packing_holds_every_token_once(spark, prose, odd_docs, no_docs):
    texts = [prose(n, n) for n in (5, 40, 300, 900, 2500)] + ODD_TEXTS
    rows = pack_documents(keyed(spark, texts), capacity=256, group_bytes=4000).collect()
    for i, ids in enumerate(library_ids(texts)):
        pieces = sorted((r.start, np.frombuffer(r.token_ids, "<u4").tolist(), r.doc_tokens) for r in rows if r.doc_id == i)
        assert sum((p[1] for p in pieces), []) == ids + [0]
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) for p in pieces])[:-1].tolist()
        assert {p[2] for p in pieces} == {len(ids) + 1}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        total = sum(n for _, n in own)
        assert [at for at, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()
        assert total == 256 or total & (total - 1) == 0
    assert pack_documents(odd_docs).select("doc_id", "sequence_id", "offset").distinct().count() >= odd_docs.count()
    assert pack_documents(no_docs).count() == 0


def test_copies_of_a_row_are_packed_in_many_groups(spark, prose):
    rows = [(-1, prose(40, 1))] * 700 + [(None, None)] * 900 + [(i, prose(40, i)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [sorted((r.sequence_id, r.offset, r.doc_id or 0, r.start, r.length) for r in pack_documents(docs.repartition(n), group_bytes=10_000).collect()) for n in (2, 5)]
    assert found[0] == found[1]
    sizes = Counter()
    for sequence, _, _, start, _ in found[0]:
        sizes[sequence >> 32] += start == 0
    assert sum(sizes.values()) == len(rows) and max(sizes.values()) < 3 * len(rows) / len(sizes)


def test_packing_leaves_no_gaps():
    dice = random.Random(5)
    bins = pack_lengths([dice.randint(1, 3000) for _ in range(500)], 1024)
    totals = [sum(n for _, _, n in pieces) for pieces in bins]
    assert all(t == 1024 or t & (t - 1) == 0 for t in totals) and sum(t < 1024 for t in totals) <= 10


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and max(map(int, found.split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), BASE_KINDS.index(kind), m.end()) for kind in BASE_KINDS for m in re.finditer(PATTERNS[kind], text or "") if good(kind, m.group())]
    return [(start, end, BASE_KINDS[kind]) for start, kind, end in sorted(found)]


def test_personal_data_equals_the_patterns():
    signs = list("0123456789..--  @@++()ab_é") + ["4539 1488 0343 6467", "10.0.0.1", "@a.b", "+44 20", "iban: ", "://u:p1@"]
    for text in random_texts(4000, 2, signs, 30) + ODD_TEXTS:
        assert [s for s in find_spans(text) if s[2] in BASE_KINDS] == plain_spans(text), text
    long_part = "0" * 6000 + "7.1.2.3"
    assert (0, len(long_part), "ip") in find_spans(long_part)


def test_secrets_are_redacted_whole():
    # Made-up secrets and account numbers.
    for text, expected in {
        "password: hunter2!xyz9 end": "password: <ACCOUNT> end",
        "Token = eyJh1.eyJz-2_x.sIg/n+3=, then": "Token = <ACCOUNT>, then",
        "ApiKey: abcd12345": "ApiKey: <ACCOUNT>",
        '{"api_key": "ab/cd/12345"}': '{"api_key": "<ACCOUNT>"}',
        "account no. 12345678": "account no. <ACCOUNT>",
        "PASSWORT: geheim7!x": "PASSWORT: <ACCOUNT>",
        "Kontonummer: 12345678": "Kontonummer: <ACCOUNT>",
        "mot de passe : s3cret!!": "mot de passe : <ACCOUNT>",
        "Contraseña: clave99x.": "Contraseña: <ACCOUNT>.",
        "NÚMERO DE CUENTA: ES91 2100 0418": "NÚMERO DE CUENTA: <ACCOUNT>",
        "İİ cuenta número 12345678": "İİ cuenta número <ACCOUNT>",
    }.items():
        assert redact(text) == expected
    for prose in ("The password: please choose a new one.", "On this account nobody came in 2019.", "a secret: unbelievable", "Das Konto wurde 2019 eröffnet."):
        assert redact(prose) == prose


def test_long_secrets_are_found_to_their_end():
    # Made-up secrets and logins.
    for n in (6, 64, 65, 100, 1000, 100_000):
        secret = ("k3Y_" * n)[:n]
        assert redact(f'token = "{secret}" end') == 'token = "<ACCOUNT>" end'
        assert redact(f"see https://{secret}:{secret}@host/x") == "see https://<LOGIN>@host/x"
    assert redact("account: " + "AB12 " * 30 + "end") == "account: <ACCOUNT> end"


def test_personal_data_is_counted_and_redacted(spark, odd_docs, no_docs):
    row = count_personal_data(keyed(spark, [ODD_TEXTS[-1]])).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert redact("mail ann@mail.example.com now") == "mail <EMAIL> now"
    assert redact("IBAN: DE89370400440532013000") == "IBAN: <ACCOUNT>"
    changed = redact_personal_data(odd_docs)
    assert changed.columns == odd_docs.columns and changed.count() == odd_docs.count()
    assert count_personal_data(no_docs).count() == redact_personal_data(no_docs).count() == 0


def plain_measures(text):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, seen, repeated = split(text or ""), Counter(), 0
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    marked = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if split(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked))


def test_quality_measures_equal_plain_counts(spark, prose, odd_docs, no_docs):
    texts = random_texts(300, 4, ["a", "b", " ", " ", "\n", "#", "é", "\x85", "\t"], 200) + ODD_TEXTS
    texts += [" ".join([prose(30, 1)] * 3), "\n".join([prose(9, 2)] * 4), prose(200, 3), "a " * 3000]
    rows = {r.doc_id: r for r in apply_rules(keyed(spark, texts)).collect()}
    for i, text in enumerate(texts):
        n_words, *rest = plain_measures(text)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, *rest), repr(text)
        assert r.base_failed == (n_words < 20 or 100 * rest[-1] > 30 * n_words)
        assert not (r.base_failed and r.kept)
    assert apply_rules(odd_docs).count() == odd_docs.count() and apply_rules(no_docs).count() == 0
