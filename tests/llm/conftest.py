import random

import pytest

# Made-up texts: no real person, address or account stands in them.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c d", "a b c d", "!!! ### $$$", "日本語のテキスト", "x" * 5000,
    "tab\tand\x0bother\x0cwhite\r\nspace", "it's we'll <|endoftext|> don't", "😀😀 é́", "\x00\x1c\x85",
    "write to ann@mail.example.com or +44 (20) 7946-0958, 10.0.0.1 and 4539 1488 0343 6467",
]


@pytest.fixture(scope="session")
def prose():
    """Texts of made-up words, the same in every run."""
    dice = random.Random(3)
    parts = ["ka", "lo", "mi", "ne", "ru", "sta", "ve", "zo", "pri", "du"]
    words = ["".join(dice.choices(parts, k=dice.randint(1, 4))) for _ in range(800)]

    def write(n_words, seed):
        own = random.Random(seed)
        return " ".join(own.choice(words) for _ in range(n_words)) + "."

    return write


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and repeated keys, a repeated row and extra columns whose names clash."""
    rows = [(i, text, "en" if i % 2 else None, "web", "k", "s", 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no key here at all", None, None, None, None, None), (3, "another text under key three", "de", "web", "k", "s", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, score string, n_tokens int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
