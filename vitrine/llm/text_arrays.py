"""Texts as flat numpy arrays of code points, with vectorised splitting and hashing.

A batch of texts becomes one array of code points in which every text is followed
by ``BREAK``. Splitting, hashing and counting then run over whole batches instead of
word by word, which keeps the per-character cost of Python tasks at a few nanoseconds.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BREAK = 0x110000  # after each text; outside Unicode, so no text can hold it
SPECIAL = 0x110001  # stands for one special token
_TABLE_SIZE = SPECIAL + 1
_LAST_LETTER = 0x32400  # no letters, numbers or cased characters are assigned above

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_BASE = 0x9E3779B97F4A7C1B  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space, edge of a text, or other."""
    table = np.zeros(_TABLE_SIZE, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    table[:_LAST_LETTER] = [kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(_LAST_LETTER)]
    table[WHITE_SPACE] = SPACE
    table[[BREAK, SPECIAL]] = EDGE
    return table


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """Lower-case code point of every code point whose lower case is one character."""
    table = np.arange(_TABLE_SIZE, dtype=np.uint32)
    table[:_LAST_LETTER] = [ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(_LAST_LETTER)]
    return table


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly: a bijective finaliser, different for each seed."""
    z = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@lru_cache(maxsize=1)
def _char_values() -> np.ndarray:
    return mix(np.arange(_TABLE_SIZE, dtype=np.uint64))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for many ranges at once, from one prefix sum.

    Equal ranges have equal hashes wherever they lie; different ones collide with a
    probability near 2**-58.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def char_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(_char_values()[points], starts, ends)


def code_points(texts: Sequence[str | None], special: str | None = None) -> np.ndarray:
    """Code points of all texts, each followed by BREAK; a null text counts as empty.

    Occurrences of the string ``special`` become the single value SPECIAL.
    """
    end, mark = BREAK.to_bytes(4, "little"), SPECIAL.to_bytes(4, "little")
    parts = []
    for text in texts:
        if text:
            if special and special in text:
                parts.append(mark.join(part.encode("utf-32-le") for part in text.split(special)))
            else:
                parts.append(text.encode("utf-32-le"))
        parts.append(end)
    return np.frombuffer(b"".join(parts), np.uint32)


def chunks(texts: Sequence[str | None], max_chars: int = 500_000, max_texts: int = 100_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of bounded size; only a single longer text exceeds it."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and (size + n > max_chars or i - first == max_texts):
            yield first, i
            first, size = i, 0
        size += n + 1
    if first < len(texts):
        yield first, len(texts)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class Words:
    """Lower-case words (runs of letters and digits) of a batch of texts.

    ``hashes`` has one 64-bit hash per word in text order; text ``i`` owns
    ``hashes[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: Sequence[str | None]):
        points = lower_case()[code_points(texts)]
        kinds = char_classes()[points]
        self.starts, self.ends = runs((kinds == LETTER) | (kinds == NUMBER))
        self.points = points
        self.hashes = char_hashes(points, self.starts, self.ends)
        self.text_ends = np.flatnonzero(points == BREAK)
        self.offsets = np.concatenate(([0], np.searchsorted(self.starts, self.text_ends)))
