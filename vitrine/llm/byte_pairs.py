"""Byte-level BPE over numpy arrays: whole batches of pre-tokens are merged at once."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import numpy as np

from vitrine.llm import text_arrays as ta

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NO_RANK = np.int32(2**31 - 1)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def split_starts(points: np.ndarray) -> np.ndarray:
    """Starts of the pre-tokens of a byte-level BPE in an array of code points.

    A pre-token is a contraction, a run of letters, of numbers or of other signs, each
    with one space before it if there is one, or a run of white space. A run of white
    space before more text leaves its last character to what follows.
    """
    kinds = ta.char_classes()[points]
    before = np.concatenate(([np.uint8(ta.EDGE)], kinds[:-1]))
    after = np.concatenate((kinds[1:], [np.uint8(ta.EDGE)]))
    blank = points == 0x20
    after_blank = np.concatenate(([False], blank[:-1]))
    space = kinds == ta.SPACE
    starts = (kinds != before) & ~(after_blank & (kinds != ta.EDGE))
    starts |= kinds == ta.EDGE
    starts |= space & (after != ta.SPACE) & (after != ta.EDGE)
    # A contraction starts at an apostrophe that no space or other sign precedes.
    marks = np.flatnonzero(points == ord("'"))
    marks = marks[starts[marks]]
    for text in CONTRACTIONS:
        found = marks
        for i, char in enumerate(text[1:], 1):
            found = found[points[np.minimum(found + i, len(points) - 1)] == ord(char)]
        starts[found + 1] = False
        starts[found + len(text)] = True
    return np.flatnonzero(starts)


def _byte_letters() -> dict[str, int]:
    """The printable characters by which a byte-level vocabulary writes the 256 bytes."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpeEncoder:
    """Token ids or token counts of texts, as the ``tokenizers`` library gives them.

    ``vocabulary`` is the content of a byte-level BPE file of that library. A batch's
    distinct pre-tokens are held as ragged arrays; in each step every pre-token merges all
    places of its lowest-rank pair at once, until no pair has a rank. Results are kept for
    up to ``max_kept`` pre-tokens and reused in later batches of the same task.
    """

    def __init__(self, vocabulary: str, max_kept: int = 1_000_000):
        spec = json.loads(vocabulary)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], split.get("type"), spec["normalizer"], split.get("add_prefix_space")) != ("BPE", "ByteLevel", None, False):
            raise ValueError("not a plain byte-level BPE vocabulary")
        if len(spec["added_tokens"]) > 1:
            raise ValueError("more than one added token")
        added = spec["added_tokens"][0] if spec["added_tokens"] else {"content": None, "id": -1}
        self.special, self.special_id = added["content"], added["id"]
        ids = model["vocab"]
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in _byte_letters().items():
            self.byte_ids[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([ids[m[side]] for m in merges], np.int64) for side in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self._index_pairs(left << 32 | right)
        self.max_kept = max_kept
        self._forget()

    def _index_pairs(self, keys: np.ndarray) -> None:
        """Hash table of the ranked pairs with open addressing; a lookup takes few probes."""
        self._bits = max(4, int(np.ceil(np.log2(len(keys) * 8))))
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        ranks, slots = np.arange(len(keys)), self._slots(keys)
        while len(ranks):
            free = self._keys[slots] < 0
            taken, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self._keys[taken], self._ranks[taken] = keys[ranks[placed]], ranks[placed]
            left = np.ones(len(ranks), bool)
            left[placed] = False
            ranks, slots = ranks[left], (slots[left] + 1) & (len(self._keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _pair_ranks(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self._keys[slots]
        ranks = np.where(found == keys, self._ranks[slots], _NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & (len(self._keys) - 1)
            found = self._keys[slots]
            hit = found == keys[open_]
            ranks[open_[hit]] = self._ranks[slots[hit]]
            go_on = ~hit & (found >= 0)
            open_, slots = open_[go_on], slots[go_on]
        return ranks

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = [np.zeros(0, np.int32)]
        self.n_ids = 0

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many pre-tokens; returns the surviving symbols and their numbers."""
        owner = np.repeat(np.arange(len(lengths)), lengths)
        done_symbols, done_owners = [], []
        while len(symbols):
            joined = owner[1:] == owner[:-1]
            ranks = np.full(len(symbols), _NO_RANK, np.int32)
            at = np.flatnonzero(joined)
            ranks[at] = self._pair_ranks(symbols[at] << 32 | symbols[at + 1])
            firsts = np.flatnonzero(np.concatenate(([True], ~joined)))
            sizes = np.diff(np.append(firsts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, firsts)
            lowest_here = np.repeat(lowest, sizes)
            finished = lowest_here == _NO_RANK
            done_symbols.append(symbols[finished])
            done_owners.append(owner[finished])
            hits = np.flatnonzero((ranks == lowest_here) & ~finished)
            # In a run of one repeated symbol, pairs overlap: every second one merges.
            new_run = np.concatenate(([True], np.diff(hits) > 1)) if len(hits) else np.zeros(0, bool)
            run_start = np.maximum.accumulate(np.where(new_run, hits, 0)) if len(hits) else hits
            hits = hits[(hits - run_start) % 2 == 0]
            symbols = symbols.copy()
            symbols[hits] = self.merged[ranks[hits]]
            keep = ~finished
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        symbols = np.concatenate([np.zeros(0, np.int64), *done_symbols])
        owner = np.concatenate([np.zeros(0, np.int64), *done_owners])
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))

    def _learn(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode pre-tokens not seen before; ``hashes`` are sorted and distinct."""
        special = points[starts] == ta.SPECIAL
        lengths = np.where(special | (points[starts] == ta.BREAK), 0, ends - starts)
        chars = points[ta.ragged_positions(starts, lengths)]
        sizes = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        totals = np.concatenate(([0], np.cumsum(sizes)))
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        data = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        symbols, counts = self.merge(self.byte_ids[data], np.diff(totals[bounds]))
        if special.any():
            at = np.cumsum(counts)[special]
            symbols, counts = np.insert(symbols, at, self.special_id), counts + special
        where = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, where, hashes)
        self.first = np.insert(self.first, where, self.n_ids + np.cumsum(counts) - counts)
        self.lengths = np.insert(self.lengths, where, counts)
        self.ids.append(symbols.astype(np.int32))
        self.n_ids += len(symbols)

    def _pieces(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For every pre-token its place among the known ones, and the text that holds it."""
        points = ta.code_points(texts, self.special)
        starts = split_starts(points)
        ends = np.append(starts[1:], len(points))
        distinct, first, inverse = np.unique(ta.char_hashes(points, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.max_kept:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            self._learn(points, starts[first[new]], ends[first[new]], distinct[new])
            at = np.searchsorted(self.known, distinct)
        last = points[starts] == ta.BREAK
        return at[inverse], np.cumsum(last) - last

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        counts = [np.zeros(0, np.int64)]
        for first, end in ta.chunks(texts):
            pieces, owner = self._pieces(texts[first:end])
            counts.append(np.bincount(owner, self.lengths[pieces], end - first).astype(np.int64))
        return np.concatenate(counts)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the number of tokens of each text."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first, end in ta.chunks(texts):
            pieces, owner = self._pieces(texts[first:end])
            self.ids = [np.concatenate(self.ids)]
            lengths = self.lengths[pieces]
            ids.append(self.ids[0][ta.ragged_positions(self.first[pieces], lengths)])
            counts.append(np.bincount(owner, lengths, end - first).astype(np.int64))
        return np.concatenate(ids), np.concatenate(counts)
