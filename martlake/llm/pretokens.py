"""Byte-level BPE pre-tokens found with array operations instead of a regular expression.

Byte-level BPE merges only inside pre-tokens (a word with the blank before it,
a number, a run of signs, white space).  Natural text repeats its words, so the
merges of each distinct pre-token are computed once and looked up afterwards.
``PretokenEncoder`` cuts whole texts into pre-tokens, identifies them by a
64-bit hash, and asks a given function for the ids of those it has not met.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
CHUNK_CHARS = 1 << 17  # characters worked on at once; one longer text is its own chunk
KEPT_PRETOKENS = 1_000_000  # distinct pre-tokens remembered by a worker before it starts afresh


@lru_cache(1)
def char_classes() -> np.ndarray:
    """Class of every code point by its Unicode category."""
    points = np.r_[0:0xD800, 0xE000:0x110000]
    chars = points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, chars):
            classes[points[m.start() : m.end()]] = kind
    return classes


class PrefixHash:
    """64-bit hashes of many slices of one array of code points, from one running sum."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.base = int(random.integers(1 << 62)) * 2 + 1
        self.inverse = pow(self.base, -1, 1 << 64)
        self.values = random.integers(1, 1 << 63, 0x110000, np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            for name, step in (("up", self.base), ("down", self.inverse)):
                powers = np.full(n, step, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def slices(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(points) + 1)
        total = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(self.values[points] * self.up[: len(points)], out=total[1:])
        h = (total[ends] - total[starts]) * self.down[starts]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0x9E3779B97F4A7C15)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and where each text starts (with the end as last entry)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4"), bounds


def text_chunks(texts: list[str], limit: int = CHUNK_CHARS):
    """Consecutive slices of ``texts`` of about ``limit`` characters, so that arrays stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def pretoken_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start of every pre-token, by the rules of byte-level BPE.

    Letters, numbers and other signs form runs; a run takes one blank before
    it along; 's 't 're 've 'm 'll 'd stand alone at the start of a run; white
    space before a run leaves its last character to it.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = char_classes()[points]
    first = np.zeros(n + 4, bool)
    first[bounds[bounds <= n]] = True
    first[n:] = True
    new = first.copy()
    new[1:n] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(new[:n] & ~first[:n] & (kind != SPACE))
    runs = runs[kind[runs - 1] == SPACE]
    new[runs - 1] = True
    new[runs[points[runs - 1] == 32]] = False
    quotes = np.flatnonzero((points == 39) & new[:n])
    quotes = quotes[~first[quotes + 1]]
    if len(quotes):
        one = points[quotes + 1]
        two = np.where(first[quotes + 2], 0, points[np.minimum(quotes + 2, n - 1)])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        new[quotes[short | long] + 1] = False
        new[quotes[short] + 2] = True
        new[quotes[long] + 3] = True
    return np.flatnonzero(new[:n])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length`` of every slice, in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class KeyTable:
    """Number of each distinct 64-bit key in the order of arrival: a hash table in arrays, for up to ``room`` keys."""

    def __init__(self, room: int):
        self.slots = np.full(1 << (2 * room).bit_length(), -1, np.int32)
        self.keys, self.count = np.zeros(room, np.uint64), 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 for those not in the table."""
        found = np.full(len(keys), -1, np.int64)
        open_, at = np.arange(len(keys)), self._home(keys)
        while len(open_):
            here = self.slots[at]
            same = (here >= 0) & (self.keys[here] == keys[open_])
            found[open_[same]] = here[same]
            on = (here >= 0) & ~same
            open_, at = open_[on], (at[on] + 1) % len(self.slots)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number keys that are distinct and not in the table yet."""
        new, at = np.arange(self.count, self.count + len(keys)), self._home(keys)
        self.keys[new] = keys
        self.count += len(keys)
        while len(new):
            free = self.slots[at] < 0
            self.slots[at[free]] = new[free]
            on = self.slots[at] != new  # taken before, or just now by another key
            new, at = new[on], (at[on] + 1) % len(self.slots)


class PretokenEncoder:
    """Token ids of whole texts from a function that encodes single pre-tokens.

    ``encode_words(words)`` returns all ids in a row and the number of ids per
    word.  ``special`` maps strings that are tokens of their own to their ids.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], special: dict[str, int]):
        self.encode_words, self.special = encode_words, special
        self.splitter = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.hash = PrefixHash()
        self._forget()

    def _forget(self, room: int = KEPT_PRETOKENS) -> None:
        self.known = KeyTable(room)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, lengths = self.encode_words(words)
        count = self.known.count
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count + len(words) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.lengths[count : count + len(words)] = lengths
        self.starts[count : count + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.known.add(keys)

    def _chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points, bounds = code_points(texts)
        starts = pretoken_starts(points, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ends = np.append(starts[1:], len(points))
        codes, keys = pd.factorize(self.hash.slices(points, starts, ends))
        if self.known.count + len(keys) > len(self.known.keys):
            self._forget(max(KEPT_PRETOKENS, len(keys)))
        places = self.known.find(keys)
        if len(missing := np.flatnonzero(places < 0)):
            where = np.empty(len(keys), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            joined, at = "".join(texts), where[missing]
            places[missing] = np.arange(self.known.count, self.known.count + len(missing))
            self._learn(keys[missing], [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        words = places[codes]
        lengths = self.lengths[words]
        total = np.append(0, np.cumsum(lengths))
        return self.ids[ragged(self.starts[words], lengths)], np.diff(total[np.searchsorted(starts, bounds)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids per text."""
        if self.splitter and any(s in t for s in self.special for t in texts):
            parts = [self._with_special(t) for t in texts]
        else:
            parts = [self._chunk(chunk) for chunk in text_chunks(texts)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _with_special(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        out, at = [], 0
        for m in self.splitter.finditer(text):
            out += [self._chunk([text[at : m.start()]])[0], np.array([self.special[m.group()]], np.uint32)]
            at = m.end()
        out.append(self._chunk([text[at:]])[0])
        ids = np.concatenate(out)
        return ids, np.array([len(ids)])
