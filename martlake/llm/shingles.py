"""Words and word shingles of whole texts as 64-bit hashes, computed with array operations."""

from __future__ import annotations

import numpy as np

from martlake.llm.pretokens import PrefixHash, code_points, text_chunks

HASH = PrefixHash(11)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; blanks and the control characters from tab to carriage return separate words."""
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = (points != 32) & ((points < 9) | (points > 13))
    first = np.zeros(len(points) + 1, bool)
    first[bounds] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | first)), np.flatnonzero(inside[:-1] & (~inside[1:] | first))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z in lower case, and where each text's words start (with the end as last entry)."""
    points, bounds = code_points(texts)
    starts, ends = word_bounds(points, bounds)
    lower = np.where((points >= 65) & (points <= 90), points + 32, points)
    return HASH.slices(lower, starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    out = []
    for chunk in text_chunks(texts):
        h, bounds = word_hashes(chunk)
        runs = h[: max(0, len(h) - words + 1)].copy()
        for i in range(1, words):
            runs = runs * STEP + h[i : len(h) - words + 1 + i]
        runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= words:
                s = np.sort(runs[a : b - words + 1])
                out.append(s[np.append(True, s[1:] != s[:-1])])
            elif b > a:
                one = np.array([b - a], np.uint64)
                for i in range(a, b):
                    one = one * STEP + h[i : i + 1]
                out.append(mix(one))
            else:
                out.append(np.zeros(0, np.uint64))
    return out
