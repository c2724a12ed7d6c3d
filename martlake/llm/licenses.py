"""License notices in texts, found by MinHash over sliding windows and verified by exact containment.

Every short notice, file header and full license text is a template.  Signs at
the edges of words do not count, nor do words made only of signs, such as
comment marks.  Texts are read in overlapping windows as long as
the templates, moved by a quarter of that length, so some window holds nearly
all of a notice.  A window and a template with the similarity j agree on one of
b independent MinHash values with the chance 1 - (1 - j)^b; ``bands_for`` gives
the b that makes a miss as unlikely as asked.  What a window retrieves counts
only if the text really contains enough of the template's shingles.  Windows with
too few shingles of any template to hold one are passed over.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.batches import batch_with, map_batches, pieces, schema_with, texts
from martlake.llm.pretokens import code_points, text_chunks
from martlake.llm.shingles import HASH, STEP, mix, word_bounds

#: Customary short notices of common licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
FREE = "is free software you can redistribute it and/or modify it under the terms of the GNU"
FSF = "as published by the Free Software Foundation"
LATER = "of the License, or (at your option) any later version."
#: Customary headers of source files.
HEADERS = [
    ("AGPL-3.0", f"This program {FREE} Affero General Public License {FSF}, either version 3 {LATER}"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("GPL-2.0", f"This program {FREE} General Public License {FSF}; either version 2 {LATER}"),
    ("GPL-2.0", f"This program {FREE} General Public License version 2 {FSF}."),
    ("GPL-3.0", f"This program {FREE} General Public License {FSF}, either version 3 {LATER}"),
    ("LGPL-2.1", f"This library {FREE} Lesser General Public License {FSF}; either version 2.1 {LATER}"),
    ("LGPL-3.0", f"This library {FREE} Lesser General Public License {FSF}, either version 3 {LATER}"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
]
WORDS = 3
WINDOW_CELLS = 1 << 18  # shingles in the windows that are hashed at once
MATCH = [("license", "string"), ("start", "int"), ("end", "int"), ("contained", "double")]
SIGNS = np.array([not chr(i).isalnum() for i in range(128)] + [False] * 128 + [True])
SIGNS[[0xA0, 0xA9, 0xAB, 0xB7, 0xBB]] = True


def known_templates() -> list[tuple[str, str]]:
    """Short notices, headers and full texts of common licenses, as (license, text)."""
    full = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [*NOTICES.items(), *HEADERS, *[(p.name.removesuffix(".txt"), p.read_text(encoding="utf-8")) for p in full]]


def shingle_runs(contents: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle at every word (0 where the text ends too soon), the text of each word, its start and end, and the texts' bounds.

    Signs at the edges of a word are in its bounds but not in its hash.
    """
    points, bounds = code_points(contents)
    starts, ends = word_bounds(points, bounds)
    typographic = (points >= 0x2010) & (points <= 0x203A)
    inner = np.flatnonzero(~(SIGNS[np.where(points < 256, points, 255)] | typographic))
    low, high = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
    real = high > low
    starts, ends, low, high = starts[real], ends[real], low[real], high[real]
    lower = np.where((points >= 65) & (points <= 90), points + 32, points)
    h = HASH.slices(lower, inner[low], inner[high - 1] + 1) if len(starts) else np.zeros(0, np.uint64)
    owner = np.searchsorted(bounds, starts, "right") - 1
    runs = np.zeros(len(h), np.uint64)
    if len(h) >= WORDS:
        value = h[: len(h) - WORDS + 1].copy()
        for i in range(1, WORDS):
            value = value * STEP + h[i : len(h) - WORDS + 1 + i]
        runs[: len(value)] = np.where(owner[: len(value)] == owner[WORDS - 1 :], mix(value), 0)
    return runs, owner, starts, ends, bounds


def bands_for(contained: float, miss: float = 1e-4, longer: float = 1.0) -> int:
    """MinHash values needed to miss a window that holds the part ``contained`` of a template at most with chance ``miss``.

    The window has ``longer`` times as many shingles as the template.  A
    quarter-length shift costs up to an eighth of the template on one side.
    """
    held = contained * 7 / 8
    similarity = held / (longer + 1 - held)
    return math.ceil(math.log(miss) / math.log(1 - similarity))


class Templates:
    """Shingles of the templates, and their MinHash values by window length."""

    def __init__(self, notices: list[tuple[str, str]], contained: float):
        runs = [(name, r[r > 0]) for name, r in ((name, shingle_runs([text])[0]) for name, text in notices)]
        runs = [(name, r) for name, r in runs if len(r)]
        self.names = [name for name, _ in runs]
        self.sets, self.offsets = zip(*[np.unique(r, return_index=True) for _, r in runs], strict=True) if runs else ((), ())
        self.any = np.unique(np.concatenate([*self.sets, np.zeros(0, np.uint64)]))
        self.lengths = [len(r) for _, r in runs]
        lengths = [1 << (len(r) - 1).bit_length() if len(r) > 16 else len(r) for _, r in runs]
        #: by window length: MinHash functions, templates by value, their shingles, and the fewest a window with one holds
        self.by_length: dict[int, tuple[np.ndarray, dict[tuple[int, int], list[int]], np.ndarray, int]] = {}
        for length in sorted(set(lengths)):
            group = [i for i, n in enumerate(lengths) if n == length]
            least = min(len(self.sets[i]) for i in group)
            bands = np.arange(1, bands_for(contained, longer=length / least) + 1, dtype=np.uint64) * STEP
            keys: dict[tuple[int, int], list[int]] = {}
            for i in group:
                for band, value in enumerate(self.minima(self.sets[i][None, :], bands)[0].tolist()):
                    keys.setdefault((band, value), []).append(i)
            fewest = max(1, math.floor((contained - 1 / 8) * least))
            self.by_length[length] = bands, keys, np.unique(np.concatenate([self.sets[i] for i in group])), fewest

    @staticmethod
    def minima(windows: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """MinHash values of each row of shingles; 0 stands for no shingle."""
        out = np.empty((len(windows), len(bands)), np.uint64)
        for i, band in enumerate(bands):
            out[:, i] = np.where(windows > 0, mix(windows ^ band), ~np.uint64(0)).min(axis=1)
        return out

    def find(self, contents: list[str], contained: float) -> list[list[tuple[str, int, int, float]]]:
        """Per text the matches (license, start, end, part contained), in code points."""
        out: list[list[tuple[str, int, int, float]]] = []
        for chunk in text_chunks(contents):
            found: list[dict] = [{} for _ in chunk]
            runs, owner, starts, ends, bounds = shingle_runs(chunk)
            at = np.minimum(np.searchsorted(self.any, runs), max(len(self.any) - 1, 0))
            all_hits = np.flatnonzero((self.any[at] == runs) & (runs > 0)) if len(self.any) else np.zeros(0, np.int64)
            for length, (bands, keys, shingles, fewest) in self.by_length.items():
                hits = all_hits[np.isin(runs[all_hits], shingles)]
                if len(hits) < fewest:
                    continue
                step = max(1, length // 4)
                first = np.unique(np.concatenate([(hits // step - i) * step for i in range(-(-length // step) + 1)]))
                first = first[first >= 0]
                first = first[np.searchsorted(hits, first + length) - np.searchsorted(hits, first) >= fewest]
                rows = max(1, WINDOW_CELLS // length)
                for part in np.split(first, range(rows, len(first), rows)):
                    places = part[:, None] + np.arange(length)
                    windows = np.where(places < len(runs), runs[np.minimum(places, len(runs) - 1)], 0)
                    for row, values in enumerate(self.minima(windows, bands).tolist()):
                        for i in {i for key in enumerate(values) for i in keys.get(key, ())}:
                            low, high = max(0, int(part[row]) - length // 2), int(part[row]) + length + length // 2 + 1
                            near = low + np.flatnonzero(np.isin(runs[low:high], self.sets[i]))
                            for text in np.unique(owner[near]).tolist():
                                for inside, count in self.places(i, runs, near[owner[near] == text], contained):
                                    a, b = int(starts[inside[0]] - bounds[text]), int(ends[inside[-1] + WORDS - 1] - bounds[text])
                                    found[text][i, a] = max(found[text].get((i, a), (0, 0)), (count, b))
            out += [self.merged(self.best(f)) for f in found]
        return out

    def places(self, i: int, runs: np.ndarray, hits: np.ndarray, contained: float) -> list[tuple[np.ndarray, int]]:
        """The parts of ``hits`` that hold enough of template ``i``, with the number of its shingles there.

        Shingles of one notice agree on where it would start, up to an eighth of
        its length.  Only if there is no such part, all hits together may be
        one: a notice with many words in between.
        """
        out, enough = [], contained * len(self.sets[i])
        begin = hits - self.offsets[i][np.searchsorted(self.sets[i], runs[hits])]
        order = np.argsort(begin, kind="stable")
        rest, begin = hits[order], begin[order]
        while len(rest) >= enough:
            last = np.searchsorted(begin, begin + self.lengths[i] // 8, "right")
            first = int(np.argmax(last - np.arange(len(rest))))
            part = slice(first, int(last[first]))
            if (count := len(np.unique(runs[rest[part]]))) < enough:
                break
            inside = np.sort(rest[part])
            ending = hits[(hits > inside[-1]) & (hits < inside[0] + self.lengths[i])]  # shingles that the template also has further up
            out.append((np.append(inside, ending), count))
            rest, begin = np.delete(rest, part), np.delete(begin, part)
        if not out and (count := len(np.unique(runs[hits]))) >= enough:
            out.append((hits, count))
        return out

    def best(self, found: dict[tuple[int, int], tuple[int, int]]) -> dict[tuple[str, int], tuple[float, int]]:
        """The matches without those of a similar license where another one's template has more in common with the same place."""
        by_template: dict[int, list[tuple[int, int, int, float]]] = {}
        for (i, a), (count, b) in found.items():
            by_template.setdefault(i, []).append((a, b, count, count / len(self.sets[i])))
        out: dict[tuple[str, int], tuple[float, int]] = {}
        for i, rows in by_template.items():
            others = [r for j, more in by_template.items() if self.names[j] != self.names[i] and self.alike(i, j) for r in more]
            for a, b, count, share in rows:
                if not any(2 * (min(b, d) - max(a, c)) > min(b - a, d - c) and (n, s) > (count, share) for c, d, n, s in others):
                    out[self.names[i], a] = max(out.get((self.names[i], a), (0, 0)), (share, b))
        return out

    def alike(self, i: int, j: int) -> bool:
        """Whether two templates share half of the smaller one's shingles."""
        a, b = self.sets[i], self.sets[j]
        return 2 * len(np.intersect1d(a, b, assume_unique=True)) >= min(len(a), len(b))

    @staticmethod
    def merged(found: dict) -> list[tuple[str, int, int, float]]:
        """One match for windows of one notice that overlap."""
        out: list[tuple[str, int, int, float]] = []
        for (name, start), (share, end) in sorted(found.items()):
            if out and out[-1][0] == name and start < out[-1][2]:
                out[-1] = (name, out[-1][1], max(end, out[-1][2]), max(share, out[-1][3]))
            else:
                out.append((name, start, end, share))
        return sorted(out, key=lambda m: (m[1], m[0]))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, contained: float = 0.8, text: str = "text") -> DataFrame:
    """One row per notice found in the whole texts of ``docs``, without the text.

    Adds ``license``, ``start`` and ``end`` in code points, and ``contained``,
    the part of the notice's three-word shingles found there.  Notices of fewer
    than three words have no such shingle and are left out.  Without ``notices``
    those of ``known_templates`` are looked for.
    Null and empty texts have no rows.
    """
    wanted = list(notices.items()) if notices else known_templates()
    docs = docs.withColumn(text, F.col(text).cast("string"))
    kept = [c for c in docs.columns if c != text and c not in dict(MATCH)]

    def work(batches):
        templates = Templates(wanted, contained)
        for batch in pieces(batches):
            found = templates.find(texts(batch, text), contained)
            rows = [m for matches in found for m in matches]
            at = pa.array([i for i, matches in enumerate(found) for _ in matches], pa.int64())
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.float64())
            yield batch_with(batch.take(at), [(n, pa.array([m[i] for m in rows], kinds[i])) for i, (n, _) in enumerate(MATCH)], kept)

    return map_batches(docs, work, schema_with(docs, MATCH, kept))
