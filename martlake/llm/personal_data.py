"""Personal data in texts: exact patterns, and a conditional random field for what no pattern describes.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  The
conditional random field finds secrets, postal addresses, dates of birth,
identity numbers, phone numbers without a country code, and names beside such
data.  It labels words by their shape, the signs around them and their
neighbours, and learns from ``personal_data_lines.txt``, a small table labelled
by hand.  It reads the surroundings of every word with a digit, an at sign or a
quoted value behind ``=`` or ``:``; a name or password far from any is not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.batches import batch_with, map_batches, pieces, schema_with, texts
from martlake.llm.pretokens import code_points, text_chunks
from martlake.llm.shingles import word_bounds

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
AROUND = 3  # words before and behind a word that may be personal data
EDGES = " .,;:!?\"'()[]{}<>*#$%&|="
WORD = re.compile(r"[^\s\"'=:;,()\[\]{}<>|]+")  # signs that part words stay visible to the field as what stands between them
MARKED = re.compile(r"\{(\w+)\|([^{}]*)\}")  # {kind|text} in the labelled lines
CELLS = 1 << 18  # words decoded at once, padding included
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Check digit of card numbers: every second digit from the right counts double, its digits added up."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def emails(text: str):
    """Addresses from left to right; each starts as far left of its at sign as its characters reach."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(done, at + 1))


def is_card(written: str) -> bool:
    """Whether the digits in ``written`` are as many as a card number has and pass the check digit."""
    digits = "".join(c for c in written if c in "0123456789")
    return 12 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by start and then kind."""
    out = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if is_card(m[0]):
            out.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append(("phone", *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def word_runs(contents: list[str]) -> list[tuple[int, list[tuple[int, int]]]]:
    """Runs of words around each word with a digit, an at sign or a quoted value: (text, words as (start, end)).

    A run reaches over whole words between blanks; inside it, quotes, brackets and signs of assignment part words too.
    """
    out, before = [], 0
    for chunk in text_chunks(contents):
        points, bounds = code_points(chunk)
        starts, ends = word_bounds(points, bounds)
        marked = ((points >= 48) & (points <= 57)) | (points == 64)
        quotes = np.flatnonzero((points == 34) | (points == 39))
        before_quote = points[np.maximum(quotes - 1, 0)]
        before_quote = np.where(before_quote == 32, points[np.maximum(quotes - 2, 0)], before_quote)
        marked[quotes[(before_quote == 61) | (before_quote == 58)]] = True
        words = np.unique(np.searchsorted(starts, np.flatnonzero(marked), "right") - 1)
        before += len(chunk)
        if not len(words):
            continue
        owner = np.searchsorted(bounds, starts[words], "right") - 1
        by_text = np.searchsorted(starts, bounds)
        low, high = np.maximum(words - AROUND, by_text[owner]), np.minimum(words + AROUND + 1, by_text[owner + 1])
        new = np.append(True, (owner[1:] != owner[:-1]) | (low[1:] > high[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(words)) - 1
        for o, a, b in zip(owner[first].tolist(), low[first].tolist(), high[last].tolist(), strict=True):
            at = int(bounds[o])
            words_here = [m.span() for m in WORD.finditer(chunk[o], int(starts[a]) - at, int(ends[b - 1]) - at)]
            if words_here:
                out.append((before - len(chunk) + o, words_here))
    return out


@lru_cache(maxsize=20_000)
def shapes(word: str) -> tuple[str, str, str]:
    """Fine shape, coarse shape and plain form of a word.

    In the fine shape letter runs become A, Aa or a and digit runs 9 with their
    length; signs stay.  The coarse shape says how long the word is and what it
    mixes.  The plain form is the lower-case word if it has letters only.
    """
    fine = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "Aa" if m[0][0].isupper() else "a", word)
    fine = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", fine)
    turns = len(re.findall(r"[0-9](?=[^\W\d_])|[^\W\d_](?=[0-9])", word))
    mix = "".join(sign for sign, there in (
        ("9", any(c.isdigit() for c in word)), ("a", any(c.islower() for c in word)), ("A", any(c.isupper() for c in word)), ("-", not word.isalnum()),
    ) if there)
    plain = word.strip(EDGES).lower()
    return fine[:24], f"{mix}{min(len(word) // 4, 8)}t{min(turns, 4)}", plain if plain.isalpha() else ""


class ShapeField:
    """Linear-chain conditional random field over word shapes; one label per kind of data, and none."""

    #: Shapes of the word and its neighbours, signs on both sides, the plain words around, and one that every word has.
    SLOTS = 14
    PLAIN = 8  # slots from here on hold plain words
    CAUTION = 1.0  # how much a word speaks for no data beforehand; clean text is far more common than in the labelled lines
    OFTEN = 2  # plain words seen less often while learning are ignored, so that chance neighbours teach nothing

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.known: dict[tuple[int, str], int] = {}

    @staticmethod
    def described(text: str, words: list[tuple[int, int]]) -> list[tuple[str, ...]]:
        """What the field knows of every word, by slot; empty where there is nothing to say."""
        none = ("", "", "")
        own = [none, none, *[shapes(text[a : min(b, a + 200)]) for a, b in words], none, none]
        signs = ["^", *[text[a[1] : min(b[0], a[1] + 20)].replace(" ", "")[:3] or "_" for a, b in zip(words, words[1:], strict=False)], "$"]
        out = []
        for i in range(len(words)):
            first, before, it, behind, _ = own[i : i + 5]
            name = before[2] or first[2]  # nearest plain word, over one sign or number
            out.append((
                it[0], it[1], before[0], behind[0], before[1] + it[1], signs[i], signs[i + 1], signs[i] + it[1],
                it[2], before[2], behind[2], first[2], name and name + signs[i], "any",
            ))
        return out

    def features(self, text: str, words: list[tuple[int, int]]) -> np.ndarray:
        find = self.known.get
        rows = [[find(key, 0) for key in enumerate(row)] for row in self.described(text, words)]
        return np.array(rows, np.int64).reshape(len(words), self.SLOTS)

    def learn_features(self, runs: list[tuple[str, list[tuple[int, int]]]]) -> None:
        """Number the features that the labelled runs show, plain words only where they occur ``OFTEN``."""
        seen = Counter(key for text, words in runs for row in self.described(text, words) for key in enumerate(row) if key[1])
        self.known = {key: n for n, key in enumerate((k for k, times in seen.items() if k[0] < self.PLAIN or times >= self.OFTEN), 1)}

    @staticmethod
    def padded(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(r) for r in runs])
        out = np.zeros((len(runs), int(lengths.max()), *runs[0].shape[1:]), np.int64)
        for i, r in enumerate(runs):
            out[i, : len(r)] = r
        return out, lengths

    def fit(self, rows: list[tuple[str, list[Span]]], passes: int = 200, rate: float = 0.5, penalty: float = 2e-4) -> ShapeField:
        """Maximise the penalised likelihood of the labelled texts by adaptive gradient steps."""
        found = word_runs([t for t, _ in rows])
        self.learn_features([(rows[n][0], words) for n, words in found])
        runs, marks = [], []
        for n, words in found:
            text, spans = rows[n]
            runs.append(self.features(text, words))
            marks.append(np.array([next((self.labels.index(k) for k, a, b in spans if a < e and s < b), 0) for s, e in words]))
        k = len(self.labels)
        self.emit, self.move = np.zeros((len(self.known) + 1, k)), np.zeros((k, k))
        if not runs:
            return self
        x, lengths = self.padded(runs)
        y, _ = self.padded(marks)
        n, steps = y.shape
        real = np.arange(steps)[None, :] < lengths[:, None]
        truth = np.eye(k)[y] * real[..., None]
        pairs = np.einsum("ntj,ntk->jk", truth[:, :-1], truth[:, 1:])
        seen = [np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)]
        for _ in range(passes):
            score = self.emit[x].sum(axis=2)
            ahead, behind = np.zeros((n, steps, k)), np.zeros((n, steps, k))
            ahead[:, 0] = score[:, 0]
            for t in range(1, steps):
                new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.move, axis=1) + score[:, t]
                ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
            for t in range(steps - 2, -1, -1):
                new = np.logaddexp.reduce(self.move + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
                behind[:, t] = np.where(real[:, t + 1, None], new, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            chance = np.exp(ahead + behind - total) * real[..., None]
            both = ahead[:, :-1, :, None] + self.move + (score + behind)[:, 1:, None, :] - total[..., None]
            expected = (np.exp(np.minimum(both, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
            up = np.zeros_like(self.emit)
            np.add.at(up, x, (truth - chance)[:, :, None, :])
            for value, step, past in ((self.emit, up, seen[0]), (self.move, pairs - expected, seen[1])):
                step = step / n - penalty * value
                past += step**2
                value += rate * step / np.sqrt(past)
        self.emit[0] = 0
        return self

    def decode(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """Most likely labels of every run by the Viterbi algorithm, runs of similar length together."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        at = 0
        while at < len(order):
            group = order[at : at + 256]
            while len(group) > 1 and len(group) * len(runs[group[-1]]) > CELLS:
                group = group[: len(group) // 2]
            at += len(group)
            x, lengths = self.padded([runs[i] for i in group])
            score = self.emit[x].sum(axis=2)
            score[..., 0] += self.CAUTION
            best, back = score[:, 0], np.zeros(score.shape, np.int8)
            for t in range(1, x.shape[1]):
                paths = best[:, :, None] + self.move
                live = (t < lengths)[:, None]
                back[:, t] = np.where(live, paths.argmax(axis=1), np.arange(len(self.labels)))
                best = np.where(live, paths.max(axis=1) + score[:, t], best)
            label = best.argmax(axis=1)
            labels = np.zeros(x.shape[:2], np.int64)
            for t in range(x.shape[1] - 1, -1, -1):
                labels[:, t] = label
                label = back[np.arange(len(group)), t, label]
            for row, i in enumerate(group):
                out[i] = labels[row, : lengths[row]]
        return out

    def spans(self, contents: list[str]) -> list[list[Span]]:
        """Labelled spans of each text: neighbouring words of one label, without signs at the edges."""
        found: list[list[Span]] = [[] for _ in contents]
        runs = word_runs(contents)
        for (n, words), labels in zip(runs, self.decode([self.features(contents[n], w) for n, w in runs]), strict=True):
            cuts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(words)], strict=True):
                if labels[a]:
                    start, end = words[a][0], words[b - 1][1]
                    piece = contents[n][start:end]
                    start += len(piece) - len(piece.lstrip(EDGES))
                    end -= len(piece) - len(piece.rstrip(EDGES))
                    if ")" in contents[n][start:end].partition("(")[0] and contents[n][start - 1 : start] == "(":
                        start -= 1
                    if start < end:
                        found[n].append((self.labels[labels[a]], start, end))
        return found


def marked_line(line: str) -> tuple[str, list[Span]]:
    """Text and spans of a line that marks personal data as ``{kind|text}``."""
    text, spans, done = "", [], 0
    for m in MARKED.finditer(line):
        text += line[done : m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text, done = text + m[2], m.end()
    return text + line[done:], spans


def labelled_lines() -> list[tuple[str, list[Span]]]:
    """The lines labelled by hand, in four languages, as (text, spans)."""
    lines = (Path(__file__).parent / "personal_data_lines.txt").read_text("utf-8").splitlines()
    return [marked_line(line) for line in lines if line and not line.startswith("# ")]


def train(rows: list[tuple[str, list[Span]]]) -> ShapeField:
    """Field for the kinds that occur in ``rows`` of (text, spans as (kind, start, end))."""
    return ShapeField(["", *sorted({kind for _, spans in rows for kind, _, _ in spans})]).fit(rows)


def find_personal_data(docs: DataFrame, field: ShapeField, text: str = "text") -> DataFrame:
    """Add ``found``: spans (``kind``, ``start``, ``end`` in code points, ``exact``) of every whole text, by start and kind.

    ``exact`` spans come from the patterns; the others from the field, and only
    where no pattern has matched and, for card numbers, the check digit is right.
    A null text has none.
    """
    docs = docs.withColumn(text, F.col(text).cast("string"))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])

    def work(batches):
        for batch in pieces(batches):
            contents, rows = texts(batch, text), []
            for content, more in zip(contents, field.spans(contents), strict=True):
                exact = pattern_spans(content)
                rest = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in exact) and (s[0] != "card" or is_card(content[s[1] : s[2]]))]
                both = [(*s, True) for s in exact] + [(*s, False) for s in rest]
                both.sort(key=lambda s: (s[1], KINDS.index(s[0]) if s[0] in KINDS else len(KINDS), s[0]))
                rows.append([dict(zip(("kind", "start", "end", "exact"), s, strict=True)) for s in both])
            yield batch_with(batch, [("found", pa.array(rows, pa.list_(kind)))])

    return map_batches(docs, work, schema_with(docs, [("found", "array<struct<kind:string,start:int,end:int,exact:boolean>>")]))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``found`` in the text by its kind in brackets and drop the column; overlapping spans become one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(a, s):
        before = F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"])
        new = F.struct(F.concat(a["text"], before, F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("at"))
        return F.when(s["start"] >= a["at"], new).otherwise(F.struct(a["text"].alias("text"), F.greatest(a["at"], s["end"]).alias("at")))

    whole = F.aggregate("found", start, step, lambda a: F.concat(a["text"], F.substring(F.col(text), a["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("found") > 0, whole).otherwise(F.col(text))).drop("found")
