"""Removal of passages that already stand in an earlier document, whole corpus against whole corpus.

A passage is repeated where ``words`` consecutive words also start earlier: in
a document with a smaller id, or further up in the same one.

Anchors.  Every document is cut into blocks of half that length, so each
passage contains a whole block of its first occurrence.  The blocks are
indexed by hash and probed with every run of as many words, at any offset.
Both travel as packed 4-byte hashes, one row per group of documents and range
of hashes, so most of the text is cleared at little cost.

Extension.  Around each block found elsewhere, the full windows are hashed
with 64 bits and the first document of each is looked up in the same way; what
occurs in an earlier group of documents is sent back to the later one.
Neighbouring repeated windows join to maximal repeats, which are removed.

Each group of documents sends a window once, however often it repeats there,
so copies and passages that fill a third of the corpus cost no more than
others, and no task holds more than one group or one range of hashes.
"""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.pretokens import code_points, text_chunks
from martlake.llm.shingles import HASH, STEP, mix, word_bounds

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GROUP_CHARS = 8_000_000  # text in a group of documents; larger groups mean fewer and longer packed rows
GROUPS_PER_RANGE = 4  # a range of hashes receives about as many windows as so many groups hold
LAST_ID = np.iinfo(np.int64).max
OTHER = np.uint64(0xA24BAED4963EE407)


class _Group:
    """The documents of one group in ascending order of id, with the hashes of their words in a row."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].to_pylist()
        texts = [t or "" for t in table["text"].to_pylist()]
        keys = [(LAST_ID if i is None else i, t) for i, t in zip(ids, texts, strict=True)]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.row_ids = [ids[i] for i in order]
        keys = [keys[i] for i in order]
        new = [i == 0 or keys[i] != keys[i - 1] for i in range(len(keys))]
        self.text_of_row = (np.cumsum(new) - 1).tolist()  # rows that repeat both id and text are one document
        keys = list(itertools.compress(keys, new))
        self.ids, self.texts = np.array([k[0] for k in keys], np.int64), [k[1] for k in keys]
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for chunk in text_chunks(self.texts):
            points, bounds = code_points(chunk)
            starts, ends = word_bounds(points, bounds)
            hashes.append(HASH.slices(points, starts, ends))
            counts.append(np.diff(np.searchsorted(starts, bounds)))
        self.hashes, self.counts = np.concatenate(hashes), np.concatenate(counts)
        self.starts = np.cumsum(self.counts) - self.counts
        self.place = np.arange(len(self.hashes)) - np.repeat(self.starts, self.counts)
        self.rest = np.repeat(self.counts, self.counts) - self.place

    def windows(self, words: int, step: np.uint64 = STEP) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``words`` words inside one document."""
        h = self.hashes
        runs = h[: max(0, len(h) - words + 1)].copy()
        for i in range(1, words):
            runs *= step
            runs += h[i : i + len(runs)]
        at = np.flatnonzero(self.rest[: len(runs)] >= words)
        return at, mix(runs[at])


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def _by_range(ranges: np.ndarray, group: int, **columns: np.ndarray) -> pa.Table:
    """One row per range with the packed values of each column; ``ranges`` is ascending."""
    first = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(ranges) else np.zeros(0, np.int64)
    cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(ranges)], strict=False))
    packed = {name: pa.array([v[a:b].tobytes() for a, b in cuts], pa.binary()) for name, v in columns.items()}
    return pa.table({"hash_range": pa.array(ranges[first]), "doc_group": pa.array([group] * len(cuts), pa.int64()), **packed})


def _unpacked(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column in a row, and how many each row of the table holds."""
    parts = [np.frombuffer(b, kind) for b in table[name].to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts]), np.array([len(p) for p in parts], np.int64)


def _sent_back(table: pa.Table, values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> pa.Table:
    """The chosen values of each row, packed, for the group that sent them."""
    ends = np.cumsum(sizes).tolist()
    kept = [values[a:b][chosen[a:b]].tobytes() for a, b in zip([0, *ends], ends, strict=False)]
    return pa.table({"doc_group": table["doc_group"], "hash_range": table["hash_range"], "found": pa.array(kept, pa.binary())})


def _probes(block: int, ranges: int):
    """Every distinct run of ``block`` words of a group, with marks for blocks and for runs that occur twice in it."""

    def work(key, table):
        docs = _Group(table)
        at, h = docs.windows(block)
        order = np.argsort(h)
        h, is_block = h[order], (docs.place[at[order]] % block == 0).astype(np.uint8)
        first = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, np.int64)
        twice = np.diff(np.append(first, len(h))) > 1
        marks = (np.maximum.reduceat(is_block, first) if len(h) else is_block) + 2 * twice.astype(np.uint8)
        h = h[first]
        return _by_range(_range_of(h, ranges), key[0].as_py(), hashes=h.astype(np.uint32), marks=marks.astype(np.uint8))

    return work


def _shared_anchors(key, table):
    """For each group, its runs that equal a block and occur at least twice in the corpus."""
    values, sizes = _unpacked(table, "hashes", np.uint32)
    marks, _ = _unpacked(table, "marks", np.uint8)
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(values) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(values)))
    any_mark = np.bitwise_or.reduceat(marks[order], first) if len(values) else marks
    chosen = np.zeros(len(values), bool)
    chosen[order] = np.repeat((any_mark & 1 > 0) & ((count > 1) | (any_mark & 2 > 0)), count)
    return _sent_back(table, values, sizes, chosen)


def _extended(words: int, block: int, ranges: int):
    """The windows of a group around its shared anchors, each with its first document there."""

    def work(key, table, anchors):
        docs = _Group(table)
        found, sizes = _unpacked(anchors, "found", np.uint32)
        at, h = docs.windows(block)
        keys = np.sort(np.repeat(anchors["hash_range"].to_numpy(), sizes) << 32 | found)
        own = _range_of(h, ranges) << 32 | (h & np.uint64(0xFFFFFFFF)).astype(np.int64)
        anchored = np.zeros(len(docs.hashes) + 1, np.int64)
        anchored[at[_among(own, keys)] + 1] = 1
        anchored = np.cumsum(anchored)
        at, h = docs.windows(words)
        near = anchored[at + words - block + 1] > anchored[at]
        at, h = at[near], h[near]
        _, first = np.unique(h, return_index=True)
        # the range comes from a second hash, so that windows meet only if both agree
        wide = docs.windows(words, OTHER)[1][near][first]
        ids = np.repeat(docs.ids, docs.counts)[at[first]]
        place = _range_of(wide, ranges)
        order = np.lexsort((first, place))
        return _by_range(place[order], key[0].as_py(), hashes=h[first][order], ids=ids[order])

    return work


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _later_windows(key, table):
    """For each group, its windows whose first occurrence lies in another group."""
    hashes, sizes = _unpacked(table, "hashes", np.uint64)
    ids, _ = _unpacked(table, "ids", np.int64)
    groups = np.repeat(table["doc_group"].to_numpy(), sizes)
    order = np.lexsort((groups, ids, hashes))
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return _sent_back(table, hashes, sizes, later)


def _without_repeats(words: int):
    def work(key, table, later):
        docs = _Group(table)
        found, _ = _unpacked(later, "found", np.uint64)
        at, h = docs.windows(words)
        repeated = np.ones(len(h), bool)
        repeated[np.unique(h, return_index=True)[1]] = False
        repeated |= _among(h, np.sort(found))
        change = np.zeros(len(docs.hashes) + 1, np.int64)
        change[at[repeated]] += 1
        change[at[repeated] + words] -= 1
        gone = np.cumsum(change)[:-1] > 0
        texts, spans = [], []
        for text, start, n in zip(docs.texts, docs.starts.tolist(), docs.counts.tolist(), strict=True):
            mine = gone[start : start + n]
            kept = WORD.findall(text)
            runs = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))
            if len(runs):
                kept = itertools.compress(kept, (~mine).tolist())
            texts.append(" ".join(kept))
            spans.append([{"start": a, "end": b} for a, b in runs.reshape(-1, 2).tolist()])
        rows = docs.text_of_row
        return pa.table({
            "doc_id": pa.array(docs.row_ids, pa.int64()),
            "n_words": pa.array([int(docs.counts[i]) for i in rows], pa.int64()),
            "repeats": pa.array([spans[i] for i in rows], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "text": pa.array([texts[i] for i in rows], pa.string()),
        })

    return work


def remove_repeats(docs: DataFrame, words: int = 20) -> DataFrame:
    """``docs`` (``doc_id`` integer, ``text``) without the passages of ``words`` words or more that start earlier.

    Words are separated by blanks and the control characters from tab to
    carriage return, and are compared as they are.  Every word inside a
    repeated passage is removed; what counts as repeated is judged on the given
    texts, not on what is left of them.  Returns a row per row of ``docs``:
    ``doc_id``, ``n_words``, ``repeats`` (the maximal removed ranges, in words,
    end exclusive) and ``text``, the other words joined by one blank.

    A null text has no words.  Rows that repeat both id and text are one
    document and get the same result.  Documents without an id come after all
    others; among them, and among different texts under one id, exactly one
    counts as first.
    """
    if words < 2:
        raise ValueError("a passage has at least two words")
    block = words // 2
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = math.ceil(chars / GROUP_CHARS) + 1
    ranges = math.ceil(groups / GROUPS_PER_RANGE)
    docs = docs.withColumn("doc_group", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(groups)))
    by_group = lambda df: df.groupBy("doc_group")
    found = "doc_group bigint, hash_range bigint, found binary"
    sent = "hash_range bigint, doc_group bigint, hashes binary"

    probes = by_group(docs).applyInArrow(_probes(block, ranges), f"{sent}, marks binary")
    anchors = probes.groupBy("hash_range").applyInArrow(_shared_anchors, found)
    windows = by_group(docs).cogroup(by_group(anchors)).applyInArrow(_extended(words, block, ranges), f"{sent}, ids binary")
    later = windows.groupBy("hash_range").applyInArrow(_later_windows, found)
    result = "doc_id bigint, n_words bigint, repeats array<struct<start: bigint, end: bigint>>, text string"
    return by_group(docs).cogroup(by_group(later)).applyInArrow(_without_repeats(words), result)
