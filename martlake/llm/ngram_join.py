"""Exact Jaccard self-join of documents on word n-grams, through prefix trees.

Which documents meet.  Two sets of nearly the same size that reach the
similarity t differ in few n-grams, at most (1 - t) / (1 + t) of their sizes
together.  Each set is cut into more parts than that, by ranges of the n-gram
hashes, so similar sets agree on whole parts and a hash of each part brings
them together.  Passages and lines that many documents share do not, since the
same part also holds n-grams of the documents' own.  Large sets get fewer
parts, as long as a pair without a common part stays below a chance of 1e-10.
In small sets the untouched parts can all be empty, so these are cut in several
independent ways until the chance is as low.

How they are compared.  The sets that met lie in a prefix tree in one global
order, frequent n-grams first, so near copies share most of their path.  All
sets walk down the tree at once: the overlap with a shared path is counted
once, and a branch is left when even its whole rest could not reach the
required overlap.  What remains is exact.

Exact copies count as one set throughout, and a large group is compared in
blocks of bounded size that spread over the cluster.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.batches import batch_with, column, map_batches, pieces, schema_with, texts
from martlake.llm.components import component_labels, small
from martlake.llm.shingles import mix, shingle_sets
from martlake.session import checkpoint

BLOCK_SETS = 128  # sets of a large group that are compared with as many others in one step
BLOCK_SHINGLES = 200_000
SURE = 25.0  # expected common parts of a pair just at the similarity; none at all has the chance exp(-25)


MISS = 1e-10  # highest chance that a similar pair of small sets has no part in common
SMALL_SET = 400


@lru_cache(4096)
def parts_at(level: int, percent: int) -> int:
    """Number of parts for sets of the size level ``level``; 0 where only equal sets are similar enough."""
    t = percent / 100
    largest = math.floor(t**-level + 1e-9)
    differences = math.floor(2 * largest * (1 - t) / (1 + t) + 1e-9)
    if not differences:
        return 0
    few = 2
    while few < differences + 3 and few * math.exp(-differences / few) < SURE:
        few += max(1, few // 32)
    return min(few, differences + 3)


@lru_cache(4096)
def cuts_at(level: int, percent: int) -> int:
    """In how many independent ways sets of the size level ``level`` are cut into parts."""
    t, count = percent / 100, parts_at(level, percent)
    largest = math.floor(t**-level + 1e-9)
    if not count or largest > SMALL_SET:
        return 1
    worst, touched = 0.0, np.arange(count + 1)
    for both in range(math.floor((1 + t) * t ** (1 - level)), 2 * largest + 1):
        differences = math.floor(both * (1 - t) / (1 + t) + 1e-9)
        differences -= (both - differences) % 2
        if differences > 0:
            chance = np.zeros(count + 1)  # of so many parts touched by the differences
            chance[0] = 1
            for _ in range(differences):
                more = chance[:-1] * (1 - touched[:-1] / count)
                chance *= touched / count
                chance[1:] += more
            worst = max(worst, float((chance * (touched / count) ** ((both - differences) // 2)).sum()))
    return max(1, math.ceil(math.log(MISS) / math.log(worst))) if worst else 1


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the non-empty parts of a set, for its own size level and the next.

    The larger set of a similar pair is at most one level above the smaller.
    """
    if len(shingles) < 2:
        return np.zeros(0, np.int64)
    level = max(0, math.ceil(math.log(len(shingles)) / -math.log(percent / 100) - 1e-9))
    values, out = mix(shingles + np.uint64(1)), []
    for at in (level, level + 1):
        if count := parts_at(at, percent):
            for cut in range(cuts_at(at, percent)):
                places, summed = shingles, values
                if cut:
                    places = mix(shingles ^ mix(np.array([cut], np.uint64)))
                    order = np.argsort(places)
                    places, summed = places[order], values[order]
                part = ((places >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                out.append(mix(np.add.reduceat(summed, first) + part[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at + (cut << 32))))
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs of ``sets`` whose Jaccard similarity is at least ``percent`` per cent, by a prefix tree."""
    count, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(count), sizes)
    values, codes, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-found, kind="stable")
    place = np.empty(len(values), np.int64)
    place[order] = np.arange(len(values))
    shared = int((found > 1).sum())  # n-grams of one set only have no part in any overlap
    codes = place[codes]
    keep = codes < shared
    codes, owner = codes[keep], owner[keep]
    holds = np.zeros((shared + 1, count), np.uint8)
    holds[codes, owner] = 1
    by_set = codes[np.lexsort((codes, owner))]
    ends = np.cumsum(np.bincount(owner, minlength=count))
    paths = [by_set[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
    ranked = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())

    # nodes of the tree: tokens of the edge to it, parent, sets that end there, smallest set and longest rest below
    edges, parents, below = [np.zeros(0, np.int64)], [-1], [[]]
    stack, last = [(0, 0)], np.zeros(0, np.int64)  # (node, depth) on the current path
    for i in ranked:
        path = paths[i]
        n = min(len(path), len(last))
        differ = np.flatnonzero(path[:n] != last[:n])
        common = int(differ[0]) if len(differ) else n
        child = None
        while stack[-1][1] > common:
            child = stack.pop()
        node, depth = stack[-1]
        if depth < common:  # split the edge to ``child``
            edges.append(edges[child[0]][: common - depth])
            parents.append(node)
            below.append([])
            edges[child[0]], parents[child[0]] = edges[child[0]][common - depth :], len(edges) - 1
            node = len(edges) - 1
            stack.append((node, common))
        if len(path) > common:
            edges.append(path[common:])
            parents.append(node)
            below.append([])
            node = len(edges) - 1
            stack.append((node, len(path)))
        below[node].append(i)
        last = path

    children: list[list[int]] = [[] for _ in edges]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    walk = [0]
    for node in walk:
        walk.extend(children[node])
    smallest, rest = np.full(len(edges), 1 << 60), np.zeros(len(edges), np.int64)
    for node in reversed(walk):
        if below[node]:
            smallest[node] = min(smallest[node], *(int(sizes[i]) for i in below[node]))
        if parents[node] >= 0:
            up = parents[node]
            smallest[up] = min(smallest[up], smallest[node])
            rest[up] = max(rest[up], rest[node] + len(edges[node]))

    result = np.zeros((count, count), bool)
    level, overlap = [0], np.zeros((1, count), np.int32)
    while level:
        for row, node in enumerate(level):
            for i in below[node]:
                result[i] = 100 * overlap[row] >= percent * (sizes + sizes[i] - overlap[row])
        best = overlap + np.minimum(rest[level][:, None], sizes[None, :] - overlap)
        open_rows = np.flatnonzero((100 * best >= percent * (sizes[None, :] + smallest[level][:, None] - best)).any(axis=1))
        rows = [(row, child) for row in open_rows.tolist() for child in children[level[row]]]
        level = [child for _, child in rows]
        if level:
            tokens = np.concatenate([edges[c] for c in level])
            starts = np.cumsum([0, *[len(edges[c]) for c in level[:-1]]])
            overlap = overlap[[row for row, _ in rows]] + np.add.reduceat(holds[tokens], starts, axis=0, dtype=np.int32)
    np.fill_diagonal(result, False)
    return result


def _linked_sets(words: int, percent: int):
    """Function over rows sorted by block: the links inside each block as (set, smallest set linked with it)."""

    def links(ids: np.ndarray, contents: list[str]):
        ids, first = np.unique(ids, return_index=True)
        if len(ids) < 2:
            return None
        near = similar_pairs(shingle_sets([contents[i] for i in first], words), percent) | np.eye(len(ids), dtype=bool)
        label = np.arange(len(ids))
        while True:
            new = np.where(near, label[None, :], len(ids)).min(axis=1)
            if (new == label).all():
                break
            label = new[new]
        other = np.flatnonzero(label != np.arange(len(ids)))
        return (ids[other], ids[label[other]]) if len(other) else None

    def work(batches):
        key, ids, contents = None, [], []
        for batch in batches:
            block = list(zip(*(column(batch, c).to_pylist() for c in ("root", "low", "high")), strict=True))
            sets, strings = column(batch, "set_id").to_pylist(), column(batch, "text").to_pylist()
            a, b = [], []
            for k, i, t in zip(block, sets, strings, strict=True):
                if k != key:
                    if found := links(np.array(ids, np.int64), contents):
                        a.append(found[0]), b.append(found[1])
                    key, ids, contents = k, [], []
                ids.append(i), contents.append(t)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
        if found := links(np.array(ids, np.int64), contents):
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return work


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` per cent on ``words``-word shingles.

    Returns a row per row of ``docs``: ``doc_id``, ``text_hash`` (of the whole
    text, null without text), ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest document id reachable by links, its own
    included.  A text with fewer words is one shingle; documents without words
    link with nothing.  Rows that repeat an id are compared like any others;
    null ids are allowed and are never the smallest of a group with other ids.
    """
    return _labelled_groups(docs, words, percent, doc_id, text).drop("label")


def _labelled_groups(docs: DataFrame, words: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``jaccard_groups`` with ``label``, which tells groups apart even where their rows share an id; null without words."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_hash"))
    docs = docs.withColumn("text_hash", F.when(F.col("text").isNotNull(), F.col("text_hash")))
    added = [("n_shingles", "bigint"), ("set_id", "bigint"), ("parts", "array<bigint>")]

    def describe(batches):
        for batch in pieces(batches):
            sets = shingle_sets(texts(batch, "text"), words)
            ids = np.array([int(mix(np.add.reduce(mix(s), keepdims=True) + np.uint64(len(s)))[0]) if len(s) else 0 for s in sets], np.uint64)
            empty = np.array([not len(s) for s in sets], bool)
            keys = [part_keys(s, percent) for s in sets]
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield batch_with(batch, [
                ("n_shingles", pa.array([len(s) for s in sets], pa.int64())),
                ("set_id", pa.array(ids.view(np.int64), mask=empty)),
                ("parts", pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))),
            ], ["doc_id", "text_hash"])

    described = checkpoint(map_batches(docs, describe, schema_with(docs, added, ["doc_id", "text_hash"])))

    # sets that agree on a part go to the group of the smallest of them
    parts = described.select(F.explode("parts").alias("part"), "set_id")
    first = parts.groupBy("part").agg(F.min("set_id").alias("root"))
    others = checkpoint(parts.join(first, "part").where("set_id <> root").select("set_id", "root").distinct())
    met = others.union(others.select("root", "root")).distinct()
    for _ in range(2):  # groups whose first sets have met elsewhere are one group
        up = met.groupBy("set_id").agg(F.min("root").alias("_up")).withColumnRenamed("set_id", "root")
        met = met.join(up, "root").select("set_id", F.least("root", "_up").alias("root")).distinct()
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n")
    )
    members = checkpoint(met.join(sets, "set_id").select("root", "set_id", "n", "one.doc_id", "one.text_hash"))

    # blocks of bounded size: every two chunks of a group meet once
    groups = members.groupBy("root").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles"))
    chunks = groups.select("root", F.greatest(F.ceil(F.col("rows") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks"))
    blocks = members.join(chunks, "root").select("*", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("other"))
    blocks = blocks.select("root", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "set_id", "doc_id", "text_hash")
    needed = checkpoint(members.select("doc_id", "text_hash").distinct())
    met_texts = docs.join(small(needed), (docs.doc_id.eqNullSafe(needed.doc_id)) & (docs.text_hash == needed.text_hash), "left_semi")
    sent = blocks.join(met_texts, blocks.doc_id.eqNullSafe(met_texts.doc_id) & (blocks.text_hash == met_texts.text_hash))
    sent = sent.select("root", "low", "high", "set_id", "text").repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    labels = component_labels(checkpoint(map_batches(sent, _linked_sets(words, percent), "a bigint, b bigint")))

    named = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "least_id", F.coalesce("label", "set_id").alias("label"))
    named = checkpoint(named)
    least = named.groupBy("label").agg(F.min("least_id").alias("component"))
    component = named.join(least, "label").select("set_id", "component", "label")
    return described.drop("parts").join(component, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "label"
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with one document of each group of ``jaccard_groups``.

    The one with the smallest id stays; among rows that share it, one of them.
    Documents without words stay, but of rows that repeat both id and text only
    one does.
    """
    same = lambda a, b: a.doc_id.eqNullSafe(b.doc_id) & a.text_hash.eqNullSafe(b.text_hash)
    groups = checkpoint(_labelled_groups(docs, words, percent))
    kept = groups.where("doc_id <=> component_id").groupBy("label").agg(F.min("text_hash").alias("kept_hash"))
    marked = groups.join(kept, "label", "left")
    stays = (F.col("n_shingles") == 0) | (F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("text_hash").eqNullSafe(F.col("kept_hash")))
    gone = small(checkpoint(marked.where(~stays).select("doc_id", "text_hash").distinct()))
    twice = small(checkpoint(groups.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")))
    hashed = docs.withColumn("text_hash", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    left = hashed.join(gone, same(hashed, gone), "left_anti")
    if twice.isEmpty():
        return left.drop("text_hash")
    repeated = left.join(twice, same(left, twice), "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return left.join(twice, same(left, twice), "left_anti").unionByName(repeated).drop("text_hash")
