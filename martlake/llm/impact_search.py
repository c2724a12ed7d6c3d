"""Exact top-k search by inner product with an impact-ordered index.

A posting is one component of one vector that isn't zero; its impact is the
component's size.  The index of a block of vectors keeps the postings in
segments of one quantised impact each, the strongest first, and within them one
list per component.  A search adds up the lists in that order, each posting
once.  After each segment, the part not yet added is bounded by the lengths of
query and rest; the search stops as soon as the bound proves that few vectors
can still reach the best k, and only those are scored exactly.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VALUES = 1 << 20  # components in a block of vectors, so that wide vectors make smaller blocks
QUERY_BLOCK = 4_096
QUERIES_AT_ONCE = 64  # bounds the score matrix of one step
SEGMENTS = 5  # impacts: halves of the largest one, all below the last half together
SHORT = 0.25  # the bound is tried once the later segments hold less than this part of the vectors' length; before, it rules out nothing
FEW = 1 / 16  # part of the vectors that may still be possible when the search stops; scoring them costs less than going on


class ImpactIndex:
    """Posting lists of a block of integer vectors, by falling impact; ``added`` counts the postings that searches used."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.added = ids[order], vectors[order], 0
        places, parts = np.nonzero(self.vectors)
        values = self.vectors[places, parts]
        self.top = float(np.abs(values).max(initial=0))
        level = np.minimum(np.floor(np.log2(self.top / np.abs(values))), SEGMENTS - 1).astype(np.int64)
        width = self.vectors.shape[1]
        lists = level * width + parts
        order = np.argsort(lists, kind="stable")
        self.places, self.values = places[order].astype(np.int32), values[order]
        bounds = np.searchsorted(lists[order], np.arange(SEGMENTS * width + 1))
        left = (self.vectors**2).sum(axis=1)
        self.length = float(np.sqrt(left).sum())
        self.segments = []  # posting lists as (component, first, end), and the length of what later segments hold of each vector
        for n in range(SEGMENTS):
            cuts = bounds[n * width : (n + 1) * width + 1].tolist()
            here = slice(cuts[0], cuts[-1])
            left = left - np.bincount(self.places[here], self.values[here] ** 2, len(self.ids))
            found = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
            if found:
                self.segments.append((found, np.sqrt(np.maximum(left, 0))))

    def packed(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def unpacked(cls, data: bytes) -> ImpactIndex:
        index = cls.__new__(cls)
        vars(index).update(pickle.loads(data))
        return index

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector id, score) of the best ``k`` per query, ties to smaller ids, ``own`` ids left out."""
        reach = max(self.top, 1.0) * max(float(np.abs(queries).max(initial=0)), 1.0) * queries.shape[1]
        kind = np.float32 if reach < 1 << 23 else np.float64  # integers up to there are exact
        values, found = self.values.astype(kind)[:, None], []
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            rows, places, scores = self._best(queries[at : at + QUERIES_AT_ONCE], own[at : at + QUERIES_AT_ONCE], k, values)
            found.append((rows + at, self.ids[places], scores))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _best(self, queries: np.ndarray, own: np.ndarray, k: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        by_part = np.ascontiguousarray(queries.T, values.dtype)
        length = np.sqrt((queries**2).sum(axis=1))[None, :]
        scores = np.zeros((len(self.ids), len(queries)), values.dtype)
        mine = self.ids[:, None] == own[None, :]
        possible = ~mine
        whole = True
        for n, (lists, rest) in enumerate(self.segments, 1):
            for part, a, b in lists:
                scores[self.places[a:b]] += values[a:b] * by_part[part]
            self.added += (lists[-1][2] - lists[0][1]) * len(queries)
            last = n == len(self.segments)
            if len(self.ids) <= k + 1 or not last and rest.sum() > SHORT * self.length:
                continue
            slack = 0 if last else (rest[:, None] * length * (1 + 1e-5) + 1e-3).astype(values.dtype)
            least = np.where(mine, -np.inf, scores - slack)
            bar = np.partition(least, len(self.ids) - k, axis=0)[len(self.ids) - k]
            possible = (scores + slack >= bar) & ~mine
            if not last and possible.mean() <= FEW:
                whole = False
                break
        rows, places = np.nonzero(possible.T)
        exact = scores[places, rows].astype(float) if whole else np.einsum("ij,ij->i", queries[rows], self.vectors[places])
        order = np.lexsort((places, -exact, rows))
        rows, places, exact = rows[order], places[order], exact[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return rows[best], places[best], exact[best]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of number lists as a matrix; shorter lists are filled up with zeros."""
    flat = lists.combine_chunks()
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(flat), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return out


def top_k(vectors: DataFrame, is_query, k: int = 20, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Best ``k`` other vectors for every row where ``is_query`` holds, by inner product.

    ``vector`` holds whole numbers (any numeric array; sums must stay below
    2**53).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id, and fewer than ``k`` rows come back where fewer
    vectors exist.  Rows with a null id, a null vector or a null component take
    no part.  A shorter vector counts as filled up with zeros.  Rows that share
    an id are one another's own and are not returned for each other; of such
    queries the best matches of all are ranked together.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    rows = rows.where("id is not null and v is not null and not exists(v, x -> x is null)")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q"), F.max(F.size("v")).alias("width")).first()
    width = max(sizes["width"] or 0, 1)
    blocks, groups = -(-sizes["n"] * width // BLOCK_VALUES) or 1, -(-sizes["q"] // QUERY_BLOCK) or 1
    place = F.xxhash64("id")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def build(block: pa.Table) -> pa.Table:
        index = ImpactIndex(block["id"].to_numpy(), _matrix(block["v"], width))
        return pa.table({"block": block["block"][:1], "index": pa.array([index.packed()], pa.binary())})

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if queries.num_rows and index.num_rows:
            own = queries["id"].to_numpy()
            rows, ids, scores = ImpactIndex.unpacked(index["index"][0].as_py()).search(_matrix(queries["v"], width), own, k)
            found = own[rows], ids, scores
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": np.rint(found[2]).astype(np.int64)})

    stored = rows.select("id", "v", F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    indexes = stored.groupBy("block").applyInArrow(build, "block int, index binary").select("*", every(groups).alias("queries"))
    asked = rows.where("q").select("id", "v", F.pmod(place, F.lit(groups)).cast("int").alias("queries"), every(blocks).alias("block"))
    best = asked.groupBy("block", "queries").cogroup(indexes.groupBy("block", "queries")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
