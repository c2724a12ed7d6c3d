"""Packing documents into training sequences of a fixed number of tokens.

Only lengths decide where a piece goes, so the plan is made from the number of
pieces of each length: a table of at most ``capacity`` rows, whatever the size
of the corpus.  Pieces above a third of the capacity fit at most twice in a
sequence and are matched greedily, the longest first, each with the longest
partner that fits.  Shorter pieces then go, longest first, into the tightest
gap.  Spark numbers the pieces of each length, and the plan maps each number to
a sequence and an offset.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.batches import batch_with, column, int_lists, map_batches, pieces, schema_with, texts
from martlake.llm.components import small
from martlake.llm.pretokens import ragged
from martlake.llm.tokens import library_encoder
from martlake.session import checkpoint

PIECE = [("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("ids", "array<int>")]
PLACE = [("sequence_id", "bigint"), ("offset", "bigint")]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, text: str = "text") -> DataFrame:
    """Token ids of every whole text with ``end_id`` behind, cut only where longer than ``capacity``.

    A longer document becomes pieces of ``capacity`` tokens, the first one
    shorter if they don't come out even.  A null text counts as empty and is
    one piece with the end id.  ``start`` counts the document's ids before the
    piece.  Columns of ``docs`` named as in ``PIECE`` are replaced.
    """
    docs = docs.withColumn(text, F.col(text).cast("string"))
    kept = [c for c in docs.columns if c != text and c not in dict(PIECE)]

    def work(batches):
        encoder = library_encoder(tokenizer)
        for batch in pieces(batches):
            ids, lengths = encoder.encode(texts(batch, text))
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            count = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), count)
            nth = ragged(np.zeros(len(lengths), np.int64), count)
            first = lengths - (count - 1) * capacity
            start = np.where(nth == 0, 0, first[row] + (nth - 1) * capacity)
            length = np.where(nth == 0, first[row], capacity)
            yield batch_with(batch.take(pa.array(row)), [
                ("piece", pa.array(nth.astype(np.int32))), ("start", pa.array(start)),
                ("length", pa.array(length)), ("ids", int_lists(ids, length)),
            ], kept)

    return map_batches(docs, work, schema_with(docs, PIECE, kept))


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first number, pieces per sequence, first sequence, offset), sorted, for ``counts`` pieces of each length."""
    left, used, plan, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, number) that have it
    sizes: list[int] = []  # the gaps in use, ascending

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, number))

    def put(length: int, number: int, each: int, first: int, offset: int) -> None:
        plan.append((length, used[length], each, first, offset))
        used[length] += number
        left[length] -= number

    large = sorted((s for s in counts if 3 * s > capacity), reverse=True)
    middle = [s for s in large if 2 * s <= capacity]
    for s in large:
        while left[s]:
            partner = next((t for t in middle if t <= capacity - s and left[t] > (t == s)), None)
            if partner is None:
                number = left[s]
                put(s, number, 1, sequences, 0)
            else:
                number = left[s] // 2 if partner == s else min(left[s], left[partner])
                put(s, number, 1, sequences, 0)
                put(partner, number, 1, sequences, s)
            leave(capacity - s - (partner or 0), sequences, number)
            sequences += number
    for s in sorted((s for s in counts if 3 * s <= capacity), reverse=True):
        while left[s]:
            at = bisect_left(sizes, s)
            if at == len(sizes):
                each = capacity // s
                number = -(-left[s] // each)
                leave(capacity, sequences, number)
                sequences += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // s
            full = min(number, left[s] // each)
            if full:
                put(s, full * each, each, first, capacity - gap)
                leave(gap - each * s, first, full)
            if full < number:
                if rest := left[s]:
                    rest = min(rest, each)
                    put(s, rest, each, first + full, capacity - gap)
                    leave(gap - rest * s, first + full, 1)
                    full += 1
                leave(gap, first + full, number - full)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(df: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Place every row into a sequence of at most ``capacity``; add ``sequence_id`` and ``offset``.

    The rows of a sequence lie side by side from offset 0 without gaps.  Rows
    with a null, zero or negative length need no place and get null for both;
    a length above ``capacity`` is an error.
    """
    columns = [c for c in df.columns if c not in dict(PLACE)]
    df = df if columns == df.columns else df.select(*columns)

    def number(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            size = column(batch, length).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            if len(size) and size.max() > capacity:
                raise ValueError(f"a length of {size.max()} exceeds the capacity of {capacity}")
            size = np.maximum(size, 0)
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=capacity + 1)
            nth = np.empty(len(size), np.int64)
            nth[order] = ragged(seen, counts)
            seen += counts
            yield batch_with(batch, [("_task", pa.array(np.full(len(size), task, np.int32))), ("_nth", pa.array(nth)), ("_size", pa.array(size))])

    numbered = checkpoint(map_batches(df, number, schema_with(df, [("_task", "int"), ("_nth", "bigint"), ("_size", "bigint")])))
    counts = checkpoint(numbered.groupBy("_size", "_task").agg(F.count("*").alias("_n")))
    by_size = {r["_size"]: r["n"] for r in counts.groupBy("_size").agg(F.sum("_n").alias("n")).collect() if r["_size"]}
    plan = packing_plan(by_size, capacity)
    keys = (plan[:, 0] << 44) + plan[:, 1]
    earlier = Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_size", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    before = small(checkpoint(before))
    ranked = numbered.join(before, ["_size", "_task"]).select(*columns, "_size", (F.col("_before") + F.col("_nth")).alias("_rank"))

    def place(batches):
        for batch in batches:
            size, rank = column(batch, "_size").to_numpy(), column(batch, "_rank").to_numpy()
            none = size == 0
            row = plan[np.maximum(np.searchsorted(keys, (size << 44) + rank, "right") - 1, 0)] if len(plan) else np.ones((len(size), 5), np.int64)
            nth = rank - row[:, 1]
            yield batch_with(batch, [
                ("sequence_id", pa.array(row[:, 3] + nth // row[:, 2], mask=none)),
                ("offset", pa.array(row[:, 4] + nth % row[:, 2] * size, mask=none)),
            ], columns)

    return map_batches(ranked, place, schema_with(df, PLACE))


def sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """The token ids of each packed sequence: ``sequence_id`` and ``ids``, its pieces in the order of their offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.col(ids).alias("ids"))))  # at most ``capacity`` tokens
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(F.flatten(parts.getField("ids")).alias("ids"))
