"""Prefix tree of conversations: which of them begin with the same turns.

Conversations are taken in shards.  In a shard, every (position, turn) has a
bitset of the conversations that hold it.  The tree grows depth first: the
bitset of a node, intersected with the bitsets of turns at the next position,
gives its children, and the number of set bits their size.  The same node found
in several shards has the same key there, a combined hash of its turns and
their positions, so shards are merged by adding up.

Long conversations are cut into stretches, each of which starts at the key of
the turns before it.  No shard therefore holds more than a fixed number of
turns, whatever a single conversation or a common opening weighs.

Sums over a subtree add up in the same way.  Each node counts only in the shard
of its smallest conversation, where all nodes above it are present too; nodes
of later stretches are handed to the last node of each stretch before.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.batches import column, map_batches
from martlake.plans.prefix import sum_before
from martlake.session import checkpoint

STRETCH = 256  # turns of one conversation in one shard
NODE = "struct<a: bigint, b: bigint>"
GROWN = (
    f"shard bigint, place bigint, size bigint, parent bigint, node {NODE}, depth bigint, n_convs bigint, conv_id bigint, "
    "chars bigint, inner boolean"
)
SUMMED = (
    f"node {NODE}, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint"
)


def in_order(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``position`` from 0, ``role``, ``text``) by ``turn``, null first; equal turns by role, then text.

    A null role or text is the empty string; turns without a conversation are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")], F.lit(1).alias("one"),
    )
    bucket = F.coalesce(F.shiftright("turn", 10), F.lit(-(1 << 62)))
    placed = sum_before(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "text"], "one", bucket, "position")
    return placed.select("conv_id", "position", "role", "text")


def _stretches(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per stretch of a conversation: its turns as hashes, and the key of everything before it."""
    place = F.col("position")
    spoken = in_order(turns).select(
        "conv_id", F.floor(place / STRETCH).alias("stretch"),
        F.struct(
            "position", F.xxhash64(place, "role", "text").alias("a"), F.xxhash64(F.lit(1), place, "role", "text").alias("b"),
            F.length("text").cast("bigint").alias("chars"),
        ).alias("turn"),
    )
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("stretch"))
        spoken = spoken.unionByName(silent, allowMissingColumns=True)
    whole = lambda lane: F.coalesce(F.bit_xor(f"turn.{lane}"), F.lit(0).cast("bigint")).alias(f"own_{lane}")
    rows = spoken.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list("turn")).alias("turns"), whole("a"), whole("b"))
    along = Window.partitionBy("conv_id").orderBy("stretch")
    before = lambda lane: F.coalesce(F.bit_xor(f"own_{lane}").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint"))
    rows = rows.select("*", F.struct(before("a").alias("a"), before("b").alias("b")).alias("start"), F.lead("stretch").over(along).isNull().alias("last"))
    end = F.when(F.col("last"), F.struct(F.col("start.a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("start.b").bitwiseXOR(F.col("own_b")).alias("b")))
    return checkpoint(rows.select("conv_id", "stretch", "start", "turns", end.alias("end")))


def _grown(length: int):
    """Function over shards that grows the tree of each, depth first, so that the nodes below one follow it directly."""

    def work(batches):
        for number, batch in enumerate(batches):
            convs = column(batch, "conv_id").to_numpy()
            order = np.argsort(convs, kind="stable").tolist()  # bit i is the conversation with the i-th smallest id
            starts, stretches = column(batch, "start").to_pylist(), column(batch, "stretch").to_pylist()
            lists = column(batch, "turns")
            turns = lists.values
            ends = lists.offsets.to_pylist()
            codes = list(zip(turns.field("a").to_pylist(), turns.field("b").to_pylist(), strict=True))
            chars = turns.field("chars").to_pylist()
            postings: dict[tuple, int] = {}
            lengths: dict[int, int] = {}
            roots: dict[tuple, int] = {}
            for i, row in enumerate(order):
                bit = 1 << i
                for code in codes[ends[row] : ends[row + 1]]:
                    postings[code] = postings.get(code, 0) | bit  # the hash of a turn includes its position
                count = ends[row + 1] - ends[row]
                lengths[count] = lengths.get(count, 0) | bit
                root = (starts[row]["a"], starts[row]["b"], stretches[row])
                roots[root] = roots.get(root, 0) | bit
            nodes = []
            stack = [(-1, a, b, stretch * length, 0, members, 0) for (a, b, stretch), members in roots.items()]
            while stack:
                parent, a, b, depth, taken, members, size = stack.pop()
                inner = rest = members & ~lengths.get(taken, 0)
                lent = taken == 0 and depth > 0  # the last node of the stretch before, counted there
                least = None if lent else int(convs[order[(members & -members).bit_length() - 1]])
                place = len(nodes)
                nodes.append((place, parent, a, b, depth, 0 if lent else members.bit_count(), least, size, inner != 0))
                while rest:
                    at = ends[order[(rest & -rest).bit_length() - 1]] + taken
                    code = codes[at]
                    child = rest & postings[code]
                    rest ^= child
                    stack.append((place, a ^ code[0], b ^ code[1], depth + 1, taken + 1, child, chars[at]))
            places, parents, a, b, *others = zip(*nodes, strict=True) if nodes else [()] * 9
            sizes = [1] * len(nodes)
            for place in range(len(nodes) - 1, -1, -1):
                if parents[place] >= 0:
                    sizes[parents[place]] += sizes[place]
            long = lambda values: pa.array(values, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    long([(TaskContext.get().partitionId() << 32) + number] * len(nodes)), long(places), long(sizes), long(parents),
                    pa.StructArray.from_arrays([long(a), long(b)], ["a", "b"]), *[long(o) for o in others[:4]], pa.array(others[4], pa.bool_()),
                ],
                ["shard", "place", "size", "parent", "node", "depth", "n_convs", "conv_id", "chars", "inner"],
            )

    return work


def _summed(table):
    """Sums over the subtrees of one shard, from the nodes that count in it."""
    table = table.sort_by("place")
    place, parent, size = (table[c].to_numpy() for c in ("place", "parent", "size"))
    own = table["counts_here"].to_numpy().astype(np.int64)

    def below(name):
        total = np.append(0, np.cumsum(table[name].to_numpy() * own))
        return np.where(table["lent"].to_numpy(), 0, total[place + size] - total[place])

    up = np.flatnonzero(parent >= 0)
    convs = table["conv_id"].to_numpy()
    above = pa.array(convs[np.maximum(parent, 0)], mask=parent < 0) if len(convs) else pa.array([], pa.int64())
    return pa.table({
        "node": table["node"], "conv_id": table["conv_id"], "depth": table["depth"], "parent_conv_id": above, "n_convs": table["n_convs"],
        "n_children": np.bincount(parent[up], own[up], len(parent)).astype(np.int64), "n_leaves": below("leaves"), "saved_chars": below("saved"),
    })


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where each conversation ends.

    ``conversations`` (``conv_id``) may add conversations without turns.  Turns
    are ordered and cleaned as by ``in_order``; rows that repeat a turn are
    turns of their own.

    Nodes: ``conv_id`` (smallest conversation that starts with these turns) and
    ``depth`` (their number) identify one; ``parent_conv_id`` is null at the
    root.  ``n_convs`` conversations pass or end here, ``n_children`` turns
    follow, ``n_leaves`` nodes below or here have no child, and ``saved_chars``
    characters are saved in the subtree, this node included, if each node's
    last text is stored once instead of once per conversation.  Without any
    conversation there is no node.

    Ends: ``node`` (the key that the nodes carry too) and ``conv_id``.
    """
    stretches = _stretches(turns, conversations)
    shards = stretches.repartitionByRange("stretch", "start", F.get("turns", F.lit(0)), "conv_id").sortWithinPartitions("stretch", "start", "turns")
    grown = checkpoint(map_batches(shards, _grown(STRETCH), GROWN))

    whole = grown.groupBy("node").agg(
        F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        (~F.max("inner")).cast("bigint").alias("leaf"), F.max("chars").alias("chars"),
    ).select("*", ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved")).drop("chars")

    # what lies in later stretches, for the node at which each of them starts
    deep = whole.where(F.col("depth") > STRETCH).groupBy("conv_id", F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"))
    deep = deep.agg(F.sum("leaf").alias("leaves"), F.sum("own_saved").alias("saved"))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    starts = stretches.where("stretch > 0").select("conv_id", "stretch", F.col("start").alias("node")).join(deep, ["conv_id", "stretch"], "left")
    later = starts.select("node", *[F.sum(c).over(onwards).alias(f"later_{c}") for c in ("leaves", "saved")])
    later = later.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("later_leaves", "later_saved")])
    whole = whole.join(later, "node", "left").select(
        "node", "depth", "n_convs", "conv_id", (F.col("leaf") + F.coalesce("later_leaves", F.lit(0))).alias("leaves"),
        (F.col("own_saved") + F.coalesce("later_saved", F.lit(0))).alias("saved"),
    )

    local = grown.select("shard", "place", "size", "parent", "node", F.col("conv_id").alias("_least"))
    here = local.join(whole, "node").select("*", F.coalesce(F.col("_least") == F.col("conv_id"), F.lit(False)).alias("counts_here"), F.col("_least").isNull().alias("lent"))
    parts = here.drop("_least").groupBy("shard").applyInArrow(_summed, SUMMED)
    nodes = parts.groupBy("node", "conv_id", "depth", "n_convs").agg(
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")]
    )
    return nodes, stretches.where("end is not null").select(F.col("end").alias("node"), "conv_id")


def with_end_digest(nodes: DataFrame, ends: DataFrame, name: str = "ends_sha256") -> DataFrame:
    """Add the SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    One digest needs its ids in one order, so a node's ids pass through one
    task; they stream through it and are never held together.
    """

    def work(batches):
        node, digest = None, None
        for batch in batches:
            keys = list(zip(column(batch, "a").to_pylist(), column(batch, "b").to_pylist(), strict=True))
            ids = column(batch, "conv_id").to_pylist()
            cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            done = []
            for start, end in zip(cuts, [*cuts[1:], len(keys)], strict=False):
                joined = ",".join(map(str, ids[start:end])).encode()
                if keys[start] == node:
                    digest.update(b"," + joined)
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = keys[start], hashlib.sha256(joined)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", name])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], ["a", "b", name])

    rows = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    digests = rows.mapInArrow(work, f"a bigint, b bigint, `{name}` string").select(F.struct("a", "b").alias("node"), name)
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(digests, "node", "left").select(*nodes.columns, F.coalesce(name, F.lit(none)).alias(name))
