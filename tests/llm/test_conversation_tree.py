"""Prefix tree of conversations against a plain dictionary of prefixes, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from martlake.llm import conversation_tree


def _plain(talks):
    """Rows of the tree by listing every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for i in sorted(talks):
        for depth in range(len(talks[i]) + 1):
            members[tuple(talks[i][:depth])].append(i)
        ends[tuple(talks[i])].append(str(i))
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    return {
        (
            m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], sum(not children[n] for n in below[node]),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n), hashlib.sha256(",".join(ends[node]).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def _tree(turns, ids=None):
    nodes, ends = conversation_tree.prefix_tree(turns, ids)
    rows = conversation_tree.with_end_digest(nodes, ends).drop("node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"
    )
    return list(map(tuple, rows.collect()))


@pytest.mark.parametrize("stretch", [3, 256])
def test_tree_equals_a_plain_version(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_tree, "STRETCH", stretch)
    draw = random.Random(stretch)
    talks = {}
    for i in draw.sample(range(-20, 400), 150):
        start = talks[draw.choice(list(talks))] if talks and draw.random() < 0.8 else []
        own = [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "bb", "ccc é"])) for _ in range(draw.randrange(5))]
        talks[i] = [*start[: draw.randrange(len(start) + 1)], *own]
    rows = [(i, 3 * at - 2 if at else None, role or None, text or None, "x") for i, t in talks.items() for at, (role, text) in enumerate(t)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string").repartition(5)
    got = _tree(turns, spark.createDataFrame([(i,) for i in [*talks, None]], "conv_id bigint"))
    want = _plain(talks)
    assert len(got) == len(want)
    assert set(got) == want


def test_equal_turns_and_missing_conversations(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (2, 5, "user", "a"), (2, 5, "user", "a"), (None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert set(_tree(turns)) == _plain({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "a")]})
    assert _tree(turns.where("false")) == []
    assert set(_tree(turns.where("false"), turns.select("conv_id"))) == _plain({1: [], 2: []})
