"""Removal of repeated passages against a plain version on made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from martlake.llm import repeated_passages


def _plain(rows, words):
    """Kept words and their number before, by a dictionary of the first start of every window."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first: dict[tuple, tuple] = {}
    for i in sorted(split):
        for at in range(len(split[i]) - words + 1):
            first.setdefault(tuple(split[i][at : at + words]), (i, at))
    out = {}
    for i, w in split.items():
        gone = set()
        for at in range(len(w) - words + 1):
            if first[tuple(w[at : at + words])] != (i, at):
                gone.update(range(at, at + words))
        out[i] = (len(w), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def _corpus(seed):
    """Made-up documents that share passages at odd offsets, with copies, near copies, loops and texts without words."""
    draw = random.Random(seed)
    word = lambda n: [f"{draw.choice('abcdefgh')}{draw.randrange(60)}" for _ in range(n)]
    passages = [word(draw.choice([4, 5, 6, 7, 12, 30])) for _ in range(12)]
    rows = [None, "", " \t\n", "one", " ".join(["la"] * 40), " ".join(["la"] * 11)]
    for _ in range(120):
        parts = [draw.choice(passages) if draw.random() < 0.4 else word(draw.randrange(9)) for _ in range(draw.randrange(1, 7))]
        rows.append(draw.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    rows += rows[8:30] + [rows[40]] * 30
    ids = draw.sample(range(-50, 5000), len(rows))
    return list(zip(ids, rows, strict=True))


@pytest.mark.parametrize("words", [5, 6])
@pytest.mark.parametrize("group_chars", [300, 8_000_000])
def test_repeats_equal_a_plain_version(spark, monkeypatch, words, group_chars):
    monkeypatch.setattr(repeated_passages, "GROUP_CHARS", group_chars)
    rows = _corpus(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, repeats string")
    got = repeated_passages.remove_repeats(docs, words).collect()
    assert {r.doc_id: (r.n_words, r.text) for r in got} == _plain(rows, words)
    assert len(got) == len(rows)
    for r in got:
        assert r.n_words - len(r.text.split()) == sum(s.end - s.start for s in r.repeats)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, text + " end")], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.text) for r in repeated_passages.remove_repeats(docs).collect())
    assert got == [(0, ""), (0, "end"), (3, text), (3, text)]

    lone = docs.where("doc_id is null")
    assert sorted(len(r.text) for r in repeated_passages.remove_repeats(lone).collect()) in ([0, len(text) + 4], [3, len(text)])
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        repeated_passages.remove_repeats(docs, 1)
