"""Token ids, token files and packing against the tokenizers library and each other."""

from __future__ import annotations

import tempfile
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martlake.llm import batches, bpe, packing, token_files
from martlake.llm.pretokens import KeyTable
from martlake.llm.tokens import library_encoder, tokenizer_path

# Made-up texts with everything that splits or joins tokens in odd ways.
TEXTS = [
    None, "", "I'll don't 's 'sun we've  x", "\n\n b\n's", "<|endoftext|>x <|endoftext|>", "a" * 3000, "日本語 ١٢٣ ½ é a", "🙂🙂 👨‍👩‍👧",
    "\t\t\r\n     z ", " ", "same text", "same text", "word " * 2500,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab '\n\tsltredvm1,.é٣ 語"), max_size=60), max_size=5))
def test_both_encoders_equal_the_library(texts):
    library = Tokenizer.from_file(tokenizer_path())
    expected = [i for t in texts for i in _ids(library, t)]
    table, tree = bpe.tree_encoder(tokenizer_path())
    for encoder in (tree, library_encoder(tokenizer_path())):
        ids, lengths = encoder.encode(texts)
        assert ids.tolist() == expected
        assert len(lengths) == len(texts)
    assert table.decode(np.array(expected, np.int64)).decode() == "".join(texts)


def test_key_table_numbers_keys_that_share_a_slot():
    table, keys = KeyTable(300), np.arange(1, 301, dtype=np.uint64) << np.uint64(40)  # all start at slot 0
    keys[::3] = np.uint64(2**64 - 1) - np.arange(100, dtype=np.uint64)  # from the last slots on
    table.add(keys[:200])
    assert table.find(keys).tolist() == [*range(200), *[-1] * 100]
    table.add(keys[200:])
    assert table.find(keys[::-1]).tolist() == [*range(300)][::-1]
    assert table.find(keys[:0]).tolist() == []


def _documents(spark, extra="lang string, ids string"):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(TEXTS)], f"doc_id bigint, text string, {extra}")


def test_round_trip_of_ids_and_text(spark, library):
    encoded = bpe.encode_texts(_documents(spark), tokenizer_path())
    rows = bpe.decode_ids(encoded.withColumnRenamed("text", "old"), tokenizer_path()).collect()
    assert {r.doc_id: (r.ids, r.text) for r in rows} == {i: (_ids(library, t), t or "") for i, t in enumerate(TEXTS)}


def test_token_files_keep_order_and_places(spark, library):
    path = tempfile.mkdtemp(prefix="token-files-") + "/ids"
    token_files.write_token_files(_documents(spark).repartition(3), path, tokenizer_path())
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    expected = [[*_ids(library, t), 0] for t in TEXTS]
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    assert {r.lang for r in rows} == {"en"}
    sums = batches.with_checksum(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in expected]


def test_packing_places_every_piece_once(spark, library):
    packed = packing.pack(packing.token_pieces(_documents(spark), tokenizer_path(), capacity=64), capacity=64)
    whole = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 64
        whole[r.doc_id] += r.ids
    assert whole == {i: [*_ids(library, t), 2] for i, t in enumerate(TEXTS)}
    sizes = {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()}
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed.collect())
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert ends == sizes and max(ends.values()) <= 64


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30)))
def test_packing_plan_fills_sequences_without_overlap(counts):
    filled = {}
    for length, first, each, sequence, offset in packing.packing_plan(counts, 50).tolist():
        nexts = [f for s, f, *_ in packing.packing_plan(counts, 50).tolist() if s == length and f > first]
        for i in range((min(nexts) if nexts else counts[length]) - first):
            filled.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 50
    least = -(-sum(s * n for s, n in counts.items()) // 50)
    assert least <= len(filled) <= max(least * 11 // 9 + 1, sum(n for s, n in counts.items() if s > 25) * 11 // 9 + least)


def test_empty_tables(spark):
    none = _documents(spark).where("false")
    assert packing.pack(packing.token_pieces(none, tokenizer_path())).count() == 0
    path = tempfile.mkdtemp(prefix="token-files-") + "/ids"
    token_files.write_token_files(none, path, tokenizer_path())
    assert token_files.read_token_files(spark, path).count() == 0
    assert bpe.round_trip_digests(none, tokenizer_path()).count() == 0


def test_two_arrow_steps_share_one_worker(spark):
    """Steps applied directly to each other are one step of the plan, with the same rows."""
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id bigint, text string")
    sums = batches.with_checksum(packing.token_pieces(docs, tokenizer_path()))
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
    again = batches.with_checksum(packing.token_pieces(docs, tokenizer_path()).select("*"))
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, again.collect()))
