"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs, and its exact inverse.

Each pre-token keeps a segment tree whose leaves hold the merge rank of the
pair that starts there; the root is the lowest rank, leftmost on ties.  One
merge changes three leaves, so it costs a logarithmic number of updates.  The
trees of many short pre-tokens lie in one array and advance together; a long
one (a text without blanks) is merged alone by the same steps.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.batches import batch_with, column, int_lists, map_batches, pieces, schema_with, texts
from martlake.llm.pretokens import PretokenEncoder, ragged

NEVER = np.int64(1) << 62
LONG_PRETOKEN = 1024  # bytes from which a pre-token is merged alone
LANES = 1 << 15  # pre-tokens merged together


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTable:
    """Vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, chars = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in chars.items():
            self.byte_ids[b] = vocab[c]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(chars[c] for c in token) if all(c in chars for c in token) else token.encode()
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, ``NEVER`` where the pair does not merge; a negative id is no token."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NEVER)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.piece_bytes[ragged(self.piece_starts[ids], self.piece_lengths[ids])].tobytes()


def merge_together(table: MergeTable, symbols: np.ndarray, size: int) -> np.ndarray:
    """Merge every row of ``symbols`` (byte tokens, -1 behind the end) to its final tokens, -1 between them.

    ``size`` is a power of two above the longest row.
    """
    lanes, width = symbols.shape
    sym = np.full((lanes, size + 1), -1, np.int64)  # the last column stands for "no neighbour"
    sym[:, :width] = symbols
    after = np.tile(np.minimum(np.arange(1, size + 2), size), (lanes, 1))
    before = np.tile(np.r_[size, np.arange(size)], (lanes, 1))
    tree = np.full((lanes, 2 * size), NEVER, np.int64)
    ranks = table.rank(sym[:, :-1], sym[:, 1:])
    tree[:, size:] = np.where(ranks < NEVER, ranks * size + np.arange(size), NEVER)
    level = size
    while level > 1:
        np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
        level //= 2
    live = np.flatnonzero(tree[:, 1] < NEVER)

    def put(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        node = at + size
        tree[row, node] = value
        while node[0] > 1:
            value = np.minimum(value, tree[row, node ^ 1])
            node = node >> 1
            tree[row, node] = value

    while len(live):
        rank, at = np.divmod(tree[live, 1], size)
        gone = after[live, at]
        new, right, left = table.merged[rank], after[live, gone], before[live, at]
        sym[live, at], sym[live, gone] = new, -1
        after[live, at], before[live, right] = right, at
        put(live, gone, np.full(len(live), NEVER))
        rank = table.rank(new, sym[live, right])
        put(live, at, np.where(rank < NEVER, rank * size + at, NEVER))
        inner = left < size
        row, left, new = live[inner], left[inner], new[inner]
        if len(row):
            rank = table.rank(sym[row, left], new)
            put(row, left, np.where(rank < NEVER, rank * size + left, NEVER))
        live = live[tree[live, 1] < NEVER]
    return sym[:, :width]


def merge_alone(table: MergeTable, symbols: list[int]) -> list[int]:
    """The same merges for one long pre-token, without array overhead per step."""
    n, never = len(symbols), int(NEVER)
    size = 1 << max(1, n.bit_length())
    ranks = dict(zip(table.keys.tolist(), table.ranks.tolist(), strict=True))
    merged, sym = table.merged, [*symbols, -1]
    after, before = list(range(1, n + 2)), list(range(-1, n))

    def leaf(i: int) -> int:
        rank = ranks.get((sym[i] << 32) | sym[after[i]], never) if after[i] < n else never
        return never if rank == never else rank * size + i

    tree = [never] * (2 * size)
    tree[size : size + n] = [leaf(i) for i in range(n)]
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            value = min(tree[i], tree[i ^ 1])
            i >>= 1
            if tree[i] == value:
                return
            tree[i] = value

    while tree[1] < never:
        rank, at = divmod(tree[1], size)
        gone = after[at]
        sym[at], sym[gone] = int(merged[rank]), -1
        after[at] = after[gone]
        if after[gone] < n:
            before[after[gone]] = at
        put(gone, never)
        put(at, leaf(at))
        if before[at] >= 0:
            put(before[at], leaf(before[at]))
    return [s for s in sym if s >= 0]


def encode_words(table: MergeTable, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pre-tokens in a row, and the number of ids of each."""
    raw = [w.encode() for w in words]
    size = np.array([len(r) for r in raw], np.int64)
    data = table.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    starts = np.cumsum(size) - size
    found, owner, place = [], [], []
    for i in np.flatnonzero(size >= LONG_PRETOKEN).tolist():
        ids = merge_alone(table, data[starts[i] : starts[i] + size[i]].tolist())
        found.append(np.array(ids)), owner.append(np.full(len(ids), i)), place.append(np.arange(len(ids)))
    width = 2
    while width <= LONG_PRETOKEN:
        group = np.flatnonzero((size >= width // 2 if width > 2 else size >= 0) & (size < width) & (size < LONG_PRETOKEN))
        lanes = max(1, LANES * 16 // width)
        for rows in np.split(group, range(lanes, len(group), lanes)) if len(group) else []:
            symbols = np.full((len(rows), width), -1, np.int64)
            symbols[np.repeat(np.arange(len(rows)), size[rows]), ragged(np.zeros(len(rows), np.int64), size[rows])] = data[ragged(starts[rows], size[rows])]
            symbols = merge_together(table, symbols, width)
            row, at = np.nonzero(symbols >= 0)
            found.append(symbols[row, at]), owner.append(rows[row]), place.append(at)
        width *= 2
    found, owner, place = (np.concatenate(x) for x in (found, owner, place))
    return found[np.lexsort((place, owner))].astype(np.uint32), np.bincount(owner, minlength=len(words))


@lru_cache(2)
def tree_encoder(path: str) -> tuple[MergeTable, PretokenEncoder]:
    table = MergeTable(path)
    return table, PretokenEncoder(lambda words: encode_words(table, words), table.special)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the BPE token ids of every whole text (null text: no ids).

    ``tokenizer`` is a byte-level BPE file in the JSON format of the public
    tokenizers, readable at that path on every executor.  Its special strings
    in a text become their own ids.  An existing column ``ids`` is replaced.
    """
    return _map_texts(docs, tokenizer, text, [(ids, pa.list_(pa.int32()), "array<int>", _as_lists)])


def round_trip_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode and decode every whole text; add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The digests cover the ids as little-endian unsigned 32-bit integers and the
    decoded text in UTF-8, so two corpora can be compared without their texts.
    """
    return _map_texts(docs, tokenizer, text, [
        ("n_tokens", pa.int64(), "bigint", lambda table, ids, lengths: pa.array(lengths, pa.int64())),
        ("ids_sha256", pa.string(), "string", _ids_sha256),
        ("decoded_sha256", pa.string(), "string", _decoded_sha256),
    ])


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text``: the text of every list of ids (null: empty text)."""

    def work(batches):
        table, _ = tree_encoder(tokenizer)
        for batch in batches:
            lists = column(batch, ids).to_pylist()
            out = [table.decode(np.asarray(x or [], np.int64)).decode("utf-8", "replace") for x in lists]
            yield batch_with(batch, [(text, pa.array(out, pa.string()))])

    return map_batches(docs, work, schema_with(docs, [(text, "string")]))


def _as_lists(table, ids, lengths):
    return int_lists(ids, lengths)


def _slices(ids, lengths):
    ends = np.cumsum(lengths).tolist()
    return zip([0, *ends[:-1]], ends, strict=True) if ends else ()


def _ids_sha256(table, ids, lengths):
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return pa.array([hashlib.sha256(data[4 * a : 4 * b]).hexdigest() for a, b in _slices(ids, lengths)], pa.string())


def _decoded_sha256(table, ids, lengths):
    out = []
    for a, b in _slices(ids, lengths):
        out.append(hashlib.sha256(table.decode(ids[a:b]).decode("utf-8", "replace").encode()).hexdigest())
    return pa.array(out, pa.string())


def _map_texts(docs: DataFrame, tokenizer: str, text: str, columns: list) -> DataFrame:
    docs = docs.withColumn(text, F.col(text).cast("string"))

    def work(batches):
        table, encoder = tree_encoder(tokenizer)
        for batch in pieces(batches):
            ids, lengths = encoder.encode(texts(batch, text))
            yield batch_with(batch, [(name, make(table, ids, lengths)) for name, _, _, make in columns])

    return map_batches(docs, work, schema_with(docs, [(name, kind) for name, _, kind, _ in columns]))
