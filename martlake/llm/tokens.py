"""Token ids from a public tokenizer file by the tokenizers library."""

from __future__ import annotations

import gc
import itertools
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlake.llm.batches import map_batches, schema_with
from martlake.llm.pretokens import PretokenEncoder, text_chunks


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _WholeTexts:
    """Encoder for tokenizers that cannot be applied to pre-tokens one by one."""

    def __init__(self, flat):
        self.flat = flat

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.flat(chunk) for chunk in text_chunks(texts)] or [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


@lru_cache(2)
def library_encoder(path: str):
    """Encoder with ``encode(texts) -> (ids in a row, ids per text)``, equal to the library's own on whole texts.

    A byte-level BPE never merges across pre-tokens, so the library encodes
    each distinct pre-token once and repeated ones are looked up.  Any other
    kind of tokenizer file gets the whole texts.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def flat(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.array([len(x) for x in ids], np.int64)
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def flat_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pre-tokens, as one list of words: each byte belongs to one token, so byte lengths tell whose ids are whose."""
        ids = np.array(tokenizer.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
        token_ends = np.cumsum(token_bytes[ids])
        word_ends = np.cumsum([len(w.encode()) for w in words])
        ends = np.searchsorted(token_ends, word_ends) + 1
        if len(ids) != ends[-1] or (token_ends[ends - 1] != word_ends).any():
            raise ValueError(f"{path} does not keep every byte of a text")
        return ids, np.diff(ends, prepend=0)

    spec = json.loads(tokenizer.to_str())
    before, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    by_pretoken = (
        before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        and spec["model"]["type"] == "BPE" and not spec.get("normalizer")
        and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
    )
    if not by_pretoken:
        return _WholeTexts(flat)
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # byte-level tokens are written with one character a byte
    return PretokenEncoder(flat_words, {t["content"]: t["id"] for t in added})


def freeing_encoder(df: DataFrame) -> DataFrame:
    """``df``, whose rows the encoder made, with the encoder's memory freed at the end of each task.

    Spark keeps its Python workers, and each would hold the tokenizer and all
    pre-tokens it has met through every later stage.
    """

    def work(batches):
        yield from batches
        library_encoder.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()

    return map_batches(df, work, schema_with(df, []))
