"""Language identification with bit-sliced Bloom filters over character n-grams.

One array holds a Bloom filter for every language: entry i has one bit per
language.  Looking up an n-gram combines a few entries with AND and yields all
languages that contain it at once.  Per text, the bits are counted for each
language, the hits expected from false positives are taken off, and the
language with the largest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.batches import batch_with, column, map_batches, pieces, schema_with
from martlake.llm.pretokens import LETTER, char_classes, code_points, text_chunks
from martlake.llm.shingles import mix

GRAM = 4
FILTER_BITS = 20  # 2**20 entries
PROBES = 3
UNKNOWN = "und"
MOST_LANGUAGES = 1000  # their filters take 128 MB in every worker


def gram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the four-character runs around letters in lower-case texts, and the text each belongs to."""
    points, bounds = code_points([f" {t.lower()}  " for t in texts])
    letter = char_classes()[points] == LETTER
    points = np.where(letter, points, 32).astype(np.uint64)
    at = np.flatnonzero(letter) - 1  # the run holds one character before the letter and two behind it
    value = points[at]
    for i in range(1, GRAM):
        value = (value << np.uint64(16)) + points[at + i] * np.uint64(0x9E37) + (value >> np.uint64(48))
    return mix(value), np.searchsorted(bounds, at, "right") - 1


@dataclass
class LanguageFilters:
    """The languages, their filters (one byte column per eight languages), and each filter's rate of false positives."""

    languages: list[str]
    bits: np.ndarray
    wrong: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        names = list(grams)
        bits = np.zeros((1 << FILTER_BITS, max(1, -(-len(names) // 8))), np.uint8)
        for i, name in enumerate(names):
            for places in cls.places(grams[name]):
                bits[places, i // 8] |= np.uint8(1 << i % 8)
        filled = [np.count_nonzero(bits[:, i // 8] & (1 << i % 8)) / len(bits) for i in range(len(names))]
        return cls(names, bits, np.array(filled) ** PROBES)

    @staticmethod
    def places(hashes: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64((1 << FILTER_BITS) - 1)
        return [(hashes >> np.uint64(i * FILTER_BITS)) & mask for i in range(PROBES)]

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the number of n-grams, and the part of them that each language contains."""
        hashes, owner = gram_hashes(texts)
        first, *more = self.places(hashes)
        found = self.bits[first]
        for places in more:
            found &= self.bits[places]
        values = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
        hits = [np.bincount(owner * 256 + found[:, i], minlength=256 * len(texts)).reshape(-1, 256) @ values for i in range(found.shape[1])]
        total = np.bincount(owner, minlength=len(texts))
        part = np.concatenate(hits, axis=1)[:, : len(self.languages)] / np.maximum(total, 1)[:, None]
        return total, np.clip((part - self.wrong) / (1 - self.wrong), 0, 1)


def learn_filters(
    labelled: DataFrame, lang: str = "lang", text: str = "text", texts_per_language: int = 2000, grams_per_language: int = 20_000
) -> LanguageFilters:
    """Filters from labelled texts; rows without a language or text are left out.

    About ``texts_per_language`` texts of each language are used, chosen by
    their hash.  An n-gram belongs to every language that uses it at least half
    as often as the language that uses it most.  More than ``MOST_LANGUAGES``
    different languages are an error, since none is left out silently.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES + 1).collect()
    if len(common) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different values in the column {lang}")
    counts = {r["lang"]: r["count"] for r in common}
    parts = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, texts_per_language / n))]) if counts else None
    if parts is None:
        return LanguageFilters.of({})
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.get(F.array(parts[F.col("lang")]), F.lit(0)) * 1_000_000)

    def count(batches):
        for batch in pieces(batches):
            names, done = column(batch, "lang").to_pylist(), 0
            for texts in text_chunks(column(batch, "text").to_pylist()):
                hashes, owner = gram_hashes(texts)
                codes, unique = pd.factorize(np.array(names[done : done + len(texts)], object))
                done += len(texts)
                table = pd.DataFrame({"lang": codes[owner], "gram": hashes.view(np.int64)}).value_counts().reset_index()
                lang, gram, n = (table[c].to_numpy() for c in ("lang", "gram", "count"))
                yield pa.RecordBatch.from_arrays([pa.array(unique[lang], pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    grams = map_batches(chosen, count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_lang, by_gram = Window.partitionBy("lang"), Window.partitionBy("gram")
    rated = grams.withColumn("rate", F.col("n") / F.sum("n").over(by_lang)).withColumn("most", F.max("rate").over(by_gram))
    typical = rated.where("n > 2 and rate >= most / 2")
    ranked = typical.withColumn("rank", F.row_number().over(by_lang.orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= grams_per_language)
    found = ranked.select("lang", "gram").toPandas()
    return LanguageFilters.of({name: found.gram[found.lang == name].to_numpy(np.int64).view(np.uint64) for name in counts})


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text", known: str | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    ``und`` with score 0 for a null text or one without letters, and for every
    text if no language was learned.  If no language contains any n-gram of the
    text, or on a tie, the more common language is named.  The score is the
    winner's part among all languages' parts.  A column named by ``known`` gets
    the part of the text's n-grams that the winner contains, near 0 for a text
    in a language that was not learned.
    """
    docs = docs.withColumn(text, F.col(text).cast("string"))
    added = [("lang_pred", "string"), ("score", "double"), *([(known, "double")] if known else [])]
    names = np.array([*filters.languages, UNKNOWN], object)

    def work(batches):
        for batch in pieces(batches):
            best, score, held = [], [], []
            for chunk in text_chunks([t or "" for t in column(batch, text).to_pylist()]):
                total, share = filters.shares(chunk)
                if share.shape[1]:
                    best.append(np.where(total > 0, share.argmax(axis=1), len(names) - 1))
                    score.append(np.where(total > 0, share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-12), 0.0))
                    held.append(share.max(axis=1))
                else:
                    best.append(np.zeros(len(chunk), np.int64)), score.append(np.zeros(len(chunk))), held.append(np.zeros(len(chunk)))
            yield batch_with(batch, [
                ("lang_pred", pa.array(names[np.concatenate(best)], pa.string())), ("score", pa.array(np.concatenate(score))),
                *([(known, pa.array(np.concatenate(held)))] if known else []),
            ])

    return map_batches(docs, work, schema_with(docs, added))
