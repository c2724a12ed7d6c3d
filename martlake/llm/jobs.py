"""Corpus jobs over a folder of tables (documents, embeddings, pages, labels).

Each job applies one operator of this package to a whole table and returns a
row per document, page or match, with checksums in place of bulky values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    batches, bpe, filter_audit, impact_search, language, licenses, ngram_join, packing, page_text, personal_data, quality, repeated_passages,
    token_files,
)
from martlake.llm.tokens import tokenizer_path
from martlake.session import checkpoint_dir
from martlake.sources.paths import join


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files, read them back, and return each document's place and checksum."""
    path = join(checkpoint_dir(spark), "token-files", uuid.uuid4().hex)
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=0)
    rows = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return batches.with_checksum(rows)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 1024 tokens; one row per piece of a document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(batches.with_checksum(packing.token_pieces(docs, tokenizer_path())))


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the segment-tree BPE; digests of ids and text."""
    return bpe.round_trip_digests(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    groups = ngram_join.jaccard_groups(table(spark, folder, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document, with cutoffs from the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = quality.judge(quality.text_measures(docs).drop("text"), table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stutter"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    filters = language.learn_filters(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), filters).drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts and a digest of the pattern matches, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    field = personal_data.train(personal_data.labelled_lines())
    found = personal_data.find_personal_data(docs, field)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["exact"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")

    exact = F.filter("found", lambda s: s["exact"])
    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS],
        F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract_pages(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, in steps of 1/64, for every twentieth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return impact_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with their place."""
    return licenses.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order, with the labelled documents lost."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    verdicts = filter_audit.text_failures(docs).join(labels, "doc_id", "left")
    steps = filter_audit.audit_orders(verdicts, list("ABCDE"), F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return steps.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many stand in passages of 20 words known from earlier text, and a digest of the others."""
    left = repeated_passages.remove_repeats(table(spark, folder, "documents"), words=20)
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
