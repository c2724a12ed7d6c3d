"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept.  ``run`` stores every
stage's result as Parquet in the shared checkpoint folder, so a lost executor
costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import language, ngram_join, packing, personal_data, quality
from martlake.llm.jobs import table
from martlake.llm.tokens import freeing_encoder, tokenizer_path
from martlake.session import checkpoint


#: Least part of a text's n-grams that its language must contain; chance hits and stray foreign words stay below.
LEAST_KNOWN = 0.1


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; a missing label is filled in."""
    found = language.identify(docs, language.learn_filters(docs), known="_known")
    found = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("_known") >= LEAST_KNOWN))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules, whose cutoffs come from the table ``labels``."""
    judged = quality.judge(quality.text_measures(docs), table(spark, folder, "labels"))
    return judged.where("kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_copies(docs).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    field = personal_data.train(personal_data.labelled_lines())
    clean = personal_data.redact(personal_data.find_personal_data(docs, field))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed into sequences of 1024 tokens."""
    return packing.pack(freeing_encoder(packing.token_pieces(docs.select("doc_id", "text"), tokenizer_path())))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, folder))
    return docs
