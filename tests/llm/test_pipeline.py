"""The whole corpus pipeline over the smallest tables: what each stage drops, changes and hands on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from martlake.llm import ngram_join
from martlake.llm.jobs import table
from martlake.session import checkpoint


def test_every_stage_works_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = checkpoint(stage(spark, docs, folder))
        assert after.columns == docs.columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs, kept[name] = after, after.count()
    assert 500 < kept["personal data"] == kept["near copies"] < kept["quality"] < kept["language"] <= 1000
    groups = ngram_join.jaccard_groups(table(spark, folder, "documents").join(docs.select("doc_id"), "doc_id", "left_semi"))
    assert groups.where("doc_id <> component_id").count() == 0

    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.select("doc_id").distinct().count() == kept["personal data"]
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n > 1024 or n <> end").count() == 0
