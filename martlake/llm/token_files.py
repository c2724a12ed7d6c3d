"""Token-id files: one Parquet row per document, ordered by document id, for selective reads.

The ids are an integer list column with dictionary encoding (delta encoding
where a dictionary would not pay), in row groups and pages of set sizes with
page indexes.  A reader that wants some documents or only their lengths reads
just those pages and columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.batches import batch_with, int_lists, map_batches, pieces, schema_with, texts
from martlake.llm.tokens import library_encoder

ADDED = [("part", "int"), ("start_in_part", "bigint"), ("n_tokens", "bigint"), ("ids", "array<int>")]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 0,
    row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10, codec: str = "zstd",
) -> None:
    """Encode every whole text, end it with ``end_id``, and write the ids to the new folder ``path``.

    Documents lie in ascending ``doc_id`` order, within and across files (null
    ids first, repeated ids side by side in the order of their texts' hashes).
    A null text counts as empty and keeps its end id.  Other columns of
    ``docs`` are stored beside the ids, except those named as in ``ADDED``.
    """
    docs = docs.withColumn(text, F.col(text).cast("string")).drop(*[n for n, _ in ADDED])
    ordered = docs.repartitionByRange(F.col(doc_id)).sortWithinPartitions(doc_id, F.xxhash64(text))
    kept = [c for c in docs.columns if c != text]

    def work(batches):
        encoder, part, at = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in pieces(batches):
            ids, lengths = encoder.encode(texts(batch, text))
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            ends = at + np.cumsum(lengths)
            yield batch_with(batch, [
                ("part", pa.array(np.full(len(lengths), part, np.int32))),
                ("start_in_part", pa.array(ends - lengths)), ("n_tokens", pa.array(lengths)), ("ids", int_lists(ids, lengths)),
            ], kept)
            at = int(ends[-1])

    (
        map_batches(ordered, work, schema_with(docs, ADDED, kept)).write
        .option("compression", codec)
        .option("parquet.writer.version", "PARQUET_2_0")  # delta encoding beside dictionaries
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path`` with ``start``, the number of ids of all documents before each.

    Columns that are not used are not read; a filter on the document id skips
    files, row groups and pages by their statistics.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    before = totals.select(
        "part", (F.sum("_total").over(Window.orderBy("part")) - F.col("_total")).alias("_before")
    )  # one row per file
    joined = rows.join(F.broadcast(before), "part")
    return joined.withColumn("start", F.col("_before") + F.col("start_in_part")).drop("_before", "start_in_part", "part")
