"""Shared pieces of the streaming jobs: sources, per-batch publishing, runs.

Every stream publishes through ``foreachBatch`` into ``<out>/batch_id=<n>``
folders written with overwrite.  A micro-batch that is replayed after a
failure carries the same id and the same rows, so it rewrites its own folder
with identical content: the published tables are exactly-once even though the
sink is plain Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.session import checkpoint_dir, use_rocksdb_state
from martlake.sources import paths
from martlake.sources.tables import SCHEMAS, table_path


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Path to stream a table from: its folder, or a one-file glob when the table is a single file.

    Spark's file source only lists folders or globs, so a table stored as a
    single Parquet file is addressed by a pattern that matches just that file.
    """
    path = table_path(root, name)
    if paths.is_dir(spark, path):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table with its declared schema; streaming state goes to RocksDB unless configured."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, root, name))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stream (its checkpoint and outputs), under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return paths.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def publish(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's output to ``out/batch_id=<n>``, replacing any earlier attempt of it."""
    df.write.mode("overwrite").parquet(paths.join(out, f"batch_id={batch_id}"))


def read_published(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All published batches of ``out`` with their ``batch_id`` column (empty if none yet)."""
    if not paths.exists(spark, out):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.parquet(out)


def latest_per_key(published: DataFrame, keys: list[str]) -> DataFrame:
    """The row from the newest batch for every key (for streams that publish updated rows)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return published.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present at its start, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
