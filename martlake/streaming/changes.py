"""A feed with repeated and late copies as a log of changes to the rows that count.

Per id the copy that is smallest by a given order counts.  The stream keeps it
as checkpointed state of fixed size, with the batches in which it and the first
copy came.  From these a micro-batch tells new ids, ids whose counting copy it
replaces, and mere repeats.  It publishes the copies that now count and those
that no longer do, so a summary of each batch, with +1 and -1, can simply be
added to the summaries before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.sources import paths
from martlake.streaming.common import publish, read_published

CAME, GONE = "came", "gone"


def start_changes(
    rows: DataFrame, key: str, columns: list[str], out: str, checkpoint: str, steps: list[Callable[[DataFrame, int], None]],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish the changes of each micro-batch under ``out``, then hand them to ``steps`` with the batch's number.

    The copy that is smallest by ``columns``, in that order, counts.  Steps get
    the copies with +1 or -1 in ``sign``.  They must write only what the
    batch's number names, from this and earlier batches, so that a repeated
    batch replaces its own results.
    """
    spark = rows.sparkSession
    copy = rows.select(key, F.struct(*columns, F.current_timestamp().alias("_at")).alias("copy"))
    state = copy.groupBy(key).agg(
        F.min("copy").alias("copy"), F.min("copy._at").alias("since"), F.max("copy._at").alias("now")
    )
    kept = [F.col(f"copy.{c}").alias(c) for c in columns]

    def work(batch: DataFrame, number: int) -> None:
        new = batch.where("copy._at = now").select(key, *kept, (F.col("since") < F.col("now")).alias("replaces"))
        publish(new, paths.join(out, CAME), number)
        came = spark.read.parquet(paths.join(out, CAME, f"batch_id={number}"))
        changes = came.select(key, *columns, F.lit(1).alias("sign"))
        replaced = came.where("replaces").select(key)
        if not replaced.isEmpty():
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in came.drop("replaces").schema)
            publish(counting_rows(spark, out, key, schema, number - 1).join(replaced, key, "left_semi"), paths.join(out, GONE), number)
            gone = spark.read.parquet(paths.join(out, GONE, f"batch_id={number}"))
            changes = changes.unionByName(gone.select(key, *columns, F.lit(-1).alias("sign")))
        for step in steps:
            step(changes, number)

    return (
        state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(work)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def counting_rows(spark: SparkSession, out: str, key: str, schema: str, last: int | None = None) -> DataFrame:
    """The copies that count after batch ``last`` (default: the newest): those that came, less those replaced since."""
    came, gone = (read_published(spark, paths.join(out, folder), schema) for folder in (CAME, GONE))
    if last is not None:
        came, gone = (df.where(F.col("batch_id") <= last) for df in (came, gone))
    columns = [c for c in gone.columns if c != "batch_id"]
    came, gone = came.select(*columns), gone.select(F.col(key).alias("_key"), F.struct(*columns).alias("_copy"))
    return came.join(gone, (F.col(key) == F.col("_key")) & F.struct(*columns).eqNullSafe(F.col("_copy")), "left_anti")
