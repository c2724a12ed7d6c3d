"""One counting version per id, kept by a stream over copies and revisions.

Feeds deliver rows twice, late and revised.  The stream keeps, per id, only the
version that counts (the smallest or greatest by a given order) as checkpointed
state of fixed size, and publishes the ids whose version a micro-batch changed.
The counting version over everything published is again the smallest or
greatest one, so tables built on it depend neither on how the feed was cut into
batches, nor on a restart or a clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.sources import paths
from martlake.streaming.common import publish, read_published

FOLDER = "versions"


def start_versions(
    rows: DataFrame, key: str, version: Column, newest: bool, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish per ``key`` the greatest (``newest``) or smallest ``version`` under ``out``."""
    best = F.max("version") if newest else F.min("version")
    state = rows.select(key, version.alias("version")).groupBy(key).agg(best.alias("version"))
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: publish(batch, paths.join(out, FOLDER), batch_id))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def counting_versions(spark: SparkSession, out: str, key: str, version_type: str, newest: bool) -> DataFrame:
    """``key`` and the fields of its counting version over all published batches."""
    published = read_published(spark, paths.join(out, FOLDER), f"{key} string, version struct<{version_type}>")
    best = F.max("version") if newest else F.min("version")
    return published.groupBy(key).agg(best.alias("version")).select(key, "version.*")
