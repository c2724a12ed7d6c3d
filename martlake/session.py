"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; apply with ``configure`` or pass to the builder.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_TASKS = "8m"
READ_BYTES = "spark.sql.files.maxPartitionBytes"
SMALL_READS = "16m"

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    STATE_STORE: ROCKSDB_STATE,
    TASK_BYTES: SMALL_TASKS,
    READ_BYTES: SMALL_READS,
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk unless the session chose a state store itself.

    The streams keep per-order, per-movement and per-product state; the default
    store holds all of it on the executor heap, RocksDB spills it to disk and
    checkpoints it incrementally.
    """
    if spark.conf.get(STATE_STORE, None) is None and spark.sparkContext.getConf().get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB_STATE)


def use_small_tasks(spark: SparkSession) -> None:
    """Read files in splits of 16 MB and merge shuffle partitions up to 8 MB only, unless the session chose sizes itself.

    Spark's own 128 and 64 MB are counted compressed.  Orders and their lines are
    mostly ids, so that much holds tens of millions of rows, and a task that
    shuffles, joins, sorts and sums them needs many times that size in memory.
    """
    for key, size in ((TASK_BYTES, SMALL_TASKS), (READ_BYTES, SMALL_READS)):
        if spark.conf.get(key, None) is None and spark.sparkContext.getConf().get(key, None) is None:
            spark.conf.set(key, size)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When nothing is configured and Spark runs in local mode, a fresh private
    folder is created and registered; on a cluster an unset folder is an error,
    since a machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlake-checkpoints-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: write ``df`` as a Parquet table in the shared folder and read it back.

    The lineage is cut as with ``DataFrame.checkpoint``, and the loss of an
    executor loses nothing, but the copy is columnar and compressed, so it is
    faster to write than serialised rows, and later reads prune columns and
    push filters into it.  Each call writes a new folder named by a random id.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
