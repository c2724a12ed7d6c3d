"""Writers for job outputs.

Parquet has no row-level update, so a job never rewrites the table it reads:
changed tables are written as new tables beside the old ones and appends go to
a new part folder.  ``write_table`` refuses a destination that is one of the
job's own inputs.

Tables that belong together are written as one set: ``write_set`` fills a new
folder and records it only when all of its tables are complete, so readers that
ask ``latest_set`` never see old and new tables side by side.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from martlake.sources.paths import exists, join
from martlake.sources.tables import table_path


def _inputs_of(df: DataFrame) -> set[str]:
    return {os.path.normpath(p.replace("file:", "")) for p in df.inputFiles()}


def write_table(
    df: DataFrame, root: str, name: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as table ``name`` under ``root`` and return its path.

    The default mode fails when the table exists; pass ``mode='append'`` to add
    part files to an existing table (vouchers, purchase lines).
    """
    path = table_path(root, name)
    target = os.path.normpath(path.replace("file:", ""))
    for f in _inputs_of(df):
        if f == target or f.startswith(target + os.sep):
            raise ValueError(f"refusing to write {path}: the job reads it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    record = table_path(root, "sets")
    if not exists(spark, record):
        return 0, None
    row = spark.read.schema("number bigint, folder string").parquet(record).orderBy("number", "folder", ascending=False).first()
    return (row["number"], row["folder"]) if row else (0, None)


def latest_set(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete set of tables under ``root``."""
    _, folder = _newest(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete set of tables under {root}")
    return join(root, folder)


def write_set(tables: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None) -> str:
    """Write ``tables`` as a new set under ``root`` and return its folder; a failed write leaves the earlier set current."""
    spark = next(iter(tables.values())).sparkSession
    number = _newest(spark, root)[0] + 1
    folder = f"set-{number:06d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        write_table(df, join(root, folder), name, partition_by=(partition_by or {}).get(name))
    done = spark.createDataFrame([(number, folder)], "number bigint, folder string").coalesce(1)
    done.write.mode("append").parquet(table_path(root, "sets"))
    return join(root, folder)


def complete_sets(spark: SparkSession, root: str) -> list[str]:
    """Folders of all complete sets under ``root``, oldest first."""
    record = table_path(root, "sets")
    if not exists(spark, record):
        return []
    rows = spark.read.schema("number bigint, folder string").parquet(record).orderBy("number", "folder").collect()
    return [join(root, r["folder"]) for r in rows]


def read_newest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as the newest set that holds it has it; for tables that each run writes whole."""
    for folder in reversed(complete_sets(spark, root)):
        if exists(spark, table_path(folder, name)):
            return spark.read.parquet(table_path(folder, name))
    raise FileNotFoundError(f"no complete set under {root} holds {name}")


def read_all_parts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of table ``name`` in all complete sets; for tables to which runs only add."""
    parts = [table_path(folder, name) for folder in complete_sets(spark, root)]
    parts = [p for p in parts if exists(spark, p)]
    if not parts:
        raise FileNotFoundError(f"no complete set under {root} holds {name}")
    return spark.read.parquet(*parts)
