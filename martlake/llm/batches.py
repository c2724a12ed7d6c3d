"""Small helpers for functions that work on Arrow record batches inside Spark tasks."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_ROWS = 512  # rows handed on at once, so that one batch of long texts never becomes one huge batch of results


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_batches(df: DataFrame, work, schema: str) -> DataFrame:
    """``mapInArrow`` for rows with long texts: a thousand rows a batch, unless the session chose a number itself.

    Applied directly to a result of its own, it runs both functions in one
    Python worker; Spark would start, and keep, one worker a core for each.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_ROWS) == "10000":
        conf.set(BATCH_ROWS, "1000")
    source, before = vars(df).get("_mapped_from", (df, None))
    whole = work if before is None else lambda batches: work(before(batches))
    mapped = source.mapInArrow(whole, schema)
    vars(mapped)["_mapped_from"] = (source, whole)
    return mapped


def schema_with(df: DataFrame, added: list[tuple[str, str]], keep: list[str] | None = None) -> str:
    """DDL of ``df`` with the columns ``added`` (name, type) at the end, replacing any of the same name."""
    names = {name for name, _ in added}
    fields = [f for f in df.schema.fields if f.name not in names and (keep is None or f.name in keep)]
    columns = [*[(f.name, f.dataType.simpleString()) for f in fields], *added]
    return ", ".join("`" + name.replace("`", "``") + "` " + kind for name, kind in columns)


def batch_with(batch: pa.RecordBatch, added: list[tuple[str, pa.Array]], keep: list[str] | None = None) -> pa.RecordBatch:
    """``batch`` with the arrays ``added`` at the end, replacing any of the same name."""
    names = {name for name, _ in added}
    kept = [i for i, n in enumerate(batch.schema.names) if n not in names and (keep is None or n in keep)]
    return pa.RecordBatch.from_arrays(
        [*[batch.column(i) for i in kept], *[a for _, a in added]],
        [*[batch.schema.names[i] for i in kept], *[n for n, _ in added]],
    )


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """The texts of a column, null as empty text."""
    return [t or "" for t in column(batch, name).to_pylist()]


def pieces(batches):
    """The same rows in batches of at most ``PIECE_ROWS``."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(at, PIECE_ROWS)


def int_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def with_checksum(df: DataFrame, ids: str = "ids", name: str = "ids_crc32") -> DataFrame:
    """Replace the list column ``ids`` by the unsigned CRC-32 of its little-endian unsigned 32-bit integers."""
    df = df.drop(name) if name in df.columns else df

    def work(batches):
        for batch in batches:
            lists = column(batch, ids)
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<u4")).cast("B")
            ends = lists.offsets.to_numpy().tolist()
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch_with(batch, [(name, pa.array(sums, pa.int64()))], [c for c in batch.schema.names if c != ids])

    return map_batches(df, work, schema_with(df, [(name, "bigint")], [c for c in df.columns if c != ids]))
