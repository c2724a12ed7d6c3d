"""Running totals that stay parallel when one key is hot.

A running sum over ``Window.partitionBy(key).orderBy(...)`` puts every row of
a key into one task, so a product or promotion that owns a third of the rows
would serialise the job.  ``sum_before`` splits each key by a coarse bucket
that grows with the sort order (a day, say): per-bucket totals are summed per
key over buckets (one row per key and bucket), and the within-bucket running
sum is partitioned by (key, bucket).  No task ever holds more than one bucket
of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import checkpoint


def sum_before(
    df: DataFrame, keys: list[str], order: list[str | Column], value: str, bucket: Column, name: str = "_before"
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over earlier rows of the same ``keys``.

    Rows are ordered by ``order``, which must be unique within a key;
    ``bucket`` must be non-decreasing along that order.
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_bucket_total")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        b.withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0)))
        .join(offsets, [*keys, "_bucket"], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_inner")).cast("bigint"))
        .drop("_bucket", "_offset", "_inner")
    )


def ranked_totals(df: DataFrame, order: list[Column], value: str) -> tuple[DataFrame, int]:
    """``df`` with ``rank`` (from 1) and ``before`` (``value`` summed over better ranks) in one global order, and the total.

    Rows are dealt to ranges of the order.  Ranks and sums run inside each range
    and are moved up by what the ranges before it hold; only one row per range
    comes to the driver.
    """
    placed = checkpoint(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    rows, total, moved = 0, 0, []
    for r in placed.groupBy("_range").agg(F.count("*").alias("n"), F.sum(value).alias("v")).orderBy("_range").collect():
        moved.append((r["_range"], rows, total))
        rows, total = rows + r["n"], total + (r["v"] or 0)
    offsets = df.sparkSession.createDataFrame(moved, "_range int, _rows bigint, _total bigint")
    along = Window.partitionBy("_range").orderBy(*order)
    ranked = placed.withColumn("rank", F.row_number().over(along)).withColumn(
        "before", F.coalesce(F.sum(value).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return ranked.join(offsets, "_range").select(
        *df.columns, (F.col("rank") + F.col("_rows")).alias("rank"), (F.col("before") + F.col("_total")).cast("bigint").alias("before")
    ), total


def sums_until(daily: DataFrame, points: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``points`` (``key``, ``day``) with ``so_far``, the sum of ``value`` in ``daily`` up to and including that day.

    The points are sorted in among the days of their key, so a period of any
    length costs two of them and no join over ranges of dates.
    """
    marks = points.select(key, day).distinct().select(key, day, F.lit(0).cast("bigint").alias(value), F.lit(True).alias("_asked"))
    timeline = daily.select(key, day, F.col(value).cast("bigint").alias(value), F.lit(False).alias("_asked")).unionByName(marks)
    so_far = F.sum(value).over(Window.partitionBy(key).orderBy(day))
    return timeline.withColumn("so_far", so_far).where("_asked").select(key, day, "so_far")
