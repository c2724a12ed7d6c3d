"""Frequent items in bounded memory, with Spark's own frequency sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Items with count >= support * n; none below (support - error) * n; estimates within error * n.

    At most 1 / (support - error) items can reach the lower bound, so that many
    are asked of the sketch, which tracks enough items for half the error.
    """
    most, tracked = math.ceil(1 / (support - error)), max(10_000, math.ceil(8 / error))
    top = df.agg(F.expr(f"approx_top_k(cast(`{key}` as string), {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    items = top.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") >= F.col("n") * (support - error / 2)).select(F.col("t.item").alias(key), F.col("t.count").alias("count_est"))
