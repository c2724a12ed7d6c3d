"""Connected components of a large graph by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import checkpoint

BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """``df`` for the side of a join that may be sent to every executor: only when its counted rows are few.

    ``df`` must be stored already, since it is counted first; beyond the bound the join shuffles as usual.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def component_labels(edges: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every node of ``edges`` (``a``, ``b``): the smallest node reachable from it.

    In each pass a node takes the smallest label among its neighbours and then
    the label of that label, so paths shorten by half or better; the labels are
    stored after each pass, until none changes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    both = checkpoint(both.toDF("a", "b"))
    labels = checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("label")))
    while True:
        near = both.join(labels.toDF("b", "other"), "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
        better = labels.join(near, "node").select("node", F.least("label", "other").alias("new"), "label")
        target = labels.toDF("new", "further")
        stepped = checkpoint(better.join(target, "new").select("node", F.least("new", "further").alias("new"), "label"))
        labels = stepped.select("node", F.col("new").alias("label"))
        if stepped.where("new <> label").isEmpty():
            return labels
