"""Daily revenue from a stream of order versions, where a revision replaces its earlier contribution.

The stream keeps the newest version of each order (``streaming.versions``);
the report counts the orders that stand now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.functions.labels import status_code
from martlake.operators.reports import DAILY_REVENUE_SQL
from martlake.streaming.versions import counting_versions, start_versions

VERSION = "loaded_at: timestamp, order_date: date, total: bigint, counted: boolean"


def start_order_revenue(orders: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep and publish the newest version (greatest ``loaded_at``) of every order.

    An order counts when its status code is known and not RETURNED.
    """
    status = status_code("status")
    version = F.struct(
        "loaded_at", "order_date", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(status != "RETURNED", F.lit(False)).alias("counted"),
    )
    return start_versions(orders, "order_id", version, True, out, checkpoint, trigger)


def published_order_revenue(spark: SparkSession, out: str) -> DataFrame:
    """The daily report over the newest versions; days without a counted order have no row."""
    newest = counting_versions(spark, out, "order_id", VERSION, newest=True)
    return newest.where("counted").groupBy("order_date").agg(F.count("*").alias("order_count"), F.sum("total").alias("revenue"))


# The stream over all order versions must equal the daily report over current versions.
ORDER_REVENUE_STREAM_SQL = DAILY_REVENUE_SQL
