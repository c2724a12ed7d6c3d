"""Shared cleaning plans: current order versions and validated order lines.

Most jobs start from these two DataFrames, so they are written once here and
kept lazy; Catalyst prunes them to the columns each job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.labels import channel_code, payment_code, ship_code, status_code

ROWS_PER_TASK = 700_000

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "total", "payment_method",
    "status", "channel", "ship_address", "ship_status", "loaded_at",
]


def latest_versions(store_orders: DataFrame) -> DataFrame:
    """The latest ``loaded_at`` row of each order_id, raw labels kept.

    Rows equal in (order_id, loaded_at) are copies, so any of them may win.
    ``row_number() == 1`` lets Spark insert a partial group-limit before the
    shuffle, so each map task already drops superseded versions and repeats.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("loaded_at").desc())
    return (
        store_orders.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def map_order_labels(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace the four label columns by their codes (``keep`` names extra columns to carry along)."""
    return orders.select(
        "order_id", "customer_id", "order_date", "total",
        payment_code("payment_method").alias("payment_method"),
        status_code("status").alias("status"),
        channel_code("channel").alias("channel"),
        "ship_address",
        ship_code("ship_status").alias("ship_status"),
        "loaded_at",
        *keep,
    )


def current_orders(store_orders: DataFrame) -> DataFrame:
    """The clean orders table: one current version per order, labels mapped to codes."""
    return map_order_labels(latest_versions(store_orders))


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of a stored table, dealt by ``key`` to tasks of about ``ROWS_PER_TASK`` rows at most.

    Adaptive execution merges shuffle partitions by their compressed size.  Ids
    compress so well that a task would get millions of rows, whose joins and sums
    take thirty times that size in memory.  Tables that fit one task are left to
    it.  Never fewer partitions than the session's, so that other tables dealt by
    ``key`` meet these without another shuffle.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return rows if tasks < 2 else rows.repartition(max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


def order_ids(store_orders: DataFrame) -> DataFrame:
    """Distinct order ids that occur in the raw headers."""
    return store_orders.select("order_id").distinct()


def classify_lines(order_lines: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: null when valid, else the first failing check.

    Checks in order: unknown_order, unknown_product, bad_qty (qty <= 0).
    Both lookups are existence joins against de-duplicated keys, so a raw line
    is never multiplied.
    """
    known_orders = order_ids(store_orders).withColumn("_order_ok", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True))
    return (
        order_lines.join(known_orders, "order_id", "left")
        .join(known_products, "product_id", "left")
        .select(
            "order_id", "product_id", "qty",
            F.when(F.col("_order_ok").isNull(), F.lit("unknown_order"))
            .when(F.col("_product_ok").isNull(), F.lit("unknown_product"))
            .when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit("bad_qty"))
            .alias("reason"),
        )
    )


def clean_lines(order_lines: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order_id, product_id) of valid raw lines, qty summed as bigint.

    The quantity filter reaches the file scan, and lines are summed before the
    product lookup, so no step gathers all raw lines of a best seller.  The
    lookups are inner joins with distinct keys: a caller's choice of orders
    passes through them down to the scan.
    """
    summed = (
        dealt_by(order_lines, "order_id").where(F.col("qty") > 0)
        .join(order_ids(store_orders), "order_id")
        .groupBy("order_id", "product_id")
        .agg(F.sum(F.col("qty").cast("bigint")).alias("qty"))
    )
    return summed.join(products.select("product_id").distinct(), "product_id").select("order_id", "product_id", "qty")


def quarantined_lines(order_lines: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every invalid raw line with the reason it failed; repeats stay separate rows."""
    return classify_lines(order_lines, store_orders, products).where(F.col("reason").isNotNull())


def valid_raw_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines with qty > 0 and a known product, repeats included (not summed)."""
    known = products.select("product_id").distinct()
    return order_lines.where(F.col("qty") > 0).join(known, "product_id", "left_semi")
