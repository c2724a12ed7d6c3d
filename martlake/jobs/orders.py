"""Order-handling jobs over the raw tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import orders as ops
from martlake.operators import reports
from martlake.plans.clean import clean_lines, current_orders, map_order_labels
from martlake.sources.tables import Tables


def order_changes(spark: SparkSession, root: str) -> ops.OrderChanges:
    """The queued order requests applied to the clean orders, lines and stock."""
    t = Tables(spark, root)
    return ops.apply_order_requests(
        current_orders(t.store_orders),
        clean_lines(t.order_lines, t.store_orders, t.products),
        t.products,
        t.stock_levels,
        t.order_requests,
    )


def apply_order_requests(spark: SparkSession, root: str) -> DataFrame:
    return order_changes(spark, root).lines


def apply_order_requests_orders(spark: SparkSession, root: str) -> DataFrame:
    return order_changes(spark, root).orders.select("order_id", "total", "status")


def apply_order_requests_stock(spark: SparkSession, root: str) -> DataFrame:
    return order_changes(spark, root).stock.select("product_id", "max_qty", "on_hand")


def apply_order_requests_rejected(spark: SparkSession, root: str) -> DataFrame:
    return order_changes(spark, root).rejected


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Orders table before and after the queued changes."""
    t = Tables(spark, root)
    before = current_orders(t.store_orders).select("order_id", "total", "status")
    after = apply_order_requests_orders(spark, root)
    return ops.snapshot_diff(before, after, ["order_id"])


def restock_returns(spark: SparkSession, root: str) -> DataFrame:
    """Stock after putting back every currently returned order."""
    t = Tables(spark, root)
    returned = current_orders(t.store_orders).where(F.col("status") == "RETURNED").select("order_id")
    return ops.restock_returns(t.stock_levels, t.order_lines, returned)


def decrement_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock after applying every sale movement of the feed as a decrement."""
    t = Tables(spark, root)
    stock, _ = ops.decrement_stock(t.stock_levels, ops.sale_requests(t.stock_movements))
    return stock.select("product_id", "on_hand")


def decrement_stock_rejected(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, rejected = ops.decrement_stock(t.stock_levels, ops.sale_requests(t.stock_movements))
    return rejected


def repeat_request_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ops.repeat_request_conflicts(Tables(spark, root).order_requests)


def order_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each order with its period of validity, so that a past report can be repeated."""
    return ops.version_history(map_order_labels(Tables(spark, root).store_orders))


def restate_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue before and after the queued order changes."""
    before = current_orders(Tables(spark, root).store_orders)
    return reports.restated_revenue(before, order_changes(spark, root).orders)
