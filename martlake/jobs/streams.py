"""Streaming jobs run over the raw tables folder until they have caught up.

Each call streams the movement (or order) table, waits until everything present
has been processed, and returns the result table.  With ``run`` naming a shared
folder, a later call continues there and reads only what has arrived since;
without it, the run starts afresh under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.sources.tables import Tables
from martlake.streaming import orders as order_stream
from martlake.streaming import stock as st
from martlake.streaming.common import read_stream, run_dir, run_until_caught_up

FILES_PER_BATCH = 1000  # so that the first micro-batch over a long history is not all of it


def _movements(spark: SparkSession, root: str, run: str, *tables: str, threshold_pct: int = 50) -> str:
    """Catch up with the movement feed in ``run``, advancing only ``tables``; return the folder that holds them."""
    out, cp = st.outputs(run)
    stream = read_stream(spark, root, "stock_movements", FILES_PER_BATCH)
    run_until_caught_up(
        st.start_with_opening(Tables(spark, root).stock_levels, stream, out, cp, tables=tables, threshold_pct=threshold_pct)
    )
    return out


def stock_balance_stream(spark: SparkSession, root: str, threshold_pct: int = 50, run: str | None = None) -> DataFrame:
    """Stock on hand per product after every movement received so far."""
    out = _movements(spark, root, run or run_dir(spark, "stock-balance"), "balance", "days")
    return st.published_balance(spark, out, threshold_pct)


def stock_balance_by_day(
    spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2024-12-31", run: str | None = None
) -> DataFrame:
    """Stock on hand per product at the end of each day; may continue a run of ``stock_balance_stream``."""
    return st.published_balance_by_day(spark, _movements(spark, root, run or run_dir(spark, "stock-balance"), "balance", "days"), start, end)


def movement_windows_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Net movement per product and hour; windows that have become final are appended to a table of their own."""
    out = _movements(spark, root, run or run_dir(spark, "movement-windows"), "windows")
    st.append_final_windows(spark, out)
    return st.published_windows(spark, out)


def source_activity_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Movements per till or system and day."""
    return st.published_activity(spark, _movements(spark, root, run or run_dir(spark, "source-activity"), "activity"))


def low_stock_alerts_stream(spark: SparkSession, root: str, threshold_pct: int = 50, run: str | None = None) -> DataFrame:
    """The first moment at which each product ran low."""
    run = run or run_dir(spark, "low-stock-alerts")
    return st.published_alerts(spark, _movements(spark, root, run, "alerts", threshold_pct=threshold_pct))


def order_revenue_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    out, cp = st.outputs(run or run_dir(spark, "order-revenue"))
    run_until_caught_up(order_stream.start_order_revenue(read_stream(spark, root, "store_orders"), out, cp))
    return order_stream.published_order_revenue(spark, out)
