"""Warehouse and merchandising jobs over the raw tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import catalog as cat
from martlake.operators import forecast as fc
from martlake.operators import stock as ops
from martlake.operators.reports import sold_lines
from martlake.plans.clean import clean_lines, current_orders
from martlake.session import checkpoint
from martlake.sources.tables import Tables


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.product_catalog(t.products, t.product_categories, t.stock_levels).drop("category_known")


def low_stock(spark: SparkSession, root: str, threshold_pct: int = 50) -> DataFrame:
    return ops.low_stock(Tables(spark, root).stock_levels, threshold_pct)


def open_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.open_purchase_lines(Tables(spark, root).purchase_lines)


def replenishment_run(spark: SparkSession, root: str, as_of="2024-12-31", threshold_pct: int = 50) -> DataFrame:
    t = Tables(spark, root)
    return ops.plan_replenishment(t.stock_levels, t.products, t.purchase_lines, as_of, threshold_pct)


def purchase_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.purchase_fill_rate(t.purchase_lines, t.products)


def stock_projection(spark: SparkSession, root: str, as_of="2024-12-31") -> DataFrame:
    t = Tables(spark, root)
    return ops.stock_projection(
        t.stock_levels, t.purchase_lines, current_orders(t.store_orders),
        clean_lines(t.order_lines, t.store_orders, t.products), as_of,
    )


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.stock_history(t.stock_levels, t.stock_movements)


def late_movements_report(spark: SparkSession, root: str, max_delay_seconds: int = 3600) -> DataFrame:
    return ops.late_movements(Tables(spark, root).stock_movements, max_delay_seconds)


def duplicate_movements(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_movements(Tables(spark, root).stock_movements)


def serial_stock_allocation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.serial_stock_allocation(
        t.stock_levels, current_orders(t.store_orders), clean_lines(t.order_lines, t.store_orders, t.products)
    )


def _demand_history(spark: SparkSession, root: str):
    """Daily units per product of non-returned orders, planned promotion days, and the history's first and last day."""
    t = Tables(spark, root)
    sold = sold_lines(current_orders(t.store_orders), clean_lines(t.order_lines, t.store_orders, t.products))
    # Materialised once in the shared checkpoint folder: the span, the training features and the
    # forecast features all read it, instead of each re-deriving it from the raw tables.
    units = checkpoint(fc.daily_units(sold))
    span = units.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    return units, fc.promotion_days(t.promotions), span["first"], span["last"]


def forecast_product_demand(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Forecast units per product for the ``horizon`` days after the last order day."""
    units, promos, first_day, last_day = _demand_history(spark, root)
    return fc.forecast_demand(units, promos, first_day, last_day, horizon)


def forecast_backtest(spark: SparkSession, root: str, horizon: int = 28) -> fc.Backtest:
    """Held-out error of the demand model on the last ``horizon`` days, next to a naive forecast."""
    units, promos, first_day, last_day = _demand_history(spark, root)
    return fc.backtest(units, promos, first_day, last_day, horizon)
