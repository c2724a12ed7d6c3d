"""Sales-statistics jobs over the raw tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import reports as ops
from martlake.plans.clean import clean_lines, current_orders
from martlake.sources.tables import Tables


def _orders_lines(t: Tables) -> tuple[DataFrame, DataFrame]:
    return current_orders(t.store_orders), clean_lines(t.order_lines, t.store_orders, t.products)


def _sold(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Clean orders, and raw lines that sell something; product sales look products up after summing."""
    return current_orders(t.store_orders), t.order_lines.where("qty > 0")


def daily_revenue(spark: SparkSession, root: str, day=None) -> DataFrame:
    return ops.daily_revenue(current_orders(Tables(spark, root).store_orders), day)


def sales_by_segment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.sales_by_segment(current_orders(t.store_orders), t.loyalty_cards)


def product_sales_by_product(spark: SparkSession, root: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    t = Tables(spark, root)
    return ops.product_sales(*_sold(t), t.products, None, start, end, "product_id")


def product_sales_by_category(spark: SparkSession, root: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    t = Tables(spark, root)
    return ops.product_sales(*_sold(t), t.products, t.product_categories, start, end, "category_id")


def product_sales_by_manufacturer(spark: SparkSession, root: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    t = Tables(spark, root)
    return ops.product_sales(*_sold(t), t.products, None, start, end, "manufacturer")


def product_abc_classes(spark: SparkSession, root: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Products in classes A, B and C by revenue, to decide on shelf space and stock control."""
    t = Tables(spark, root)
    return ops.product_abc_classes(*_sold(t), t.products, start, end)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_revenue(current_orders(Tables(spark, root).store_orders))


def category_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.category_revenue_rollup(*_orders_lines(t), t.products)


def top_products_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return ops.top_products_per_category(*_sold(t), t.products, k)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_mix(current_orders(Tables(spark, root).store_orders))


def delivery_backlog(spark: SparkSession, root: str, as_of="2024-12-31") -> DataFrame:
    return ops.delivery_backlog(current_orders(Tables(spark, root).store_orders), as_of)


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.return_rate_by_product(*_orders_lines(t))


def returned_quantities(spark: SparkSession, root: str, order_id=None) -> DataFrame:
    t = Tables(spark, root)
    return ops.returned_quantities(current_orders(t.store_orders), t.order_lines, order_id)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return ops.cohort_retention(current_orders(Tables(spark, root).store_orders))


def basket_pair_counts(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return ops.basket_pair_counts(*_orders_lines(t), min_orders)


def approx_distinct_buyers(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    t = Tables(spark, root)
    return ops.approx_distinct_buyers(*_orders_lines(t), year)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_order_value_quantiles(current_orders(Tables(spark, root).store_orders))


def approx_heavy_hitters(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    from martlake.operators.sketches import heavy_hitters

    return heavy_hitters(Tables(spark, root).order_lines, "product_id", support)
