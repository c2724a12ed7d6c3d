"""Declared schemas and readers for the raw supermarket tables.

Raw files are always read with a declared schema: no inference pass over the
data, and a file whose columns drift from the contract fails loudly instead of
silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlake.session import use_small_tasks

S, D, TS = T.StringType(), T.DateType(), T.TimestampType()
I, L, B = T.IntegerType(), T.LongType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(("customer_id", S), ("name", S)),
    "loyalty_cards": _schema(("customer_id", S), ("birth_date", D), ("issued_on", D), ("tier", S)),
    "product_categories": _schema(("category_id", S), ("category_name", S)),
    "products": _schema(
        ("product_id", S), ("product_name", S), ("manufacturer", S), ("list_price", L), ("category_id", S)
    ),
    "stock_levels": _schema(("product_id", S), ("max_qty", I), ("on_hand", I), ("pending_qty", I)),
    "promotions": _schema(
        ("promo_id", S), ("kind", S), ("pct", I), ("start_date", D), ("end_date", D), ("quota", I),
        ("active", B), ("product_id", S), ("product_b", S), ("tier", S),
    ),
    "store_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_date", D), ("total", L), ("payment_method", S),
        ("status", S), ("channel", S), ("ship_address", S), ("ship_status", S), ("loaded_at", TS),
    ),
    "order_lines": _schema(("order_id", S), ("product_id", S), ("qty", I)),
    "order_requests": _schema(
        ("seq", L), ("requested_at", TS), ("action", S), ("order_id", S), ("product_id", S), ("qty", I)
    ),
    "stock_movements": _schema(
        ("movement_id", L), ("ts", TS), ("product_id", S), ("delta", I), ("source", S), ("received_at", TS)
    ),
    "vouchers": _schema(
        ("customer_id", S), ("code", S), ("amount", L), ("valid_from", D), ("valid_to", D), ("campaign", S)
    ),
    "purchase_lines": _schema(
        ("po_id", S), ("po_date", D), ("product_id", S), ("ordered_qty", I), ("delivered_qty", I)
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a file or a folder of part files)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the raw tables under one folder: ``Tables(spark, root).store_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        use_small_tasks(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
