"""Merchandising: the product catalog and product registration."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import as_date
from martlake.operators.stock import purchase_order_id
from martlake.session import checkpoint


@dataclass
class Launch:
    """Outputs of one launch: whole products and stock tables, purchase lines to add, and a row per requested product."""

    products: DataFrame
    stock: DataFrame
    purchases: DataFrame
    report: DataFrame


def product_catalog(products: DataFrame, categories: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per product with its trimmed category name and current stock.

    ``category_known`` flags products whose category id is not in the category table.
    """
    names = categories.select("category_id", F.trim("category_name").alias("category_name"), F.lit(True).alias("_cat"))
    return (
        products.join(names, "category_id", "left")
        .join(stock.select("product_id", "max_qty", "on_hand"), "product_id", "left")
        .select(
            "product_id", "product_name", "manufacturer", "list_price", "category_id", "category_name",
            "max_qty", "on_hand", F.col("_cat").isNotNull().alias("category_known"),
        )
    )


def register_products(
    products: DataFrame, categories: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add requested products (seq plus product columns).

    Rejects ``duplicate_product`` when the id exists or an earlier request
    was accepted for it, and ``unknown_category`` when the category is not
    known.  Returns ``(products, rejected)``.
    """
    have = products.select("product_id").distinct().withColumn("_exists", F.lit(True))
    cats = categories.select("category_id").distinct().withColumn("_cat", F.lit(True))
    checked = requests.join(have, "product_id", "left").join(cats, "category_id", "left")
    ok_category = F.col("_cat").isNotNull()
    first_ok = F.min(F.when(ok_category, F.col("seq"))).over(Window.partitionBy("product_id"))
    reason = (
        F.when(F.col("_exists").isNotNull(), F.lit("duplicate_product"))
        .when(F.col("_first_ok") < F.col("seq"), F.lit("duplicate_product"))
        .when(~ok_category, F.lit("unknown_category"))
    )
    decided = checked.withColumn("_first_ok", first_ok).withColumn("reason", reason)
    cols = products.columns
    accepted = decided.where(F.col("reason").isNull()).select(*cols)
    rejected = decided.where(F.col("reason").isNotNull()).select("seq", *cols, "reason")
    return products.unionByName(accepted), rejected


def launch_products(
    products: DataFrame, categories: DataFrame, stock: DataFrame, requests: DataFrame, as_of: str | dt.date = "2024-12-31"
) -> Launch:
    """Register requested products (product columns and ``max_qty``), open their stock records and order the first shelf fill.

    A product that is requested several times is registered once; where its
    requests disagree, one with a known category counts before others, then the
    smallest by its columns.  A product with a ``max_qty`` gets a stock record
    with nothing on hand, and that quantity is ordered from its manufacturer if
    above zero.  A product that has a stock record already keeps it, and nothing
    is ordered.  Registered products are not registered again, so a repeated
    launch changes nothing.

    The report: ``product_id``, ``outcome`` (``REGISTERED``,
    ``unknown_category``, ``already_registered`` or ``missing_id``), and
    ``po_id`` and ``order_qty`` where something is ordered.
    """
    d = as_date(as_of)

    def ids(table: DataFrame, key: str, flag: str) -> DataFrame:
        return table.select(key).distinct().withColumn(flag, F.lit(True))

    wanted = requests.join(ids(categories, "category_id", "_category"), "category_id", "left")
    details = [c for c in (*products.columns, "max_qty") if c != "product_id"]
    first = F.min(F.struct(F.col("_category").isNull().alias("_unknown"), *details)).alias("_first")
    once = wanted.groupBy("product_id").agg(first).select("product_id", "_first.*")
    outcome = (
        F.when(F.col("product_id").isNull(), "missing_id").when(F.col("_have").isNotNull(), "already_registered")
        .when(F.col("_unknown"), "unknown_category").otherwise("REGISTERED")
    )
    checked = once.join(ids(products, "product_id", "_have"), "product_id", "left").join(ids(stock, "product_id", "_stocked"), "product_id", "left")
    decided = checked.withColumn("outcome", outcome)
    opened = (F.col("outcome") == "REGISTERED") & F.col("_stocked").isNull() & F.col("max_qty").isNotNull()
    ordered = F.col("opened") & (F.col("max_qty") > 0)
    decided = checkpoint(decided.withColumn("opened", opened).select(
        "*", F.when(ordered, purchase_order_id(d)).alias("po_id"), F.when(ordered, F.col("max_qty").cast("bigint")).alias("order_qty")
    ))
    records = decided.where("opened").select("product_id", "max_qty", F.lit(0).alias("on_hand"))
    purchases = decided.where("po_id is not null").select(
        "po_id", F.lit(d).alias("po_date"), "product_id", F.col("order_qty").cast("int").alias("ordered_qty"), F.lit(0).alias("delivered_qty")
    )
    return Launch(
        products.unionByName(decided.where("outcome = 'REGISTERED'").select(*products.columns)),
        stock.unionByName(records, allowMissingColumns=True), purchases, decided.select("product_id", "outcome", "po_id", "order_qty"),
    )


LOAD_CATALOG_SQL = """
SELECT p.product_id, p.product_name, p.manufacturer, p.list_price, p.category_id, trim(c.category_name) AS category_name,
       s.max_qty, s.on_hand
FROM products p LEFT JOIN product_categories c USING (category_id) LEFT JOIN stock_levels s USING (product_id)
"""
