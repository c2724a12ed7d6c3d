"""The shop's books: tables that several jobs change together, run after run.

The books are a folder of table sets (``sources.sinks``).  A run reads them as
the last complete run left them and publishes everything it changes as one new
set, so nobody sees a half-made change, a run that breaks off changes nothing,
and it is simply started again.  Small tables (shoppers, cards, products, stock)
are written whole; orders, order lines, vouchers and purchase lines only grow, so
a run writes just what it adds.  One run at a time may write to the books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import booking, catalog, loyalty
from martlake.session import checkpoint
from martlake.sources.sinks import read_all_parts, read_newest, write_set
from martlake.sources.tables import table_path

WHOLE = ("shoppers", "loyalty_cards", "products", "stock_levels")
GROWING = ("orders", "order_lines", "vouchers", "purchase_lines")


def open_books(books: str, tables: dict[str, DataFrame]) -> str:
    """Start the books with clean tables, any of ``WHOLE`` and ``GROWING``."""
    if unknown := set(tables) - {*WHOLE, *GROWING}:
        raise ValueError(f"the books hold no tables {sorted(unknown)}")
    return write_set(tables, books)


def table(spark: SparkSession, books: str, name: str) -> DataFrame:
    """Table ``name`` as the last complete run left it."""
    return (read_newest if name in WHOLE else read_all_parts)(spark, books, name)


def month_start(spark: SparkSession, books: str, requests: DataFrame, as_of="2024-12-01", birth_month: int = 12) -> DataFrame:
    """Open waiting accounts, re-tier all cards and issue birthday vouchers; return a row per card."""
    now = {name: table(spark, books, name) for name in ("shoppers", "loyalty_cards", "orders", "vouchers")}
    done = loyalty.month_start(
        now["shoppers"], now["loyalty_cards"], now["orders"], now["vouchers"], checkpoint(requests), as_of, birth_month
    )
    changed = {"shoppers": done.shoppers, "loyalty_cards": done.cards, "vouchers": done.vouchers}
    folder = write_set(changed | {"rejected": done.rejected, "month_start": done.report}, books)
    return spark.read.parquet(table_path(folder, "month_start"))


def book_orders(spark: SparkSession, books: str, incoming: DataFrame, lines: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Book incoming orders with their lines, stock and tiers; return a row per order."""
    now = {name: table(spark, books, name) for name in ("orders", "shoppers", "stock_levels", "loyalty_cards")}
    done = booking.book_orders(
        now["orders"], now["shoppers"], now["stock_levels"], now["loyalty_cards"], checkpoint(incoming), checkpoint(lines), as_of
    )
    changed = {"orders": done.orders, "order_lines": done.lines, "stock_levels": done.stock, "loyalty_cards": done.cards}
    folder = write_set(changed | {"bookings": done.report}, books)
    return spark.read.parquet(table_path(folder, "bookings"))


def launch_products(spark: SparkSession, books: str, requests: DataFrame, categories: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Register new products, open their stock records and order their first shelf fill; return a row per requested product."""
    now = {name: table(spark, books, name) for name in ("products", "stock_levels")}
    done = catalog.launch_products(now["products"], categories, now["stock_levels"], checkpoint(requests), as_of)
    changed = {"products": done.products, "stock_levels": done.stock, "purchase_lines": done.purchases}
    folder = write_set(changed | {"launches": done.report}, books)
    return spark.read.parquet(table_path(folder, "launches"))
