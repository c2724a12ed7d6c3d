"""Runs over the shop's books: dependent changes in one go, repeated runs, and runs that break off."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from martlake.jobs import desk
from martlake.sources import sinks
from martlake.sources.tables import SCHEMAS
from tests.compare import spark_rows

MAY = dt.date(2024, 5, 20)
REQUEST = "seq bigint, action string, customer_id string, name string, tier string, issued_on date, birth_date date, has_card boolean"
ORDER = "order_id string, customer_id string, order_date date, total bigint, status string, loaded_at timestamp"


def _order(order_id, customer, total, status="SUCCESS"):
    return (order_id, customer, MAY, total, status, dt.datetime(2024, 5, 20))


@pytest.fixture
def books(spark):
    """Made-up books: one member, one shopper without a card, two products."""
    folder = tempfile.mkdtemp(prefix="books-")
    rows = {
        "shoppers": [("01", "An"), ("02", "Bình")],
        "loyalty_cards": [("01", dt.date(1990, 6, 1), None, "Vàng")],
        "stock_levels": [("P1", 10, 5, None), ("P2", 10, 5, None)],
        "products": [("P1", "Tea", "Lan", 10, "C1"), ("P2", "Rice", None, 20, "C1")],
        "vouchers": [],
        "purchase_lines": [],
    }
    tables = {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
    tables["orders"] = spark.createDataFrame([_order("D1", "01", 6_000_000), _order("D2", "03", 20_000_000)], ORDER)
    tables["order_lines"] = spark.createDataFrame([("D1", "P1", 1)], "order_id string, product_id string, qty bigint")
    desk.open_books(folder, tables)
    return folder


def _state(spark, books):
    return {name: spark_rows(desk.table(spark, books, name)) for name in (*desk.WHOLE, *desk.GROWING)}


def test_month_start_reaches_newcomers_and_a_rerun_changes_nothing(spark, books):
    requests = spark.createDataFrame([
        (1, "C", "03", "Chi", None, MAY, dt.date(1980, 6, 30), True), (2, "C", "03", "Chi", None, MAY, None, True),
        (3, "C", "04", "Dung", None, None, None, False), (4, "X", "05", "Em", None, None, None, True),
    ], REQUEST)
    first = {tuple(r) for r in desk.month_start(spark, books, requests, "2024-06-01", 6).collect()}
    assert first == {("01", False, 6_000_000, "SILVER", 200_000), ("03", True, 20_000_000, "GOLD", 500_000)}
    after = _state(spark, books)
    assert len(after["shoppers"]) == 4 and len(after["vouchers"]) == 2
    again = {tuple(r) for r in desk.month_start(spark, books, requests, "2024-06-01", 6).collect()}
    assert again == {("01", False, 6_000_000, "SILVER", None), ("03", False, 20_000_000, "GOLD", None)}
    assert _state(spark, books) == after


def test_orders_are_booked_once_also_after_a_run_that_broke_off(spark, books, monkeypatch):
    orders = [
        _order("D3", "01", 10_000_000), _order("D3", "01", 10_000_000), _order("D4", None, 5), _order("D5", "09", 5),
        _order("D6", "02", 5, "CANCELLED"), _order("D1", "01", 6_000_000),
    ]
    lines = [("D3", "P1", 4), ("D3", "P1", 4), ("D3", "P2", 1), ("D4", "P1", 3), ("D4", "P9", 2), ("D5", "P2", 90), ("D6", "P2", 90), ("D1", "P1", 1)]
    incoming, sent = spark.createDataFrame(orders, ORDER), spark.createDataFrame(lines, "order_id string, product_id string, qty bigint")
    before = _state(spark, books)
    write, names = sinks.write_table, []

    def breaks_off(df, root, name, **options):
        names.append(name)
        if len(names) == 3:
            raise OSError("the disk is gone")
        return write(df, root, name, **options)

    monkeypatch.setattr(sinks, "write_table", breaks_off)
    with pytest.raises(OSError):
        desk.book_orders(spark, books, incoming, sent, "2024-06-01")
    assert _state(spark, books) == before
    monkeypatch.undo()

    report = {tuple(r) for r in desk.book_orders(spark, books, incoming, sent, "2024-06-01").collect()}
    assert report == {
        ("D3", "BOOKED", 5, 1, "GOLD"), ("D4", "BOOKED", 3, 1, None), ("D5", "unknown_customer", 0, 0, None),
        ("D6", "BOOKED", 0, 0, None), ("D1", "already_booked", 0, 0, None),
    }
    after = _state(spark, books)
    assert {r["product_id"]: r["on_hand"] for r in desk.table(spark, books, "stock_levels").collect()} == {"P1": -2, "P2": 4}
    assert sorted(r["order_id"] for r in desk.table(spark, books, "orders").collect()) == ["D1", "D2", "D3", "D4", "D6"]
    desk.book_orders(spark, books, incoming, sent, "2024-06-01")
    assert _state(spark, books) == after


def test_products_are_launched_once_with_stock_and_first_order(spark, books):
    asked = [
        ("P3", "Salt", " Lan ", 5, "C1", 40), ("P3", "Salt", " Lan ", 5, "C1", 40), ("P3", "Salt", "Aa", 5, "C9", 7), ("P4", "Soap", None, 5, "C1", 3),
        ("P5", "Oil", "Lan", 5, "C1", 0), ("P6", "Ink", "Lan", 5, "C1", None), ("P7", "Pen", "Lan", 5, "C9", 9), ("P8", "Cup", "Lan", 5, None, 9),
        ("P1", "Tea", "Lan", 10, "C1", 10), (None, "Bag", "Lan", 5, "C1", 9),
    ]
    requests = spark.createDataFrame(asked, "product_id string, product_name string, manufacturer string, list_price bigint, category_id string, max_qty int")
    categories = spark.createDataFrame([("C1", "Food"), ("C1", "Food")], SCHEMAS["product_categories"])
    report = {tuple(r) for r in desk.launch_products(spark, books, requests, categories, "2024-06-01").collect()}
    assert report == {
        ("P3", "REGISTERED", "PO-20240601-Lan", 40), ("P4", "REGISTERED", "PO-20240601-UNKNOWN", 3), ("P5", "REGISTERED", None, None),
        ("P6", "REGISTERED", None, None), ("P7", "unknown_category", None, None), ("P8", "unknown_category", None, None),
        ("P1", "already_registered", None, None), (None, "missing_id", None, None),
    }
    stock = {r["product_id"]: (r["max_qty"], r["on_hand"]) for r in desk.table(spark, books, "stock_levels").collect()}
    assert stock == {"P1": (10, 5), "P2": (10, 5), "P3": (40, 0), "P4": (3, 0), "P5": (0, 0)}
    after = _state(spark, books)
    assert len(after["products"]) == 6 and len(after["purchase_lines"]) == 2
    again = desk.launch_products(spark, books, requests, categories, "2024-06-02").collect()
    assert {r["outcome"] for r in again} == {"already_registered", "unknown_category", "missing_id"}
    assert _state(spark, books) == after


def test_books_hold_known_tables_only(spark, books):
    with pytest.raises(ValueError):
        desk.open_books(books, {"prices": spark.range(1)})
    with pytest.raises(FileNotFoundError):
        desk.table(spark, tempfile.mkdtemp(prefix="no-books-"), "orders")
