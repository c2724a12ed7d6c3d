"""Small hand-built examples for rules that the generated tables rarely hit."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import unicodedata

import pytest

from martlake.functions.labels import tier_code
from martlake.operators import loyalty, reports
from martlake.operators.orders import decrement_stock
from martlake.operators.stock import reconcile_stock
from martlake.sources.sinks import write_table
from martlake.sources.tables import read_table

D = dt.date


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, total bigint, status string")


def test_daily_revenue_for_one_day(spark):
    # Made-up orders: a null total, a returned order, a null status.
    orders = _orders(spark, [
        ("DH1", None, D(2024, 1, 1), 100, "SUCCESS"), ("DH2", "01", D(2024, 1, 1), None, "PROCESSING"),
        ("DH3", None, D(2024, 1, 2), 70, "RETURNED"), ("DH4", None, D(2024, 1, 1), 5, None),
    ])
    assert [tuple(r) for r in reports.daily_revenue(orders, "2024-01-01").collect()] == [(D(2024, 1, 1), 2, 100)]
    # A day holding only returned orders reports nothing; a day without any order is an error.
    assert reports.daily_revenue(orders, "2024-01-02").count() == 0
    with pytest.raises(ValueError):
        reports.daily_revenue(orders, "2024-01-03")


def test_tier_thresholds_are_inclusive_and_the_window_is_one_year(spark):
    # Made-up cards and orders on the tier boundaries and on both edges of the one-year window.
    cards = spark.createDataFrame(
        [(c, None, None, None) for c in ["01", "02", "03", "04", "05", "06", "07"]],
        "customer_id string, birth_date date, issued_on date, tier string",
    )
    orders = _orders(spark, [
        ("A", "01", D(2023, 12, 31), 50_000_000, "SUCCESS"),
        ("B", "02", D(2024, 6, 1), 49_999_999, "RETURNED"),
        ("C", "03", D(2023, 12, 30), 90_000_000, "SUCCESS"),
        ("D", "04", D(2024, 3, 1), 1_000_000, "SUCCESS"),
        ("E", "05", D(2024, 3, 1), 999_999, "SUCCESS"),
        ("F", "05", D(2024, 3, 2), None, "SUCCESS"),
        ("G", "06", D(2025, 3, 2), 30_000_000, "SUCCESS"),
    ])
    got = {r["customer_id"]: (r["tier"], r["spend"]) for r in loyalty.retier_all(cards, orders, "2024-12-31").collect()}
    assert got == {
        "01": ("DIAMOND", 50_000_000), "02": ("PLATINUM", 49_999_999), "03": ("BASE", 0), "04": ("BRONZE", 1_000_000),
        "05": ("BASE", 999_999), "06": ("PLATINUM", 30_000_000), "07": ("BASE", 0),
    }


def test_tier_labels_in_any_spelling(spark):
    # Made-up label spellings: composed and decomposed Vietnamese, English, padding and case.
    labels = ["Kim Cương", unicodedata.normalize("NFD", "kim cương"), "  BẠCH KIM ", "Vàng", "gold", "Bạc", "Đồng", "Thân Thiết",
              "Platinum", "vang", None]
    df = spark.createDataFrame([(x,) for x in labels], "tier string")
    got = [r[0] for r in df.select(tier_code("tier")).collect()]
    assert got == ["DIAMOND", "DIAMOND", "PLATINUM", "GOLD", "GOLD", "SILVER", "BRONZE", "BASE", "PLATINUM", None, None]


def test_returned_quantities_of_one_order(spark):
    # Made-up orders and lines, with a repeated line and a negative quantity.
    orders = _orders(spark, [("DH1", None, D(2024, 1, 1), 1, "RETURNED"), ("DH2", None, D(2024, 1, 1), 1, "SUCCESS")])
    lines = spark.createDataFrame(
        [("DH1", "SP1", 2), ("DH1", "SP1", 2), ("DH1", "SP2", -1), ("DH2", "SP1", 5)],
        "order_id string, product_id string, qty int",
    )
    assert sorted(tuple(r) for r in reports.returned_quantities(orders, lines).collect()) == [("SP1", 4)]
    assert reports.returned_quantities(orders, lines, "DH2").count() == 0
    assert [tuple(r) for r in reports.returned_quantities(orders, lines, "DH1").collect()] == [("SP1", 4)]


def test_concurrent_takes_are_never_lost_and_drift_is_found(spark):
    # Made-up stock, two takes of the same product and one of an unknown product.
    stock = spark.createDataFrame([("SP1", 100, 50, None), ("SP2", 10, 5, None)],
                                  "product_id string, max_qty int, on_hand int, pending_qty int")
    takes = spark.createDataFrame([("SP1", 10), ("SP1", 20), ("SP3", 1)], "product_id string, qty int")
    after, rejected = decrement_stock(stock, takes)
    assert {r["product_id"]: r["on_hand"] for r in after.collect()} == {"SP1": 20, "SP2": 5}
    assert [r["product_id"] for r in rejected.collect()] == ["SP3"]
    # A closing table that lost the second take shows a drift of +20 on SP1.
    moves = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "SP1", -10, "pos-01", dt.datetime(2024, 1, 1)),
         (2, dt.datetime(2024, 1, 1), "SP1", -20, "pos-02", dt.datetime(2024, 1, 1)),
         (2, dt.datetime(2024, 1, 1), "SP1", -20, "pos-02", dt.datetime(2024, 1, 2))],
        "movement_id long, ts timestamp, product_id string, delta int, source string, received_at timestamp",
    )
    closing = spark.createDataFrame([("SP1", 40), ("SP2", 5)], "product_id string, on_hand long")
    drift = {r["product_id"]: r["drift"] for r in reconcile_stock(stock, moves, closing).collect()}
    assert drift == {"SP1": 20}


def test_write_table_refuses_to_overwrite_its_input(spark):
    # A made-up one-row category table.
    root = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([("DM001", "Sữa")], "category_id string, category_name string")
    path = write_table(df, root, "product_categories")
    assert os.path.isdir(path)
    back = read_table(spark, root, "product_categories")
    with pytest.raises(ValueError):
        write_table(back, root, "product_categories", mode="overwrite")
    write_table(df, root, "product_categories", mode="append")
    assert read_table(spark, root, "product_categories").count() == 2
