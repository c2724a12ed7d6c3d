"""Queued order changes: the set-based job equals applying the requests one at a time."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from martlake.operators import orders as ops
from martlake.plans.clean import clean_lines, current_orders
from martlake.sources.tables import SCHEMAS
from tests.compare import spark_rows

ACTIONS = ("ADD_LINE", "REMOVE_LINE", "SET_QTY", "RETURN")
LOADED = dt.datetime(2024, 6, 1)


def sequential(orders, lines, prices, stock, requests):
    """Sequential semantics: one request at a time, in seq order."""
    orders = {k: list(v) for k, v in orders.items()}
    lines = dict(lines)
    stock = dict(stock)
    rejected = []
    touched = set()
    for seq, raw_action, oid, pid, qty in sorted(requests):
        action = raw_action.strip().upper() if raw_action is not None else None
        reason = None
        if action not in ACTIONS:
            reason = "unknown_action"
        elif oid not in orders:
            reason = "unknown_order"
        elif action == "ADD_LINE":
            if pid not in prices:
                reason = "unknown_product"
            elif qty is None or qty <= 0:
                reason = "bad_qty"
            elif (oid, pid) in lines:
                reason = "duplicate_line"
        elif action in ("REMOVE_LINE", "SET_QTY"):
            if (oid, pid) not in lines:
                reason = "unknown_line"
            elif action == "SET_QTY" and (qty is None or qty <= 0):
                reason = "bad_qty"
        elif action == "RETURN" and orders[oid][1] == "RETURNED":
            reason = "already_returned"
        if reason:
            rejected.append((seq, action, oid, pid, qty, reason))
            continue
        if action == "RETURN":
            orders[oid][1] = "RETURNED"
            for (o, p), q in lines.items():
                if o == oid and p in stock:
                    stock[p] = (stock[p][0], stock[p][1] + q)
            continue
        touched.add(oid)
        old = lines.get((oid, pid), 0)
        new = {"ADD_LINE": qty, "REMOVE_LINE": 0, "SET_QTY": qty}[action]
        orders[oid][0] = (orders[oid][0] or 0) + (new - old) * prices[pid]
        if action == "REMOVE_LINE":
            del lines[(oid, pid)]
        else:
            lines[(oid, pid)] = new
    return (
        [(o, p, q) for (o, p), q in lines.items()],
        [(o, t, s) for o, (t, s) in orders.items()],
        [(p, m, h) for p, (m, h) in stock.items()],
        rejected,
    )


def _tables(spark, order_rows, line_rows, product_rows, stock_rows):
    store_orders = spark.createDataFrame(
        [(o, None, dt.date(2024, 5, 1), t, None, s, "Offline", None, None, LOADED) for o, t, s in order_rows],
        SCHEMAS["store_orders"],
    )
    order_lines = spark.createDataFrame(line_rows, SCHEMAS["order_lines"])
    products = spark.createDataFrame(
        [(p, p.lower(), "M", price, "DM001") for p, price in product_rows], SCHEMAS["products"]
    )
    stock = spark.createDataFrame([(p, m, h, None) for p, m, h in stock_rows], SCHEMAS["stock_levels"])
    return store_orders, order_lines, products, stock


def _run(spark, order_rows, line_rows, product_rows, stock_rows, request_rows):
    store_orders, order_lines, products, stock = _tables(spark, order_rows, line_rows, product_rows, stock_rows)
    requests = spark.createDataFrame(
        [(s, LOADED, a, o, p, q) for s, a, o, p, q in request_rows], SCHEMAS["order_requests"]
    )
    changes = ops.apply_order_requests(
        current_orders(store_orders), clean_lines(order_lines, store_orders, products), products, stock, requests
    )
    # Starting state of the sequential run: the same cleaned tables.
    start_lines = {(r["order_id"], r["product_id"]): r["qty"]
                   for r in clean_lines(order_lines, store_orders, products).collect()}
    start_orders = {r["order_id"]: (r["total"], r["status"]) for r in current_orders(store_orders).collect()}
    prices = {p: (price or 0) for p, price in product_rows}
    start_stock = {p: (m, h) for p, m, h in stock_rows}
    return changes, sequential(start_orders, start_lines, prices, start_stock, request_rows)


def _check(spark, changes, expected):
    exp_lines, exp_orders, exp_stock, exp_rejected = expected
    assert spark_rows(changes.lines) == spark_rows(
        spark.createDataFrame(exp_lines, "order_id string, product_id string, qty bigint"))
    assert spark_rows(changes.orders.select("order_id", "total", "status")) == spark_rows(
        spark.createDataFrame(exp_orders, "order_id string, total bigint, status string"))
    assert spark_rows(changes.stock.select("product_id", "max_qty", "on_hand")) == spark_rows(
        spark.createDataFrame(exp_stock, "product_id string, max_qty int, on_hand bigint"))
    assert spark_rows(changes.rejected) == spark_rows(spark.createDataFrame(
        exp_rejected, "seq bigint, action string, order_id string, product_id string, qty int, reason string"))


def test_hand_written_requests(spark):
    orders = [("DH1", 300, "Thành công"), ("DH2", None, "Thành công"), ("DH3", 50, "Trả lại"), ("DH4", None, None)]
    lines = [("DH1", "SP1", 2), ("DH1", "SP1", 1), ("DH1", "SP2", 1), ("DH2", "SP2", 4), ("DH3", "SP1", 5),
             ("DH9", "SP1", 1), ("DH1", "SP7", 2), ("DH4", "SP3", 0)]
    products = [("SP1", 100), ("SP2", None), ("SP3", 7)]
    stock = [("SP1", 10, 1), ("SP2", 10, -3), ("SP4", 5, 5)]
    # Made-up requests: padded and lower-case actions, repeats, edits after a return, bad quantities.
    requests = [
        (1, " add_line ", "DH1", "SP3", 2),
        (2, "ADD_LINE", "DH1", "SP3", 1),
        (3, "REMOVE_LINE", "DH1", "SP3", None),
        (4, "ADD_LINE", "DH1", "SP3", 4),
        (5, "SET_QTY", "DH1", "SP1", 0),
        (6, "SET_QTY", "DH1", "SP1", 7),
        (7, "RETURN", "DH1", None, None),
        (8, "return", "DH1", None, None),
        (9, "SET_QTY", "DH1", "SP2", 2),
        (10, "RETURN", "DH3", None, None),
        (11, "ADD_LINE", "DH2", "SP1", 1),
        (12, "ADD_LINE", "DH9", "SP1", 1),
        (13, "ADD_LINE", "DH2", "SP9", 1),
        (14, "ADD_LINE", "DH2", "SP3", -1),
        (15, "MERGE", "DH2", "SP3", 1),
        (16, "REMOVE_LINE", "DH2", "SP3", None),
        (17, "SET_QTY", "DH2", "SP2", None),
        (18, "RETURN", "DH4", None, None),
        (19, "ADD_LINE", "DH4", "SP3", 3),
    ]
    changes, expected = _run(spark, orders, lines, products, stock, requests)
    _check(spark, changes, expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_requests_equal_sequential_application(spark, seed):
    # Randomly made-up orders, lines, prices, stock and requests, odd values included.
    rng = random.Random(seed)
    order_ids = [f"DH{i}" for i in range(8)]
    product_ids = [f"SP{i}" for i in range(6)]
    orders = [(o, rng.choice([None, rng.randint(0, 900)]), rng.choice(["Thành công", "Trả lại", "Đã hủy"]))
              for o in order_ids]
    lines = [(rng.choice(order_ids), rng.choice(product_ids), rng.randint(1, 4)) for _ in range(20)]
    products = [(p, rng.choice([None, rng.randint(1, 50)])) for p in product_ids[:-1]]
    stock = [(p, 20, rng.randint(-5, 20)) for p in product_ids[1:]]
    actions = ["ADD_LINE", "REMOVE_LINE", "SET_QTY", "RETURN", " set_qty", "bogus"]
    requests = []
    for seq in rng.sample(range(1000), 120):
        action = rng.choice(actions)
        requests.append((seq, action, rng.choice(order_ids + ["DHX"]),
                         None if action == "RETURN" else rng.choice(product_ids),
                         rng.choice([None, -1, 0, 1, 2, 3, 5])))
    changes, expected = _run(spark, orders, lines, products, stock, requests)
    _check(spark, changes, expected)


@pytest.mark.parametrize("action, fn", [
    ("ADD_LINE", ops.add_order_lines), ("REMOVE_LINE", ops.remove_order_lines),
    ("SET_QTY", ops.set_line_quantities), ("RETURN", ops.return_orders),
])
def test_single_action_operators_equal_the_combined_job(spark, action, fn):
    # Made-up tables and requests of one kind, including an unknown order and a repeat.
    orders = [("DH1", 300, "Thành công"), ("DH2", None, "Trả lại")]
    lines = [("DH1", "SP1", 2), ("DH1", "SP2", 1), ("DH2", "SP2", 4)]
    products = [("SP1", 100), ("SP2", None), ("SP3", 7)]
    stock = [("SP1", 10, 1), ("SP2", 10, -3)]
    requests = [(1, action, "DH1", "SP3", 2), (2, action, "DH1", "SP1", 5), (3, action, "DH2", "SP2", 1),
                (4, action, "DH9", "SP1", 1), (5, action, "DH1", "SP3", 3)]
    if action == "RETURN":
        requests = [(s, a, o, None, None) for s, a, o, _, _ in requests]
    store_orders, order_lines, prod, stk = _tables(spark, orders, lines, products, stock)
    cur, clean = current_orders(store_orders), clean_lines(order_lines, store_orders, prod)
    single = fn(cur, clean, prod, stk, spark.createDataFrame(
        [(s, o, p, q) for s, _, o, p, q in requests], "seq long, order_id string, product_id string, qty int"))
    changes, expected = _run(spark, orders, lines, products, stock, requests)
    for got, want in [(single.lines, changes.lines), (single.orders, changes.orders),
                      (single.stock, changes.stock), (single.rejected, changes.rejected)]:
        assert spark_rows(got) == spark_rows(want)
    _check(spark, single, expected)
