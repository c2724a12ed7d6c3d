"""Queries without a single exact answer or without reference SQL, checked against exact brute-force results."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlake.functions.sqltext import CLEAN_LINES, CUR_ORDERS
from martlake.jobs import orders, reports
from martlake.operators import loyalty as loyalty_ops
from martlake.operators.orders import snapshot_diff
from martlake.sources.tables import Tables
from tests.compare import duckdb_frame
from tests.conftest import data_root


def _root(folder: str) -> str:
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyer_estimates_within_error(spark, folder):
    exact = duckdb_frame(_root(folder), f"""
        WITH cur AS ({CUR_ORDERS}), cl AS ({CLEAN_LINES})
        SELECT cl.product_id, count(DISTINCT o.customer_id) AS c, count(*) AS lines
        FROM cl JOIN cur o USING (order_id)
        WHERE year(o.order_date) = 2024 AND o.customer_id IS NOT NULL AND o.status IS DISTINCT FROM 'RETURNED'
        GROUP BY 1""")
    truth = {r.product_id: (r.c, r.lines) for r in exact.itertuples()}
    got = {r["product_id"]: (r["buyers"], r["lines"]) for r in reports.approx_distinct_buyers(spark, _root(folder)).collect()}
    assert set(got) == set(truth)
    errors = [abs(got[p][0] - c) / c for p, (c, _) in truth.items()]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[p][1] == lines for p, (_, lines) in truth.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_error(spark, folder):
    totals = duckdb_frame(_root(folder), f"""
        WITH cur AS ({CUR_ORDERS}) SELECT channel, total FROM cur WHERE status = 'SUCCESS' AND total IS NOT NULL""")
    groups = {k: sorted(v.tolist()) for k, v in totals.groupby(totals["channel"].fillna("<null>"))["total"]}
    rows = reports.approx_order_value_quantiles(spark, _root(folder)).collect()
    assert {(r["channel"] or "<null>", r["q"]) for r in rows} == {(g, q) for g in groups for q in (0.5, 0.9, 0.99)}
    for r in rows:
        values = groups[r["channel"] or "<null>"]
        n = len(values)
        assert r["n"] == n
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        # some rank of the returned value lies within 0.01 * n of q * n
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    counts = duckdb_frame(_root(folder), "SELECT product_id, count(*) AS c FROM order_lines GROUP BY 1")
    n = int(counts["c"].sum())
    truth = dict(zip(counts["product_id"], counts["c"]))
    got = {r["product_id"]: r["count_est"] for r in reports.approx_heavy_hitters(spark, _root(folder)).collect()}
    assert {p for p, c in truth.items() if c >= 0.01 * n} <= set(got)
    assert all(truth[p] >= 0.005 * n for p in got)
    assert all(abs(est - truth[p]) <= 0.005 * n for p, est in got.items())


def test_voucher_amount_follows_the_tier_label(spark):
    # Made-up cards with labels in both languages, odd spacing and case, and unknown tiers.
    cards = spark.createDataFrame(
        [("01", dt.date(1990, 3, 5), None, " kim cương "), ("02", dt.date(1991, 3, 6), None, "GOLD"),
         ("03", dt.date(1992, 3, 7), None, None), ("04", dt.date(1993, 3, 8), None, "Vip"),
         ("05", dt.date(1994, 3, 9), None, "Bạc"), ("06", None, None, "Đồng"), ("07", dt.date(1995, 3, 1), None, "Đồng")],
        "customer_id string, birth_date date, issued_on date, tier string",
    )
    shoppers = spark.createDataFrame([(f"0{i}", "x") for i in range(1, 7)], "customer_id string, name string")
    vouchers = spark.createDataFrame([], "customer_id string, code string, amount bigint, valid_from date, "
                                         "valid_to date, campaign string")
    got = {r["customer_id"]: r["amount"] for r in
           loyalty_ops.issue_birthday_vouchers(shoppers, cards, vouchers, 3, "2024-03-31").collect()}
    assert got == {"01": 1_200_000, "02": 500_000, "03": 50_000, "04": 50_000, "05": 200_000}


def test_snapshot_diff_reports_inserts_deletes_and_null_safe_changes(spark):
    # Made-up before and after versions of a keyed table.
    before = spark.createDataFrame(
        [("A", 1, "x"), ("B", None, "y"), ("C", 3, None), ("D", 4, "w")], "k string, total bigint, status string")
    after = spark.createDataFrame(
        [("A", 1, "x"), ("B", None, "y"), ("C", 3, "z"), ("E", 5, "v")], "k string, total bigint, status string")
    got = snapshot_diff(before, after, ["k"])
    assert got.columns == ["k", "change", "total_before", "total_after", "status_before", "status_after"]
    assert sorted(tuple(r) for r in got.collect()) == [
        ("C", "CHANGED", 3, 3, None, "z"), ("D", "DELETED", 4, None, "w", None), ("E", "INSERTED", None, 5, None, "v"),
    ]


def test_snapshot_diff_of_order_changes_equals_sql(spark):
    root = _root("sf0.01")
    changes = orders.order_changes(spark, root)
    before = duckdb_frame(root, f"SELECT order_id, total, status FROM ({CUR_ORDERS})")
    after_rows = {r["order_id"]: (r["total"], r["status"]) for r in changes.orders.collect()}
    expected = set()
    for r in before.itertuples():
        b = (None if pd.isna(r.total) else int(r.total), None if pd.isna(r.status) else r.status)
        a = after_rows.get(r.order_id)
        if a is None:
            expected.add((r.order_id, "DELETED"))
        elif a != b:
            expected.add((r.order_id, "CHANGED"))
    got = {(r["order_id"], r["change"]) for r in orders.snapshot_diff(spark, root).collect()}
    assert got == expected and len(got) > 0


def test_decrement_stock_rejects_only_unknown_products(spark):
    root = _root("sf0.01")
    rejected = orders.decrement_stock_rejected(spark, root)
    known = {r["product_id"] for r in Tables(spark, root).stock_levels.select("product_id").collect()}
    rows = rejected.collect()
    assert rows and all(r["product_id"] not in known for r in rows)
    assert rejected.where(F.col("reason").isNull()).count() == 0
