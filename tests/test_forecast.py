"""Demand forecast: features equal a brute-force count, and the model beats a naive forecast on held-out days."""

from __future__ import annotations

import datetime as dt
import os

from martlake.jobs import stock
from martlake.operators import forecast as fc
from tests.conftest import data_root

D0 = dt.date(2023, 1, 1)


def _d(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def test_cutoff_features_equal_brute_force(spark):
    # Made-up daily sales: a product selling on the cutoff day itself, one selling a year
    # earlier only, a product with a single sale, and a discount running past the last day.
    sales = {
        ("A", 0): 5, ("A", 300): 2, ("A", 393): 4, ("A", 399): 1, ("A", 400): 7, ("A", 410): 3, ("A", 427): 6,
        ("B", 36): 9, ("B", 40): 1, ("B", 398): 2,
        ("C", 399): 1,
    }
    promos = {("A", 400): 0.2, ("A", 405): 0.5, ("B", 420): 0.1, ("C", 430): 0.3, ("Z", 400): 0.4}
    last_day, horizon = _d(430), 28
    units = spark.createDataFrame(
        [(p, _d(n), q) for (p, n), q in sales.items()], "product_id string, day date, units bigint"
    )
    offers = spark.createDataFrame(
        [(p, _d(n), v) for (p, n), v in promos.items()], "product_id string, day date, promo_pct double"
    )
    cutoffs = [_d(365), _d(400), _d(403), _d(431)]
    got = {
        (r["product_id"], r["day"]): r
        for r in fc.cutoff_features(units, offers, D0, last_day, cutoffs, horizon).collect()
    }
    assert len(got) == 3 * len(cutoffs)

    def total(book, p, lo, hi):
        return sum(v for (q, n), v in book.items() if q == p and lo <= n <= hi)

    for p in "ABC":
        for c in cutoffs:
            t = (c - D0).days
            r = got[(p, c)]
            assert r["u7"] == total(sales, p, t - 7, t - 1)
            assert r["u28"] == total(sales, p, t - 28, t - 1)
            assert r["u91"] == total(sales, p, t - 91, t - 1)
            assert r["last_year"] == total(sales, p, t - 364, t - 364 + horizon - 1)
            assert abs(r["promo_days"] - total(promos, p, t, t + horizon - 1)) < 1e-9
            expected_y = total(sales, p, t, t + horizon - 1) if t + horizon - 1 <= 430 else None
            assert r["y"] == expected_y


def test_weekly_cutoffs_need_a_year_of_history():
    cuts = fc.weekly_cutoffs(D0, _d(380))
    assert cuts == [_d(364), _d(371), _d(378)]
    assert fc.weekly_cutoffs(D0, _d(300)) == []


def test_model_beats_naive_forecast_on_held_out_days(spark):
    root = os.path.join(data_root(), "sf0.01")
    result = stock.forecast_backtest(spark, root)
    assert result.rows > 0
    assert result.model_wape < result.naive_wape


def test_forecast_covers_every_selling_product_and_is_non_negative(spark):
    root = os.path.join(data_root(), "sf0.01")
    df = stock.forecast_product_demand(spark, root)
    rows = df.collect()
    assert len(rows) == len({r["product_id"] for r in rows}) > 0
    assert all(r["forecast_units"] >= 0 for r in rows)
    assert {r["horizon_start"] for r in rows} == {dt.date(2025, 1, 1)}
    assert {r["horizon_end"] for r in rows} == {dt.date(2025, 1, 28)}
