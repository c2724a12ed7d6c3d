"""Streaming jobs: results independent of batch boundaries, redeliveries and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from martlake.jobs import streams as stream_jobs
from martlake.operators.reports import daily_revenue
from martlake.operators.stock import is_low
from martlake.plans.clean import current_orders
from martlake.sources.tables import SCHEMAS
from martlake.streaming import orders as order_stream
from martlake.streaming import stock as stock_stream
from martlake.streaming.common import read_stream
from tests.compare import spark_rows

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def _order(order_id, day, total, status, minutes):
    return (order_id, None, dt.date(2024, 3, day), total, "Tiền mặt", status, "Offline", None, None,
            T0 + dt.timedelta(minutes=minutes))


# Made-up order versions, one list per file, in arrival order.
ORDER_FILES = [
    [
        _order("DH1", 1, 100, "Thành công", 0),
        _order("DH2", 1, 50, " thành CÔNG ", 1),
        _order("DH5", 3, 70, "Thành công", 50),
        _order("DH6", 4, None, "Thành công", 2),
    ],
    [
        _order("DH1", 2, 100, "Trả lại", 10),
        _order("DH2", 1, 50, " thành CÔNG ", 1),
        _order("DH3", 2, 30, "Thành công", 3),
        _order("DH3", 2, 35, "Thành công", 4),
        _order("DH7", 2, 20, None, 5),
    ],
    [
        _order("DH5", 1, 999, "Thành công", 20),
        _order("DH3", 5, 40, "Đang xử lý", 30),
        _order("DH8", 5, 11, "Đã hủy", 31),
    ],
]


def _write_files(spark, folder, name, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"{name}.parquet")
        )


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_order_revenue_stream_equals_report_across_batches_and_restart(spark):
    root = tempfile.mkdtemp(prefix="orders-stream-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    _write_files(spark, root, "store_orders", ORDER_FILES[:2])
    _run(order_stream.start_order_revenue(read_stream(spark, root, "store_orders", 1), out, cp))
    _write_files(spark, root, "store_orders", ORDER_FILES[2:])
    _run(order_stream.start_order_revenue(read_stream(spark, root, "store_orders", 1), out, cp))

    every = spark.createDataFrame([r for f in ORDER_FILES for r in f], SCHEMAS["store_orders"])
    expected = daily_revenue(current_orders(every))
    got = order_stream.published_order_revenue(spark, out)
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))
    # DH1 was returned; DH5's older version arrived last and changes nothing; DH3 moved to
    # processing on day 5, where the cancelled DH8 also counts; DH6 has no total; DH7 no status.
    by_hand = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 1, 50), (dt.date(2024, 3, 3), 1, 70), (dt.date(2024, 3, 4), 1, 0),
         (dt.date(2024, 3, 5), 2, 51)],
        "order_date date, order_count bigint, revenue bigint",
    )
    assert spark_rows(got) == spark_rows(by_hand)


def _move(mid, minutes, product, delta, late_minutes=0):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (mid, ts, product, delta, "pos-01", ts + dt.timedelta(minutes=late_minutes))


# Made-up movements: a redelivery in a later file, a late arrival, an unknown product.
MOVE_FILES = [
    [_move(1, 0, "P1", -30), _move(2, 5, "P2", 10), _move(3, 6, "P1", -5)],
    [_move(1, 0, "P1", -30, 90), _move(4, 1, "P1", 7, 600), _move(5, 8, "P9", -2)],
    [_move(6, 9, "P2", -70), _move(3, 6, "P1", -5, 3000)],
]


def test_stock_balance_stream_counts_each_movement_once_across_restart(spark):
    root = tempfile.mkdtemp(prefix="stock-stream-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    opening = spark.createDataFrame(
        [("P1", 100, 40, None), ("P2", 100, 80, 3), ("P3", 10, 4, None)], SCHEMAS["stock_levels"]
    )
    _write_files(spark, root, "stock_movements", MOVE_FILES[:2])
    _run(stock_stream.start_with_opening(opening, read_stream(spark, root, "stock_movements", 1), out, cp))
    _write_files(spark, root, "stock_movements", MOVE_FILES[2:])
    _run(stock_stream.start_with_opening(opening, read_stream(spark, root, "stock_movements", 1), out, cp))

    got = stock_stream.published_balance(spark, out)
    expected = spark.createDataFrame(
        [("P1", 40 - 30 + 7 - 5, 100), ("P2", 80 + 10 - 70, 100), ("P3", 4, 10), ("P9", -2, None)],
        "product_id string, on_hand bigint, max_qty int",
    ).withColumn("low_stock", is_low())
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))
    flags = {r["product_id"]: r["low_stock"] for r in got.collect()}
    assert flags == {"P1": True, "P2": True, "P3": True, "P9": False}


def test_a_day_whose_only_order_is_returned_has_no_row(spark):
    root = tempfile.mkdtemp(prefix="orders-stream-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    _write_files(spark, root, "store_orders", [[_order("DH1", 1, 100, "Thành công", 0)],
                                               [_order("DH1", 1, 100, "Trả lại", 5)]])
    _run(order_stream.start_order_revenue(read_stream(spark, root, "store_orders", 1), out, cp))
    assert order_stream.published_order_revenue(spark, out).count() == 0


def test_source_activity_counts_the_first_received_copy_across_batches(spark):
    root = tempfile.mkdtemp(prefix="activity-stream-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    t1 = T0 + dt.timedelta(hours=1)
    # Made-up copies of movement 7 that disagree: the copy received first arrives in the later file.
    files = [
        [(7, T0, "P1", -4, "pos-02", t1 + dt.timedelta(hours=5)), (8, T0, "P1", 3, "warehouse", t1)],
        [(7, T0, "P1", -9, "web", t1), (8, T0, "P1", 3, "warehouse", t1 + dt.timedelta(hours=2))],
        [(7, T0, "P1", -1, "audit", t1 + dt.timedelta(hours=9))],
    ]
    _write_files(spark, root, "stock_movements", files[:1])
    _run(stock_stream.start_movements(read_stream(spark, root, "stock_movements", 1), out, cp))
    first = {(r["source"], r["movements"], r["units_sold"], r["units_in"])
             for r in stock_stream.published_activity(spark, out).collect()}
    assert first == {("pos-02", 1, 4, 0), ("warehouse", 1, 0, 3)}
    _write_files(spark, root, "stock_movements", files[1:])
    _run(stock_stream.start_movements(read_stream(spark, root, "stock_movements", 1), out, cp))
    final = {(r["source"], r["day"], r["movements"], r["units_sold"], r["units_in"])
             for r in stock_stream.published_activity(spark, out).collect()}
    assert final == {("web", T0.date(), 1, 9, 0), ("warehouse", T0.date(), 1, 0, 3)}


def test_final_windows_are_appended_once_and_corrected(spark):
    root = tempfile.mkdtemp(prefix="window-stream-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    week = 7 * 24 * 60
    # Made-up movements: the last file brings a late sale for an hour that was final already.
    files = [[_move(1, 0, "P1", -3), _move(2, 5, "P1", 4)], [_move(3, week, "P1", -1)], [_move(4, 6, "P1", -2, 2 * week)]]
    appended = []
    for rows in files:
        _write_files(spark, root, "stock_movements", [rows])
        _run(stock_stream.start_movements(read_stream(spark, root, "stock_movements", 1), out, cp))
        appended.append([(r["window_start"], r["net"], r["sold"], r["movements"]) for r in stock_stream.append_final_windows(spark, out).collect()])
    assert appended == [[], [(T0, 1, 3, 2)], [(T0, -1, 5, 3)]]
    assert stock_stream.append_final_windows(spark, out).count() == 0
    assert {(r["net"], r["movements"]) for r in stock_stream.published_windows(spark, out).collect()} == {(-1, 3), (-1, 1)}


def test_alerts_skip_products_low_at_opening_and_follow_event_order(spark):
    root = tempfile.mkdtemp(prefix="alert-stream-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    opening = spark.createDataFrame([("P1", 100, 60, None), ("P2", 100, 10, None), ("P3", None, 5, None)], SCHEMAS["stock_levels"])
    # Made-up movements: P2 recovers and falls again; an earlier sale of P1 arrives in the second file.
    files = [
        [_move(1, 60, "P1", -20), _move(2, 1, "P2", 80), _move(3, 2, "P2", -80), _move(6, 3, "P3", -9)],
        [_move(4, 30, "P1", -15, 5 * 24 * 60), _move(1, 60, "P1", -20, 90)],
    ]
    seen = []
    for rows in files:
        _write_files(spark, root, "stock_movements", [rows])
        _run(stock_stream.start_with_opening(opening, read_stream(spark, root, "stock_movements", 1), out, cp))
        seen.append([tuple(r) for r in stock_stream.published_alerts(spark, out).collect()])
    later, earlier = T0 + dt.timedelta(minutes=60), T0 + dt.timedelta(minutes=30)
    assert seen == [[("P1", later, 1, 40)], [("P1", earlier, 4, 45)]]


def _folders(path):
    """Every published file under ``path`` with its rows, by folder."""
    return sorted(os.path.relpath(d, path) for d, _, files in os.walk(path) if "_SUCCESS" in files)


def test_balances_by_day_continue_a_run_and_read_no_movements(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stock-days-")
    run = os.path.join(root, "run")
    _write_files(spark, root, "stock_levels", [[("P1", 100, 40, None), ("P2", 100, 80, 3)]])
    day = 24 * 60
    # Made-up movements: P9 is not in stock, and a sale of the first day arrives on the third.
    _write_files(spark, root, "stock_movements", [[_move(1, 0, "P1", 30), _move(2, day, "P1", -50), _move(3, day, "P9", 4)]])
    first = stream_jobs.stock_balance_by_day(spark, root, "2024-03-01", "2024-03-02", run=run)
    d1, d2, d3, d4 = (dt.date(2024, 3, n) for n in (1, 2, 3, 4))
    known = {(d1, "P1", 70, False), (d1, "P2", 80, False), (d2, "P1", 20, True), (d2, "P2", 80, False), (d2, "P9", 4, False)}
    assert set(map(tuple, first.collect())) == known
    _write_files(spark, root, "stock_movements", [[_move(4, 5, "P2", -70, 2 * day), _move(1, 0, "P1", 30, 2 * day)]])
    later = stream_jobs.stock_balance_by_day(spark, root, "2024-03-02", "2024-03-04", run=run)
    want = {r for r in known if r[0] == d2}
    want |= {(d, p, n, low) for d in (d3, d4) for p, n, low in (("P1", 20, True), ("P2", 10, True), ("P9", 4, False))}
    assert set(map(tuple, later.collect())) == want
    out = stock_stream.outputs(run)[0]
    monkeypatch.setattr(stock_stream, "counting_rows", None)
    again = stock_stream.published_balance_by_day(spark, out, "2024-03-01", "2024-03-04")
    assert {r for r in map(tuple, again.collect()) if r[0] >= d2} == want
    assert not any("/came/" in f for f in again.inputFiles())


def test_a_repeated_batch_replaces_its_own_results(spark):
    root = tempfile.mkdtemp(prefix="stock-replay-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    opening = spark.createDataFrame([("P1", 100, 60, None)], SCHEMAS["stock_levels"])
    # Made-up movements: the second file holds a copy of movement 1 that was received earlier and says something else.
    files = [[_move(1, 60, "P1", -20, 30), _move(2, 61, "P1", 5)], [_move(1, 60, "P1", -30, 10), _move(3, 90, "P1", -1)]]
    for rows in files:
        _write_files(spark, root, "stock_movements", [rows])
        _run(stock_stream.start_with_opening(opening, read_stream(spark, root, "stock_movements", 1), out, cp))
    reports = (stock_stream.published_balance, stock_stream.published_activity, stock_stream.published_windows, stock_stream.published_alerts)
    before = [sorted(map(tuple, report(spark, out).collect())) for report in reports]
    assert before[0] == [("P1", 34, 100, True)]
    assert [r[2:] for r in before[3]] == [(1, 30)]
    folders = _folders(out)
    os.remove(os.path.join(cp, "commits", "1"))  # as if the run had stopped before the last batch was recorded
    crc = os.path.join(cp, "commits", ".1.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(stock_stream.start_with_opening(opening, read_stream(spark, root, "stock_movements", 1), out, cp))
    assert _folders(out) == folders
    assert [sorted(map(tuple, report(spark, out).collect())) for report in reports] == before


def test_alerts_are_published_once_corrected_and_withdrawn(spark):
    root = tempfile.mkdtemp(prefix="alert-log-")
    out, cp = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    opening = spark.createDataFrame([("P1", 100, 60, None)], SCHEMAS["stock_levels"])
    # Made-up movements: a sale, one of a later hour, an earlier one, and a delivery before all of them.
    files = [[_move(1, 200, "P1", -20)], [_move(2, 300, "P1", -1)], [_move(3, 100, "P1", -15, 900)], [_move(4, 50, "P1", 90, 999)]]
    told = []
    for rows in files:
        _write_files(spark, root, "stock_movements", [rows])
        _run(stock_stream.start_with_opening(opening, read_stream(spark, root, "stock_movements", 1), out, cp))
        log = spark.read.parquet(os.path.join(out, "alerts")).orderBy("batch_id").collect()
        told.append([(r.batch_id, r.movement_id, r.on_hand) for r in log])
    assert told[1] == told[0] == [(0, 1, 40)]
    assert told[3] == [(0, 1, 40), (2, 3, 45), (3, None, None)]
    assert stock_stream.published_alerts(spark, out).count() == 0
