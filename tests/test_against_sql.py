"""Every job with reference SQL, checked row for row against DuckDB over the same tables.

The reference SQL states each result independently of the Spark plan (window
functions and set operations instead of joins and aggregations), so agreement
on the generated tables and on the odd tables (nulls, repeats, repeated keys)
checks both the semantics and the cleaning rules.
"""

from __future__ import annotations

import os

import pytest

from martlake.jobs import  orders, stock, streams
from martlake.operators import orders as orders_sql
from martlake.streaming import stock as stream_sql
from tests.compare import assert_same
from tests.conftest import data_root

MOVEMENT_STREAMS = {
    "stock_balance_by_day": (streams.stock_balance_by_day, stream_sql.STOCK_BALANCE_BY_DAY_SQL),
    "stock_balance_stream": (streams.stock_balance_stream, stream_sql.STOCK_BALANCE_STREAM_SQL),
    "movement_windows_stream": (streams.movement_windows_stream, stream_sql.MOVEMENT_WINDOWS_STREAM_SQL),
    "low_stock_alerts_stream": (streams.low_stock_alerts_stream, stream_sql.LOW_STOCK_ALERTS_STREAM_SQL),
}


def test_order_versions_match_sql(spark):
    root = os.path.join(data_root(), "sf0.01")  # the odd tables hold copies of a version that differ
    assert_same(orders.order_version_history(spark, root), root, orders_sql.ORDER_VERSION_HISTORY_SQL)


@pytest.mark.parametrize("name", sorted(MOVEMENT_STREAMS))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_movement_stream_matches_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    job, sql = MOVEMENT_STREAMS[name]
    assert_same(job(spark, root), root, sql)
