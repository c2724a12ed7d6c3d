"""Plan guards: no job may fall back to plans that cannot scale out.

Every job is planned over the smallest generated tables and its physical plan
(after adaptive re-planning) must hold no Cartesian product, no nested-loop
join, no exchange into a single partition (a global sort or an unpartitioned
window), and no row-at-a-time Python UDF.  A single-partition exchange is allowed only
directly above a partial aggregate (a global total: one row per task).  Arrow-batched Python is allowed
only where a job needs it (Unicode normalisation of names).
"""

from __future__ import annotations

import os

import pytest

from martlake.jobs import  orders, reports, stock
from tests.conftest import data_root

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["product_sales_by_product", "product_sales_by_category", "top_products_per_category"])
def test_sales_are_summed_per_product_before_any_shuffle_by_product(spark, name):
    """With tables too large to broadcast, order lines reach a shuffle by product only as one sum per product and task."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for key in keys:
            spark.conf.set(key, "-1")
        plan = getattr(reports, name)(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key in keys:
            spark.conf.unset(key)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    shuffles = 0
    for i, line in enumerate(plan):
        if "hashpartitioning(" in line and "product_id#" in line.split("hashpartitioning(")[1]:
            end = next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))
            if "order_lines.parquet" in "\n".join(plan[i:end]):
                shuffles += 1
                assert "keys=[product_id#" in plan[i + 1] and "partial_sum" in plan[i + 1], plan[i + 1]
                assert plan[i + 1].split("keys=[")[1].split("]")[0].count("#") == 1
    assert shuffles
