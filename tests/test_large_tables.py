"""Tasks stay small when tables grow, also where ids compress well or each product needs a sketch."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlake.operators import reports
from martlake.plans import clean
from martlake.session import READ_BYTES, TASK_BYTES
from martlake.sources.tables import Tables


def _sales(spark):
    lines = spark.range(4000).selectExpr("cast(id div 4 as string) as order_id", "cast(id % 2 as string) as product_id", "1 as qty")
    return lines, spark.range(900).selectExpr("cast(id as string) as order_id")


def test_lines_of_a_large_table_are_dealt_to_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 100)
    lines, orders = _sales(spark)
    products = spark.createDataFrame([("0",), ("1",)], "product_id string")
    found = clean.clean_lines(lines, orders, products).groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.sum("qty").alias("units"))
    per_task = found.collect()
    assert sum(r["rows"] for r in per_task) == 1800 and sum(r["units"] for r in per_task) == 3600
    assert max(r["rows"] for r in per_task) <= 200


def test_no_task_gets_over_a_million_lines(spark):
    lines = spark.range(0, 1_500_000, 1, 1).selectExpr("cast(id div 3 as string) as order_id")
    per_task = clean.dealt_by(lines, "order_id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 1_500_000
    assert max(r["count"] for r in per_task) < 1_000_000


def test_shuffled_rows_are_merged_to_small_tasks_unless_the_session_chose(spark, tmp_path):
    before = spark.conf.get(TASK_BYTES, None)
    try:
        spark.conf.unset(TASK_BYTES)
        Tables(spark, str(tmp_path))
        assert spark.conf.get(TASK_BYTES) == "8m"
        spark.conf.set(TASK_BYTES, "32m")
        Tables(spark, str(tmp_path))
        assert spark.conf.get(TASK_BYTES) == "32m"
    finally:
        spark.conf.unset(TASK_BYTES) if before is None else spark.conf.set(TASK_BYTES, before)


def test_tables_are_read_in_small_splits_unless_the_session_chose(spark, tmp_path):
    one_task, before = "spark.sql.files.minPartitionNum", spark.conf.get(READ_BYTES, None)
    spark.range(0, 1_000_000, 1, 1).selectExpr("uuid() as order_id", "'1' as product_id", "1 as qty").write.option(
        "parquet.block.size", 2 << 20
    ).parquet(str(tmp_path / "order_lines.parquet"))
    try:
        spark.conf.set(one_task, "1")  # as for a table so large that every core has many splits to read
        spark.conf.unset(READ_BYTES)
        per_task = Tables(spark, str(tmp_path)).order_lines.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in per_task) == 1_000_000 and max(r["count"] for r in per_task) < 700_000
        spark.conf.set(READ_BYTES, "64m")
        assert Tables(spark, str(tmp_path)).order_lines.rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset(one_task)
        spark.conf.unset(READ_BYTES) if before is None else spark.conf.set(READ_BYTES, before)


def test_each_product_is_sketched_in_one_task(spark):
    orders = spark.range(300).selectExpr(
        "cast(id as string) as order_id", "if(id % 10 = 0, null, cast(id % 50 as string)) as customer_id", "'SUCCESS' as status",
        "date'2024-05-01' as order_date",
    )
    lines = spark.range(600).selectExpr("cast(id div 2 as string) as order_id", "cast(id % 2 as string) as product_id", "1 as qty")
    result = reports.approx_distinct_buyers(orders, lines)
    plan = result._jdf.queryExecution().executedPlan().toString().splitlines()
    steps = [x for x in plan if "approx_count_distinct" in x or "Exchange" in x]
    assert ["approx_count_distinct" in x for x in steps[:3]] == [True, True, False]
    rows = result.collect()
    assert {(r["product_id"], r["lines"]) for r in rows} == {("0", 270), ("1", 270)}
    assert all(abs(r["buyers"] - 45) <= 1 for r in rows)
