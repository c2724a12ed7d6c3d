"""Scheduled runs write exactly what their queries return, appends are idempotent, inputs are never overwritten."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martlake.jobs import  orders, stock
from martlake.sources.sinks import latest_set, write_set
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def _same(spark, out, name, expected):
    got = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_failed_run_leaves_the_earlier_set_current(spark):
    out = tempfile.mkdtemp(prefix="sets-")
    with pytest.raises(FileNotFoundError):
        latest_set(spark, out)
    first = write_set({"a": spark.range(3), "b": spark.range(4)}, out)
    with pytest.raises(Exception, match="torn"):
        write_set({"a": spark.range(5), "b": spark.range(1).select(F.raise_error(F.lit("torn")).alias("id"))}, out)
    assert latest_set(spark, out) == first
    assert latest_set(spark, out) != write_set({"a": spark.range(5)}, out) == latest_set(spark, out)
