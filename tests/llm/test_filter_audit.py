"""Interaction of filters against SQL and against a plain count on made-up verdicts."""

from __future__ import annotations

import itertools
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from martlake.llm import filter_audit, jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_filters_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = jobs.filter_interactions(spark, root)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    want = con.sql(filter_audit.FILTER_AUDIT_SQL)
    assert want.columns == got.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_orders_equal_applying_the_filters_one_by_one(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["x", None]), *[draw.choice([True, False, False, None]) for _ in range(4)]) for _ in range(200)]
    table = spark.createDataFrame(rows, "kept string, p boolean, q boolean, r boolean, toxic boolean")
    steps = filter_audit.audit_orders(table, ["p", "q", "r"], F.col("kept"), {"lost": F.col("toxic")}).collect()
    assert len(steps) == 2 * 6 * 3
    found = {(s.part, s.filter_order, s.step): s for s in steps}
    for part, order in itertools.product(["x", ""], itertools.permutations("pqr")):
        left = [dict(zip("pqrt", r[1:], strict=True)) for r in rows if (r[0] or "") == part]
        everything = list(left)
        for step, name in enumerate(order, 1):
            s = found[part, "".join(order), step]
            gone = [r for r in left if r[name]]
            left = [r for r in left if not r[name]]
            assert (s.kept, s.removed, s.lost) == (len(left), len(gone), sum(bool(r["t"]) for r in gone))
            assert s.redundant == sum(bool(r[name]) for r in everything) - len(gone)
            assert s.unique_fails == sum(bool(r[name]) and sum(bool(r[f]) for f in "pqr") == 1 for r in everything)
            assert s.shapley == sum(o.removed for o in steps if o.part == part and o.filter_order[o.step - 1] == name)


def test_odd_documents(spark):
    rows = [(1, None), (2, ""), (None, ""), (3, "A b"), (3, "A b"), (4, "A b")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, A string")
    got = sorted(((r.doc_id or 0, r.A, r.B, r.C, r.D, r.E) for r in filter_audit.text_failures(docs).collect()), key=str)
    assert got == [
        (0, True, False, False, False, False), (1, True, False, False, False, False), (2, True, False, False, False, True),
        (3, True, False, True, False, False), (3, True, False, True, False, False), (4, True, False, True, False, True),
    ]
    empty = filter_audit.text_failures(docs.where("false"))
    assert filter_audit.audit_orders(empty, ["A", "B"], F.lit("all"), {}).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_orders(empty, [], F.lit("all"), {})
