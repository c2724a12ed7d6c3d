"""How corpus filters interact: what each removes at every place in every order of applying them.

Documents are counted once per part and combination of verdicts.  The counts of
a part form a tensor with one axis per filter (0 passes, 1 fails).  Everything
asked about a step is the tensor's sum over a choice of pass, fail or both
along each axis: documents that a step removes pass all earlier filters, fail
this one and may do either in later ones.  So the texts are read once, however
many orders are compared.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.session import checkpoint

PASS, FAIL, BOTH = [1, 0], [0, 1], [1, 1]


def text_failures(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with five failure conditions ``A`` to ``E`` in place of the text.

    ``A`` fewer than 200 words, ``B`` fewer than half of the words distinct,
    ``C`` more than 3 per cent capital letters A-Z, ``D`` any of ``#$%&*|``,
    ``E`` the same text as a document with a smaller id.  A null text counts as
    empty.  A document without an id is never an earlier or a later copy.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rest = [c for c in docs.columns if c not in ("text", *"ABCDE", "_copy")]
    words = docs.select(*rest, text.alias("text"), F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    judged = checkpoint(words.select(
        *rest,
        F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), F.length("text").alias("n")).alias("_copy"),
        (F.size("_words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words")).alias("B"),
        (100 * capitals > 3 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    ))
    first = judged.groupBy("_copy").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1")
    later = F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))
    return judged.join(first, "_copy", "left").select(*rest, *"ABCD", later.alias("E"))


def _steps(filters: list[str], marks: list[str]):
    """Function from the counts of one part to its row for every order and step."""
    count = len(filters)
    orders = [(order, at) for order in itertools.permutations(range(count)) for at in range(count)]
    acting = np.array([order[at] for order, at in orders])

    def choice(earlier, this, later):
        axes = np.empty((count, len(orders), 2), np.int64)
        for step, (order, at) in enumerate(orders):
            for place, axis in enumerate(order):
                axes[axis, step] = earlier if place < at else this if place == at else later
        return axes

    kept, removed = choice(PASS, PASS, BOTH), choice(PASS, FAIL, BOTH)
    failing, alone = choice(BOTH, FAIL, BOTH), choice(PASS, FAIL, PASS)
    names = [("".join(filters[i] for i in order), at + 1) for order, at in orders]

    def work(table):
        counts = np.zeros((*[2] * count, 1 + len(marks)), np.int64)
        cells = tuple(table[f].to_numpy().astype(np.int64) for f in filters)
        counts[cells] = np.stack([table[c].to_numpy() for c in ("_rows", *marks)], axis=1)

        def summed(axes):
            tensor_axes, operands = list(range(count)), []
            for axis in range(count):
                operands += [axes[axis], [count + 1, axis]]
            return np.einsum(counts, [*tensor_axes, count], *operands, [count + 1, count], optimize="greedy")

        gone = summed(removed)
        total = np.bincount(acting, gone[:, 0], count).astype(np.int64)
        columns = {
            "part": pa.array([table["part"][0].as_py()] * len(orders), pa.string()),
            "filter_order": pa.array([n for n, _ in names]), "step": pa.array([s for _, s in names], pa.int32()),
            "kept": summed(kept)[:, 0], "removed": gone[:, 0], "redundant": summed(failing)[:, 0] - gone[:, 0],
            "unique_fails": summed(alone)[:, 0], "shapley": total[acting],
        }
        return pa.table(columns | {m: gone[:, i + 1] for i, m in enumerate(marks)})

    return work


def audit_orders(verdicts: DataFrame, filters: list[str], part: Column, marks: dict[str, Column]) -> DataFrame:
    """One row per part, order of the ``filters`` and step in it, from a row of verdicts per document.

    ``filters`` are boolean columns, true where the document fails; null counts
    as passing.  ``part`` divides the corpus; a null part is the empty string.
    Returns ``part``, ``filter_order`` (names joined), ``step`` (from 1) and
    counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed earlier), ``unique_fails``
    (failing its filter alone), ``shapley`` (removed by its filter, summed over
    all orders), and for each of ``marks`` the removed documents for which its
    condition holds.  A part needs all orders of its filters, so more than
    seven are refused.
    """
    if not 0 < len(filters) <= 7:
        raise ValueError("between one and seven filters can be compared in every order")
    rows = verdicts.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in filters],
        *[F.coalesce(condition, F.lit(False)).cast("bigint").alias(m) for m, condition in marks.items()],
    )
    cells = rows.groupBy("part", *filters).agg(F.count("*").alias("_rows"), *[F.sum(m).alias(m) for m in marks])
    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *marks]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in numbers)
    return cells.groupBy("part").applyInArrow(_steps(filters, list(marks)), schema)


FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, COALESCE(lang, '') AS part, COALESCE(text, '') AS text,
           regexp_extract_all(COALESCE(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), marks AS (
    SELECT doc_id, BOOL_OR(quality = 1) AS good, BOOL_OR(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), cells AS (
    SELECT part, a, b, c, d, e, COUNT(*) AS n, COUNT(*) FILTER (good) AS good, COUNT(*) FILTER (toxic) AS toxic
    FROM (
        SELECT doc_id, part, len(words) < 200 AS a, 100 * len(list_distinct(words)) < 50 * len(words) AS b,
               100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) AS c,
               regexp_matches(text, '[#$%&*|]') AS d,
               COALESCE(doc_id > MIN(doc_id) OVER (PARTITION BY text), FALSE) AS e
        FROM texts
    ) LEFT JOIN marks USING (doc_id)
    GROUP BY ALL
), letters(x) AS (VALUES (1), (2), (3), (4), (5)
), orders AS (
    SELECT [p.x, q.x, r.x, s.x, t.x] AS o
    FROM letters p, letters q, letters r, letters s, letters t
    WHERE len(list_distinct([p.x, q.x, r.x, s.x, t.x])) = 5
), outcomes AS (
    SELECT part, o, n, good, toxic, [a, b, c, d, e] AS fails,
           COALESCE(list_position(list_transform(o, lambda i: [a, b, c, d, e][i]), TRUE), 6) AS gone_at
    FROM cells, orders
), steps AS (
    SELECT part, o, x AS step, o[x] AS f,
           SUM(n) FILTER (gone_at > x) AS kept, SUM(n) FILTER (gone_at = x) AS removed,
           SUM(n) FILTER (fails[o[x]] AND gone_at < x) AS redundant,
           SUM(n) FILTER (fails[o[x]] AND len(list_filter(fails, lambda v: v)) = 1) AS unique_fails,
           SUM(good) FILTER (gone_at = x) AS good_lost, SUM(toxic) FILTER (gone_at = x) AS toxic_lost
    FROM outcomes, letters
    GROUP BY part, o, x
)
SELECT part, array_to_string(list_transform(o, lambda i: chr(64 + i)), '') AS filter_order, CAST(step AS INTEGER) AS step,
       CAST(COALESCE(kept, 0) AS BIGINT) AS kept, CAST(COALESCE(removed, 0) AS BIGINT) AS removed,
       CAST(COALESCE(redundant, 0) AS BIGINT) AS redundant, CAST(COALESCE(unique_fails, 0) AS BIGINT) AS unique_fails,
       CAST(COALESCE(good_lost, 0) AS BIGINT) AS good_lost, CAST(COALESCE(toxic_lost, 0) AS BIGINT) AS toxic_lost,
       CAST(COALESCE(SUM(removed) OVER (PARTITION BY part, f), 0) AS BIGINT) AS shapley
FROM steps
"""
