"""Streaming jobs over the stock-movement feed.

Movements arrive from many writers (tills, web, warehouse, returns, audits),
late and sometimes twice, and copies of one movement may differ: the one
received first counts.  One stream turns the feed into a log of changes
(``streaming.changes``), and each micro-batch advances the tables that the
reports read: the balance of every product, net changes by day and by hour, the
activity of each source, and low-stock alerts.  No report reads movements.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.functions.dates import as_date, utc_date
from martlake.operators.stock import is_low
from martlake.sources import paths
from martlake.streaming.changes import counting_rows, start_changes
from martlake.streaming.common import latest_per_key, publish, read_published

COPY = ["received_at", "ts", "product_id", "delta", "source"]
MOVEMENT = "movement_id bigint, received_at timestamp, ts timestamp, product_id string, delta int, source string"
TABLES = ("balance", "days", "windows", "activity", "alerts")


def _hour() -> Column:
    """The UTC hour of event time."""
    return F.timestamp_seconds(F.unix_seconds("ts") - F.pmod(F.unix_seconds("ts"), F.lit(3600)))


def _summaries() -> dict[str, tuple[list[Column], list[Column]]]:
    """The tables that are sums over the changes: their keys and sums.  Each batch publishes its own part."""

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(F.col("sign") * amount), F.lit(0)).cast("bigint")

    sold, added = (total(F.greatest(F.col("delta") * side, F.lit(0))) for side in (-1, 1))
    net, movements = total(F.col("delta")).alias("net"), F.sum("sign").cast("bigint").alias("movements")
    product, day = F.col("product_id"), utc_date("ts").alias("day")
    return {
        "days": ([product, utc_date("received_at").alias("day")], [net, movements]),
        "windows": ([_hour().alias("window_start"), product], [net, sold.alias("sold"), movements, F.max("ts").alias("newest")]),
        "activity": ([F.col("source"), day], [movements, sold.alias("units_sold"), added.alias("units_in")]),
    }


def start_movements(
    movements: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, tables: tuple[str, ...] = TABLES, threshold_pct: int = 50,
) -> StreamingQuery:
    """Count every movement once, as the copy received first (ties: lowest ts, product, delta, source), and advance ``tables``.

    ``balance`` and ``alerts`` need the opening stock that ``start_with_opening`` saves.
    ``tables`` and ``threshold_pct`` must stay the same for all starts on one output folder.
    """
    spark = movements.sparkSession
    opened = paths.exists(spark, paths.join(out, "opening", "_SUCCESS"))
    steps = [partial(_summarise, out, name) for name in tables if name in _summaries()]
    if opened and "balance" in tables:
        steps.append(partial(_advance_balance, out))
    if opened and "alerts" in tables:
        steps.append(partial(_advance_alerts, out, threshold_pct))
    return start_changes(movements, "movement_id", COPY, out, checkpoint, steps, trigger)


def start_with_opening(
    stock: DataFrame, movements: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, tables: tuple[str, ...] = TABLES,
    threshold_pct: int = 50,
) -> StreamingQuery:
    """``start_movements``, with the opening stock saved at the first start and never read again."""
    spark, opening = stock.sparkSession, paths.join(out, "opening")
    if not paths.exists(spark, paths.join(opening, "_SUCCESS")):
        stock.select("product_id", F.col("on_hand").cast("bigint").alias("opening"), "max_qty").write.mode("overwrite").parquet(opening)
    return start_movements(movements, out, checkpoint, trigger, tables, threshold_pct)


def published_movements(spark: SparkSession, out: str) -> DataFrame:
    """Every movement once, as its first received copy; for inspection, as no report needs it."""
    return counting_rows(spark, out, "movement_id", MOVEMENT)


def _summarise(out: str, name: str, changes: DataFrame, number: int) -> None:
    keys, sums = _summaries()[name]
    publish(changes.groupBy(*keys).agg(*sums), paths.join(out, name), number)


def _summary(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A summary table: the parts of all batches added up, without keys whose movements are all withdrawn."""
    keys, sums = _summaries()[name]
    empty = spark.createDataFrame([], f"{MOVEMENT}, sign int").groupBy(*keys).agg(*sums)
    parts = read_published(spark, paths.join(out, name), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.schema)).drop("batch_id")
    names = empty.columns[: len(keys)]
    added = [(F.max(c) if c == "newest" else F.sum(c).cast("bigint")).alias(c) for c in empty.columns[len(keys) :]]
    return parts.groupBy(*names).agg(*added).where("movements > 0")


def _advance_balance(out: str, changes: DataFrame, number: int) -> None:
    """The balance of every product after this batch: the one before it and the batch's net change."""
    spark, folder = changes.sparkSession, paths.join(out, "balance")
    before = spark.read.parquet(paths.join(out, "opening")).withColumnRenamed("opening", "on_hand")
    if number:
        before = spark.read.parquet(paths.join(folder, f"batch_id={number - 1}"))
    moved = changes.groupBy("product_id").agg(F.sum(F.col("sign") * F.col("delta")).alias("net"))
    on_hand = (F.coalesce("on_hand", F.lit(0)) + F.coalesce("net", F.lit(0))).cast("bigint").alias("on_hand")
    publish(before.join(moved, "product_id", "full").select("product_id", on_hand, "max_qty"), folder, number)


def published_balance(spark: SparkSession, out: str, threshold_pct: int = 50) -> DataFrame:
    """The balance that the last batch published, and whether it is below the threshold."""
    last = paths.newest_number(spark, paths.join(out, "balance"), "batch_id=")
    path = paths.join(out, "opening") if last is None else paths.join(out, "balance", f"batch_id={last}")
    balance = spark.read.parquet(path).toDF("product_id", "on_hand", "max_qty")
    return balance.withColumn("low_stock", is_low(threshold_pct=threshold_pct))


def published_balance_by_day(spark: SparkSession, out: str, start: str | dt.date, end: str | dt.date, threshold_pct: int = 50) -> DataFrame:
    """The balance of every product at the end of each UTC day from ``start`` to ``end``, both included.

    A movement changes the day on which it was received.  Products outside the
    opening stock appear from the day of their first movement.
    """
    start, end = F.lit(as_date(start)), F.lit(as_date(end))
    opening, moved = spark.read.parquet(paths.join(out, "opening")), _summary(spark, out, "days").where(F.col("day") <= end)
    before = moved.groupBy("product_id").agg(F.sum(F.when(F.col("day") < start, F.col("net"))).alias("moved"), F.min("day").alias("first"))
    products = opening.withColumn("since", start).join(before, "product_id", "full").where(start <= end)
    days = F.explode(F.sequence(F.coalesce("since", F.greatest(start, "first")), end)).alias("day")
    grid = products.select("product_id", "max_qty", (F.coalesce("opening", F.lit(0)) + F.coalesce("moved", F.lit(0))).alias("base"), days)
    in_range = moved.where(F.col("day") >= start).select("product_id", "day", "net")
    so_far = F.sum("net").over(Window.partitionBy("product_id").orderBy("day"))
    daily = grid.join(in_range, ["product_id", "day"], "left").withColumn("on_hand", (F.col("base") + F.coalesce(so_far, F.lit(0))).cast("bigint"))
    return daily.select("day", "product_id", "on_hand", is_low(threshold_pct=threshold_pct).alias("low_stock"))


def published_windows(spark: SparkSession, out: str) -> DataFrame:
    """Net movement, units sold and movements per product and UTC hour of event time."""
    return _summary(spark, out, "windows").drop("newest")


def append_final_windows(spark: SparkSession, out: str, lateness: str = "3 days") -> DataFrame:
    """Append the windows that have become final, or that a later movement has changed since; return those appended.

    A window is final once event time has moved ``lateness`` past its end.  The
    appended table keeps every version; the newest of a window holds.
    """
    folder = paths.join(out, "final_windows")
    old = read_published(spark, folder, "window_start timestamp, product_id string, net bigint, sold bigint, movements bigint")
    batch = (old.agg(F.max("batch_id")).first()[0] or 0) + 1
    windows = _summary(spark, out, "windows")
    newest = windows.agg(F.max("newest")).first()[0]
    final = windows.drop("newest").where(F.col("window_start") + F.expr(f"interval 1 hour + interval {lateness}") <= F.lit(newest))
    publish(final.exceptAll(latest_per_key(old, ["window_start", "product_id"])), folder, batch)
    return spark.read.parquet(paths.join(folder, f"batch_id={batch}"))


def published_activity(spark: SparkSession, out: str) -> DataFrame:
    """Movements, units sold and units received per source (till or system) and UTC day."""
    return _summary(spark, out, "activity")


HOURS = "product_id string, hour timestamp, net bigint, low bigint"
ALERTS = "product_id string, alert_ts timestamp, movement_id bigint, on_hand bigint"


def _running(moves: DataFrame) -> DataFrame:
    """``moves`` with ``running``, the sum of their deltas so far within the product's hour."""
    along = Window.partitionBy("product_id", "hour").orderBy("ts", "movement_id").rowsBetween(Window.unboundedPreceding, 0)
    return moves.withColumn("running", F.sum(F.col("delta").cast("bigint")).over(along))


def _moves_in(spark: SparkSession, out: str, number: int, hours: DataFrame) -> DataFrame:
    """The counting movements of the given hours (``product_id``, ``hour`` and any others) up to batch ``number``."""
    span = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).first()
    moves = counting_rows(spark, out, "movement_id", MOVEMENT, number).where((F.col("ts") >= span.a) & (F.col("ts") < span.b + dt.timedelta(hours=1)))
    return moves.select("movement_id", "ts", "product_id", "delta", _hour().alias("hour")).join(hours, ["product_id", "hour"], "left_semi")


def _advance_alerts(out: str, threshold_pct: int, changes: DataFrame, number: int) -> None:
    """Publish the alerts that this batch raises, corrects or withdraws (null time).

    Every hour of a product is kept as its net change and lowest point.  The
    batch renews the hours it touches; adding up the others finds the first hour
    with a low moment, and only the movements of that hour are looked at.
    """
    spark, hours, alerts = changes.sparkSession, paths.join(out, "hours"), paths.join(out, "alerts")
    opening = spark.read.parquet(paths.join(out, "opening")).where(~is_low("opening", threshold_pct=threshold_pct) & F.col("max_qty").isNotNull())
    touched = changes.join(opening, "product_id", "left_semi").select("product_id", _hour().alias("hour")).distinct()
    if touched.isEmpty():
        return publish(spark.createDataFrame([], ALERTS), alerts, number)
    points = _running(_moves_in(spark, out, number, touched)).groupBy("product_id", "hour").agg(
        F.sum("delta").cast("bigint").alias("net"), F.min("running").alias("low")
    )
    publish(touched.join(points, ["product_id", "hour"], "left").na.fill(0, ["net"]), hours, number)

    known = read_published(spark, hours, HOURS).where(F.col("batch_id") <= number)
    known = latest_per_key(known.join(touched.select("product_id").distinct(), "product_id", "left_semi"), ["product_id", "hour"])
    earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    levels = known.join(opening, "product_id").withColumn("level", F.col("opening") + F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    low = levels.withColumn("lowest", F.col("level") + F.col("low")).where(is_low("lowest", threshold_pct=threshold_pct))
    first = low.groupBy("product_id").agg(F.min(F.struct("hour", "level", "max_qty")).alias("f")).select("product_id", "f.*")
    publish(first, paths.join(out, "low_hours"), number)
    first = spark.read.parquet(paths.join(out, "low_hours", f"batch_id={number}"))
    found = touched.select("product_id").distinct()
    if not first.isEmpty():
        moment = _running(_moves_in(spark, out, number, first)).join(first, ["product_id", "hour"]).withColumn("on_hand", F.col("level") + F.col("running"))
        moment = moment.where(is_low(threshold_pct=threshold_pct)).groupBy("product_id").agg(F.min(F.struct("ts", "movement_id", "on_hand")).alias("m"))
        found = found.join(moment, "product_id", "left").select("product_id", F.col("m.ts").alias("alert_ts"), "m.movement_id", "m.on_hand")
    else:
        found = found.select("product_id", *[F.lit(None).cast(t).alias(c) for c, t in (("alert_ts", "timestamp"), ("movement_id", "bigint"), ("on_hand", "bigint"))])
    standing = latest_per_key(read_published(spark, alerts, ALERTS).where(F.col("batch_id") < number), ["product_id"])
    same = F.struct("alert_ts", "movement_id", "on_hand")
    news = found.withColumn("new", same).join(standing.select("product_id", same.alias("old")), "product_id", "left")
    silent = F.struct(*[F.lit(None).cast(t).alias(c) for c, t in (("alert_ts", "timestamp"), ("movement_id", "bigint"), ("on_hand", "bigint"))])
    publish(news.where(~F.col("new").eqNullSafe(F.coalesce("old", silent))).select("product_id", "new.*"), alerts, number)


def published_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The first movement, in event order, that takes a product's stock below the threshold.

    Products already low at opening get no alert, even if they recover.
    """
    return latest_per_key(read_published(spark, paths.join(out, "alerts"), ALERTS), ["product_id"]).where("alert_ts is not null")


def outputs(run: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) inside one run folder."""
    return paths.join(run, "out"), paths.join(run, "checkpoint")


_FIRST_COPY = "SELECT * FROM stock_movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY received_at, ts, product_id, delta, source) = 1"

STOCK_BALANCE_STREAM_SQL = f"""
WITH m AS ({_FIRST_COPY}), t AS (SELECT product_id, sum(delta) AS moved FROM m GROUP BY product_id),
b AS (SELECT coalesce(s.product_id, t.product_id) AS product_id,
             CAST(coalesce(s.on_hand, 0) + coalesce(t.moved, 0) AS BIGINT) AS on_hand, s.max_qty
      FROM stock_levels s FULL OUTER JOIN t ON s.product_id = t.product_id)
SELECT product_id, on_hand, max_qty, coalesce(on_hand * 100 < max_qty::BIGINT * 50, false) AS low_stock FROM b
"""

STOCK_BALANCE_BY_DAY_SQL = f"""
WITH m AS (SELECT product_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received, delta FROM ({_FIRST_COPY})),
p AS (SELECT product_id, on_hand, max_qty, DATE '0001-01-01' AS since FROM stock_levels
      UNION ALL SELECT product_id, 0, NULL, min(received) FROM m WHERE product_id NOT IN (SELECT product_id FROM stock_levels) GROUP BY product_id),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
b AS (SELECT d.day, p.product_id, any_value(p.max_qty) AS max_qty, CAST(any_value(p.on_hand) + coalesce(sum(m.delta), 0) AS BIGINT) AS on_hand
      FROM d JOIN p ON p.since <= d.day LEFT JOIN m ON m.product_id = p.product_id AND m.received <= d.day GROUP BY d.day, p.product_id)
SELECT day, product_id, on_hand, coalesce(on_hand * 100 < max_qty::BIGINT * 50, false) AS low_stock FROM b
"""

MOVEMENT_WINDOWS_STREAM_SQL = f"""
WITH m AS ({_FIRST_COPY})
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, product_id, CAST(sum(delta) AS BIGINT) AS net,
       CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS sold, count(*) AS movements
FROM m GROUP BY ALL
"""

SOURCE_ACTIVITY_STREAM_SQL = f"""
WITH m AS ({_FIRST_COPY})
SELECT source, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS movements,
       CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS units_sold,
       CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS units_in
FROM m GROUP BY ALL
"""

LOW_STOCK_ALERTS_STREAM_SQL = f"""
WITH m AS ({_FIRST_COPY}),
j AS (SELECT m.product_id, m.ts, m.movement_id, s.max_qty,
             s.on_hand + sum(m.delta) OVER (PARTITION BY m.product_id ORDER BY m.ts, m.movement_id ROWS UNBOUNDED PRECEDING) AS running
      FROM m JOIN stock_levels s USING (product_id) WHERE NOT coalesce(s.on_hand::BIGINT * 100 < s.max_qty::BIGINT * 50, false))
SELECT product_id, ts AS alert_ts, movement_id, CAST(running AS BIGINT) AS on_hand FROM j
WHERE running * 100 < max_qty::BIGINT * 50
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts, movement_id) = 1
"""
