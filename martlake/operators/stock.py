"""Warehouse: stock levels, purchasing, movement-feed audits and allocation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import as_date, utc_date
from martlake.functions.sqltext import CLEAN_LINES, CUR_ORDERS
from martlake.plans.prefix import sum_before


def is_low(on_hand: str = "on_hand", max_qty: str = "max_qty", threshold_pct: int = 50):
    """on_hand * 100 < max_qty * threshold_pct, in 64-bit arithmetic; false for a null maximum."""
    return F.coalesce(
        F.col(on_hand).cast("bigint") * F.lit(100) < F.col(max_qty).cast("bigint") * F.lit(threshold_pct),
        F.lit(False),
    )


def low_stock(stock: DataFrame, threshold_pct: int = 50) -> DataFrame:
    """Products below ``threshold_pct`` percent of their shelf maximum; negative stock is low."""
    return stock.where(is_low(threshold_pct=threshold_pct)).select(
        "product_id", "max_qty", "on_hand",
        (F.col("max_qty").cast("bigint") - F.col("on_hand")).alias("shortfall"),
    )


def open_purchase_lines(purchase_lines: DataFrame) -> DataFrame:
    """Purchase lines not fully delivered (null delivered counts 0), with the quantity still expected."""
    open_qty = F.col("ordered_qty").cast("bigint") - F.coalesce(F.col("delivered_qty"), F.lit(0))
    return purchase_lines.withColumn("open_qty", open_qty).where(F.col("open_qty") > 0).select(
        "po_id", "po_date", "product_id", "ordered_qty", "delivered_qty", "open_qty"
    )


def open_quantity(purchase_lines: DataFrame) -> DataFrame:
    """(product_id, open_qty): summed undelivered quantity, over-deliveries counting 0."""
    per_line = F.greatest(F.lit(0), F.col("ordered_qty").cast("bigint") - F.coalesce(F.col("delivered_qty"), F.lit(0)))
    return purchase_lines.groupBy("product_id").agg(F.sum(per_line).cast("bigint").alias("open_qty"))


def purchase_order_id(as_of: dt.date):
    """``PO-yyyyMMdd-<manufacturer>``: one purchase order per manufacturer and day, ``UNKNOWN`` for a null one."""
    return F.concat(F.lit(f"PO-{as_of:%Y%m%d}-"), F.coalesce(F.trim("manufacturer"), F.lit("UNKNOWN")))


def plan_replenishment(
    stock: DataFrame, products: DataFrame, purchase_lines: DataFrame, as_of: str | dt.date = "2024-12-31",
    threshold_pct: int = 50,
) -> DataFrame:
    """Purchase lines for low products: the shortfall to the shelf maximum less open quantity.

    One purchase order per manufacturer, dated ``as_of``.
    """
    d = as_date(as_of)
    return (
        stock.where(is_low(threshold_pct=threshold_pct))
        .join(products.select("product_id", "manufacturer"), "product_id", "inner")
        .join(open_quantity(purchase_lines), "product_id", "left")
        .withColumn("open_qty", F.coalesce("open_qty", F.lit(0)).cast("bigint"))
        .withColumn("order_qty", F.col("max_qty").cast("bigint") - F.col("on_hand") - F.col("open_qty"))
        .where(F.col("order_qty") > 0)
        .select(
            purchase_order_id(d).alias("po_id"),
            F.lit(d).alias("po_date"),
            "product_id", "manufacturer", "on_hand", "max_qty", "open_qty", "order_qty",
        )
    )


def purchase_fill_rate(purchase_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per manufacturer: lines, ordered, delivered, fill rate, over-delivered and unreported lines."""
    delivered = F.coalesce(F.col("delivered_qty"), F.lit(0))
    return (
        purchase_lines.join(products.select("product_id", "manufacturer"), "product_id", "left")
        .groupBy("manufacturer")
        .agg(
            F.count("*").alias("lines"),
            F.sum("ordered_qty").cast("bigint").alias("ordered"),
            F.sum(delivered).cast("bigint").alias("delivered"),
            F.count(F.when(F.col("delivered_qty") > F.col("ordered_qty"), 1)).alias("over_delivered"),
            F.count(F.when(F.col("delivered_qty").isNull(), 1)).alias("unreported"),
        )
        .withColumn("fill_rate", F.try_divide(F.col("delivered").cast("double"), F.col("ordered")))
        .select("manufacturer", "lines", "ordered", "delivered", "fill_rate", "over_delivered", "unreported")
    )


def stock_projection(
    stock: DataFrame, purchase_lines: DataFrame, orders: DataFrame, lines: DataFrame,
    as_of: str | dt.date = "2024-12-31", days: int = 90,
) -> DataFrame:
    """Stock plus open purchases against the recent daily sales rate: days of cover."""
    d = F.lit(as_date(as_of))
    recent = orders.where(
        ~F.col("status").eqNullSafe(F.lit("RETURNED"))
        & (F.col("order_date") > F.date_sub(d, days)) & (F.col("order_date") <= d)
    ).select("order_id")
    sold = (
        lines.join(recent, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("qty").cast("bigint").alias("sold"))
    )
    return (
        stock.select("product_id", "on_hand")
        .join(open_quantity(purchase_lines), "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id", "on_hand",
            F.coalesce("open_qty", F.lit(0)).cast("bigint").alias("open_qty"),
            F.coalesce("sold", F.lit(0)).cast("bigint").alias(f"sold_{days}d"),
        )
        .withColumn("daily_rate", F.col(f"sold_{days}d") / F.lit(float(days)))
        .withColumn("projected", F.col("on_hand").cast("bigint") + F.col("open_qty"))
        .withColumn(
            "cover_days",
            F.when(F.col("daily_rate") != 0, F.col("projected") / F.col("daily_rate")),
        )
    )


def unique_movements(movements: DataFrame) -> DataFrame:
    """One row per movement_id: the first received copy (ties: lowest ts, product, delta, source).

    ``row_number() == 1`` lets Spark drop later copies map-side before the shuffle.
    """
    w = Window.partitionBy("movement_id").orderBy("received_at", "ts", "product_id", "delta", "source")
    return movements.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def movement_totals(movements: DataFrame) -> DataFrame:
    """(product_id, movements): summed delta per product, each movement counted once."""
    return (
        unique_movements(movements)
        .groupBy("product_id")
        .agg(F.sum("delta").cast("bigint").alias("movements"))
    )


def reconcile_stock(opening: DataFrame, movements: DataFrame, closing: DataFrame) -> DataFrame:
    """Products whose closing stock differs from opening plus counted movements.

    ``opening`` and ``closing`` are (product_id, on_hand).  A product found in
    any of the three inputs is checked; absent values are null, and a null
    closing always counts as drift.
    """
    o = opening.select("product_id", F.col("on_hand").cast("bigint").alias("opening"))
    c = closing.select("product_id", F.col("on_hand").cast("bigint").alias("closing"))
    expected = F.coalesce("opening", F.lit(0)) + F.coalesce("movements", F.lit(0))
    return (
        o.join(movement_totals(movements), "product_id", "full_outer")
        .join(c, "product_id", "full_outer")
        .withColumn("expected", expected.cast("bigint"))
        .where(F.col("closing").isNull() | (F.col("closing") != F.col("expected")))
        .select(
            "product_id", "opening", "movements", "closing", "expected",
            (F.col("closing") - F.col("expected")).alias("drift"),
        )
    )


def stock_history(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """End-of-day stock per product and movement day, replayed back from today's stock.

    Movements are summed per day before anything is joined or sorted by product.
    """
    daily = (
        unique_movements(movements)
        .groupBy("product_id", utc_date("ts").alias("day"))
        .agg(F.sum("delta").cast("bigint").alias("net"))
    )
    later = Window.partitionBy("product_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumn("_later", F.coalesce(F.sum("net").over(later), F.lit(0)))
        .join(stock.select("product_id", "on_hand"), "product_id", "inner")
        .select("product_id", "day", "net", (F.col("on_hand") - F.col("_later")).cast("bigint").alias("end_on_hand"))
    )


def late_movements(movements: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Movements whose first arrival came more than ``max_delay_seconds`` after they happened."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        unique_movements(movements)
        .where(delay > F.lit(max_delay_seconds * 1_000_000))
        .select(
            "movement_id", "ts", "received_at", "product_id", "delta",
            F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def duplicate_movements(movements: DataFrame) -> DataFrame:
    """Movement ids delivered more than once, whether the copies agree, first and last arrival."""
    return (
        movements.groupBy("movement_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct("ts", "product_id", "delta", "source")).alias("_variants"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
        .select("movement_id", "copies", (F.col("_variants") == 1).alias("consistent"), "first_received", "last_received")
    )


def serial_stock_allocation(stock: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """First-come-first-served allocation of stock to the lines of PROCESSING orders.

    Per product, lines are served in (loaded_at, order_id) order from
    greatest(on_hand, 0).  A line's allocation is its quantity capped by what
    earlier lines left, so it only needs the running sum of earlier demand,
    computed bucketed by the arrival day so a hot product stays parallel.
    """
    pending = orders.where(F.col("status") == "PROCESSING").select("order_id", "loaded_at")
    demand = lines.join(pending, "order_id", "inner")
    ordered = sum_before(demand, ["product_id"], ["loaded_at", "order_id"], "qty", utc_date("loaded_at"), "_earlier")
    available = stock.select("product_id", F.greatest(F.col("on_hand"), F.lit(0)).cast("bigint").alias("_avail"))
    return (
        ordered.join(available, "product_id", "left")
        .withColumn("_left", F.greatest(F.lit(0), F.coalesce("_avail", F.lit(0)) - F.col("_earlier")))
        .select(
            "order_id", "product_id", "qty",
            F.least(F.col("qty"), F.col("_left")).cast("bigint").alias("allocated"),
        )
        .withColumn("backordered", (F.col("qty") - F.col("allocated")).cast("bigint"))
    )


_LOW = "on_hand::BIGINT * 100 < max_qty::BIGINT * 50"

LOW_STOCK_SQL = f"""
SELECT product_id, max_qty, on_hand, max_qty::BIGINT - on_hand AS shortfall FROM stock_levels WHERE {_LOW}
"""

OPEN_PURCHASE_LINES_SQL = """
SELECT po_id, po_date, product_id, ordered_qty, delivered_qty, ordered_qty::BIGINT - coalesce(delivered_qty, 0) AS open_qty
FROM purchase_lines WHERE ordered_qty - coalesce(delivered_qty, 0) > 0
"""

_OPEN = """SELECT product_id, CAST(sum(greatest(0, ordered_qty - coalesce(delivered_qty, 0))) AS BIGINT) AS open_qty
FROM purchase_lines GROUP BY product_id"""

REPLENISHMENT_RUN_SQL = f"""
WITH op AS ({_OPEN})
SELECT 'PO-20241231-' || coalesce(trim(p.manufacturer), 'UNKNOWN') AS po_id, DATE '2024-12-31' AS po_date,
       s.product_id, p.manufacturer, s.on_hand, s.max_qty, coalesce(op.open_qty, 0) AS open_qty,
       CAST(s.max_qty - s.on_hand - coalesce(op.open_qty, 0) AS BIGINT) AS order_qty
FROM stock_levels s JOIN products p USING (product_id) LEFT JOIN op USING (product_id)
WHERE s.on_hand::BIGINT * 100 < s.max_qty::BIGINT * 50 AND s.max_qty - s.on_hand - coalesce(op.open_qty, 0) > 0
"""

PURCHASE_FILL_RATE_SQL = """
SELECT p.manufacturer, count(*) AS lines, CAST(sum(ordered_qty) AS BIGINT) AS ordered,
       CAST(sum(coalesce(delivered_qty, 0)) AS BIGINT) AS delivered,
       sum(coalesce(delivered_qty, 0)) / sum(ordered_qty) AS fill_rate,
       count(*) FILTER (WHERE delivered_qty > ordered_qty) AS over_delivered,
       count(*) FILTER (WHERE delivered_qty IS NULL) AS unreported
FROM purchase_lines l LEFT JOIN products p USING (product_id) GROUP BY p.manufacturer
"""

STOCK_PROJECTION_SQL = f"""
WITH cur AS ({CUR_ORDERS}), cl AS ({CLEAN_LINES}), op AS ({_OPEN}),
sold AS (SELECT product_id, CAST(sum(qty) AS BIGINT) AS sold FROM cl JOIN cur USING (order_id)
         WHERE status IS DISTINCT FROM 'RETURNED' AND order_date > DATE '2024-12-31' - 90 AND order_date <= DATE '2024-12-31'
         GROUP BY product_id)
SELECT s.product_id, s.on_hand, coalesce(op.open_qty, 0) AS open_qty, coalesce(sold.sold, 0) AS sold_90d,
       coalesce(sold.sold, 0) / 90.0 AS daily_rate, s.on_hand + coalesce(op.open_qty, 0) AS projected,
       CASE WHEN coalesce(sold.sold, 0) <> 0 THEN (s.on_hand + coalesce(op.open_qty, 0)) / (sold.sold / 90.0) END AS cover_days
FROM stock_levels s LEFT JOIN op USING (product_id) LEFT JOIN sold USING (product_id)
"""

_UNIQUE_MOVES = """SELECT * FROM stock_movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY received_at, ts, product_id, delta, source) = 1"""

STOCK_HISTORY_SQL = f"""
WITH m AS ({_UNIQUE_MOVES}),
d AS (SELECT product_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(delta) AS BIGINT) AS net FROM m
      WHERE product_id IN (SELECT product_id FROM stock_levels) GROUP BY ALL)
SELECT d.product_id, d.day, d.net,
       CAST(s.on_hand - coalesce(sum(d.net) OVER (PARTITION BY d.product_id ORDER BY d.day DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS end_on_hand
FROM d JOIN stock_levels s USING (product_id)
"""

LATE_MOVEMENTS_REPORT_SQL = f"""
WITH m AS ({_UNIQUE_MOVES})
SELECT movement_id, ts, received_at, product_id, delta,
       CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM m WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000
"""

DUPLICATE_MOVEMENTS_SQL = """
SELECT movement_id, count(*) AS copies, count(DISTINCT (ts, product_id, delta, source)) = 1 AS consistent,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM stock_movements GROUP BY movement_id HAVING count(*) > 1
"""

SERIAL_STOCK_ALLOCATION_SQL = f"""
WITH cur AS ({CUR_ORDERS}), cl AS ({CLEAN_LINES}),
d AS (SELECT cl.order_id, cl.product_id, cl.qty, o.loaded_at FROM cl JOIN cur o USING (order_id) WHERE o.status = 'PROCESSING'),
r AS (SELECT *, coalesce(sum(qty) OVER (PARTITION BY product_id ORDER BY loaded_at, order_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM d)
SELECT r.order_id, r.product_id, r.qty,
       CAST(least(r.qty, greatest(0, coalesce(greatest(s.on_hand, 0), 0) - r.earlier)) AS BIGINT) AS allocated,
       CAST(r.qty - least(r.qty, greatest(0, coalesce(greatest(s.on_hand, 0), 0) - r.earlier)) AS BIGINT) AS backordered
FROM r LEFT JOIN stock_levels s USING (product_id)
"""

DECREMENT_STOCK_SQL = """
WITH m AS (SELECT movement_id, product_id, -delta AS qty FROM stock_movements WHERE delta < 0
           QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY received_at, ts, product_id, delta, source) = 1),
t AS (SELECT product_id, sum(qty) AS taken FROM m GROUP BY product_id)
SELECT s.product_id, CAST(s.on_hand - coalesce(t.taken, 0) AS BIGINT) AS on_hand FROM stock_levels s LEFT JOIN t USING (product_id)
"""

RESTOCK_RETURNS_SQL = f"""
WITH cur AS ({CUR_ORDERS}),
b AS (SELECT product_id, sum(qty) AS back FROM order_lines
      WHERE qty > 0 AND order_id IN (SELECT order_id FROM cur WHERE status = 'RETURNED') GROUP BY product_id)
SELECT s.product_id, CAST(s.on_hand + coalesce(b.back, 0) AS BIGINT) AS on_hand FROM stock_levels s LEFT JOIN b USING (product_id)
"""
