"""Sales statistics over the clean orders and lines.

Every report filters and projects first and aggregates with partial
(map-side) aggregation, so each shuffle moves at most one row per key per
task.  Joins with the product table are left to the planner: adaptive
execution broadcasts it when its measured size is small and falls back to a
sort-merge join when it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import as_date, month_start
from martlake.functions.sqltext import CLEAN_LINES, CUR_ORDERS
from martlake.plans.keys import left_join_nullable
from martlake.plans.prefix import ranked_totals



def _price():
    """List price with a missing price counted as 0."""
    return F.coalesce(F.col("list_price"), F.lit(0))


def daily_revenue(orders: DataFrame, day: str | dt.date | None = None) -> DataFrame:
    """Order count and revenue per order day of non-returned orders with a known status.

    With ``day`` given, only that day is reported, and a ``ValueError`` is
    raised when the day has no orders at all (returned ones included).
    """
    if day is not None:
        d = F.lit(as_date(day))
        orders = orders.where(F.col("order_date") == d)
        if orders.isEmpty():
            raise ValueError(f"no orders on {day}")
    return (
        orders.where(F.col("status").isNotNull() & (F.col("status") != "RETURNED"))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("revenue"),
        )
    )


def restated_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per order day, ``daily_revenue`` of two states of the same orders, and how many of the day's orders differ."""
    state = lambda orders, name: orders.select("order_id", "order_date", F.struct("total", "status").alias(name))
    both = state(before, "before").join(state(after, "after").drop("order_date"), "order_id")

    def figures(name: str) -> list:
        counted = F.coalesce(F.col(f"{name}.status") != "RETURNED", F.lit(False))
        revenue = F.sum(F.when(counted, F.coalesce(f"{name}.total", F.lit(0))).otherwise(F.lit(0)))
        return [F.count_if(counted).alias(f"orders_{name}"), revenue.cast("bigint").alias(f"revenue_{name}")]

    changed = F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("changed_orders")
    return both.groupBy("order_date").agg(*figures("before"), *figures("after"), changed)


def sales_by_segment(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Non-returned orders and revenue by customer kind (MEMBER / WALK_IN) and channel."""
    members = cards.select("customer_id").distinct().withColumn("_member", F.lit(True))
    return (
        left_join_nullable(
            orders.where(F.col("status").isNotNull() & (F.col("status") != "RETURNED")), members, "customer_id"
        )
        .select(
            F.when(F.col("_member"), F.lit("MEMBER")).otherwise(F.lit("WALK_IN")).alias("segment"),
            "channel", "total",
        )
        .groupBy("segment", "channel")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("revenue"),
        )
    )


def sold_lines(
    orders: DataFrame, lines: DataFrame, start: str | dt.date | None = None, end: str | dt.date | None = None
) -> DataFrame:
    """Clean lines of non-returned orders (null status counts) dated within [start, end]."""
    cond = ~F.col("status").eqNullSafe(F.lit("RETURNED"))
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(as_date(end)))
    return lines.join(orders.where(cond).select("order_id", "order_date"), "order_id", "inner")


def product_sales(
    orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame | None = None,
    start="2024-01-01", end="2024-12-31", by: str = "product_id",
) -> DataFrame:
    """Units and list-price revenue of non-returned orders in [start, end], by product,
    category_id or manufacturer.

    ``lines`` may be raw lines with a positive quantity.  They are summed per
    product before products are looked up, so a best seller's lines never meet
    in one task.
    """
    units = sold_lines(orders, lines, start, end).groupBy("product_id").agg(F.sum(F.col("qty").cast("bigint")).alias("qty"))
    priced = units.join(products.select("product_id", "list_price", "category_id", "manufacturer"), "product_id", "inner")
    out = priced.groupBy(by).agg(
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("qty") * _price()).cast("bigint").alias("revenue"),
    )
    if by == "category_id":
        names = categories.select("category_id", F.trim("category_name").alias("category_name"))
        out = out.join(names, "category_id", "left").select("category_id", "category_name", "units", "revenue")
    return out


def product_abc_classes(
    orders: DataFrame, lines: DataFrame, products: DataFrame, start="2024-01-01", end="2024-12-31", a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Products by revenue, best first, in class A, B or C by the share of all revenue that better-ranked ones have.

    Class A while that share is below ``a_percent``, B below ``b_percent``, else
    C; products without revenue are C.  Equal revenues are ranked by product_id.
    ``cum_share`` includes the product itself and is null without any revenue.
    The order over all products is kept in ranges with an offset each, so no
    task holds all of them.
    """
    sales = product_sales(orders, lines, products, None, start, end).select("product_id", "revenue")
    earned = products.select("product_id").join(sales, "product_id", "left").na.fill(0, ["revenue"])
    ranked, total = ranked_totals(earned, [F.col("revenue").desc(), F.col("product_id")], "revenue")
    better = F.col("before").cast("decimal(38,0)") * 100
    below = lambda percent: better < F.lit(total).cast("decimal(38,0)") * percent
    label = F.when(F.col("revenue") <= 0, "C").when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C")
    share = F.when(F.lit(total) != 0, (F.col("before") + F.col("revenue")).cast("double") / F.lit(total).cast("double"))
    return ranked.select("product_id", "revenue", "rank", share.alias("cum_share"), label.alias("class"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Per month and channel: SUCCESS orders and revenue, RETURNED value, other orders."""
    amount = F.coalesce(F.col("total"), F.lit(0))
    return (
        orders.withColumn("month", month_start("order_date"))
        .groupBy("month", "channel")
        .agg(
            F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("orders"),
            F.sum(F.when(F.col("status") == "SUCCESS", amount).otherwise(0)).cast("bigint").alias("revenue"),
            F.sum(F.when(F.col("status") == "RETURNED", amount).otherwise(0)).cast("bigint").alias("returned"),
            F.count(F.when(~F.col("status").isin("SUCCESS", "RETURNED") | F.col("status").isNull(), 1))
            .alias("other_orders"),
        )
    )


def category_revenue_rollup(
    orders: DataFrame, lines: DataFrame, products: DataFrame, start="2024-01-01", end="2024-12-31"
) -> DataFrame:
    """Revenue rolled up by (category, month), category, and overall; ``level`` 2, 1, 0."""
    priced = (
        sold_lines(orders, lines, start, end)
        .join(products.select("product_id", "list_price", "category_id"), "product_id", "inner")
        .withColumn("month", month_start("order_date"))
    )
    return (
        priced.rollup("category_id", "month")
        .agg(
            F.sum("qty").cast("bigint").alias("units"),
            F.sum(F.col("qty") * _price()).cast("bigint").alias("revenue"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            (F.lit(2) - F.bit_count("_gid")).cast("int").alias("level"),
            "category_id", "month", "units", "revenue",
        )
    )


def top_products_per_category(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10, start="2024-01-01", end="2024-12-31"
) -> DataFrame:
    """The k best-selling products by units in each category, ties by product_id."""
    units = product_sales(orders, lines, products, None, start, end).join(
        products.select("product_id", "category_id"), "product_id", "inner"
    )
    w = Window.partitionBy("category_id").orderBy(F.col("units").desc(), F.col("product_id"))
    return (
        units.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_id", F.col("rank").cast("int"), "product_id", "units")
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """SUCCESS orders and value per (channel, payment method), with the share within the channel."""
    counts = (
        orders.where(F.col("status") == "SUCCESS")
        .groupBy("channel", "payment_method")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("value"),
        )
    )
    per_channel = Window.partitionBy("channel")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(per_channel))


def delivery_backlog(orders: DataFrame, as_of: str | dt.date = "2024-12-31") -> DataFrame:
    """Online orders not yet delivered (not returned or cancelled), with age and address flag."""
    d = F.lit(as_date(as_of))
    return orders.where(
        (F.col("channel") == "ONLINE")
        & ~F.coalesce(F.col("status").isin("RETURNED", "CANCELLED"), F.lit(False))
        & ~F.coalesce(F.col("ship_status") == "DELIVERED", F.lit(False))
    ).select(
        "order_id", "customer_id", "order_date", "ship_status",
        F.datediff(d, F.col("order_date")).cast("int").alias("age_days"),
        F.coalesce(F.length(F.trim("ship_address")) > 0, F.lit(False)).alias("has_address"),
    )


def return_rate_by_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold over SUCCESS and RETURNED orders, units returned, and their ratio."""
    settled = orders.where(F.col("status").isin("SUCCESS", "RETURNED")).select("order_id", "status")
    return (
        lines.join(settled, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.sum("qty").cast("bigint").alias("sold"),
            F.sum(F.when(F.col("status") == "RETURNED", F.col("qty")).otherwise(0)).cast("bigint").alias("returned"),
        )
        .withColumn("rate", F.col("returned") / F.col("sold"))
    )


def returned_quantities(orders: DataFrame, raw_lines: DataFrame, order_id: str | None = None) -> DataFrame:
    """Units per product over the raw lines (qty > 0, repeats kept) of returned orders."""
    returned = orders.where(F.col("status") == "RETURNED").select("order_id")
    lines = raw_lines.where(F.col("qty") > 0)
    if order_id is not None:
        returned = returned.where(F.col("order_id") == F.lit(order_id))
        lines = lines.where(F.col("order_id") == F.lit(order_id))
    return (
        lines.join(returned, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("qty").cast("bigint").alias("qty"))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first SUCCESS order, and how many buy in each later month."""
    active = (
        orders.where((F.col("status") == "SUCCESS") & F.col("customer_id").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("size"))
    return (
        active.join(first, "customer_id", "inner")
        .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
        .groupBy("cohort", "months_after")
        .agg(F.count("*").alias("active"))
        .join(sizes, "cohort", "inner")
        .withColumn("rate", F.col("active") / F.col("size"))
        .select("cohort", "months_after", "active", "size", "rate")
    )


def basket_pair_counts(orders: DataFrame, lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` SUCCESS orders, with support and lift.

    * A-priori pruning: a pair can only reach the threshold when both of its
      products do, so only products bought in at least ``min_orders`` baskets
      take part.
    * Identical baskets (after pruning) are collapsed into one basket with a
      weight, so a basket repeated across many orders is expanded once.
    * Pair counts never build a basket's pair list in one place: every product
      of a basket is its own row and produces only its partners after it in the
      sorted basket, so a large basket's pairs are spread over many rows and
      tasks, and they are summed with map-side partial aggregation.
    """
    baskets = (
        lines.join(orders.where(F.col("status") == "SUCCESS").select("order_id"), "order_id", "left_semi")
        .select("order_id", "product_id")
        .distinct()
    )
    item_orders = baskets.groupBy("product_id").agg(F.count("*").alias("n_item"))
    n_baskets = baskets.select(F.countDistinct("order_id").alias("n_baskets"))
    frequent = item_orders.where(F.col("n_item") >= min_orders)
    shapes = (
        baskets.join(frequent.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("items"))
        .where(F.size("items") >= 2)
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    members = shapes.select("items", "weight", F.posexplode("items").alias("pos", "product_a"))
    partners = members.select(
        "product_a", "weight",
        F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("product_b"),
    )
    pairs = (
        partners.groupBy("product_a", "product_b")
        .agg(F.sum("weight").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("n_item").alias("n_a"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("n_item").alias("n_b"))
    n = n_baskets.first()["n_baskets"]
    return (
        pairs.join(fa, "product_a", "inner")
        .join(fb, "product_b", "inner")
        .select(
            "product_a", "product_b", "orders",
            (F.col("orders") / F.lit(n)).cast("double").alias("support"),
            (F.col("orders").cast("double") * F.lit(n) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def approx_distinct_buyers(orders: DataFrame, lines: DataFrame, year: int = 2024, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registered buyers per product, with exact line counts.

    A sketch takes kilobytes for every product, however few its buyers, so each
    product is sketched in one task only.  That task gets a row per buyer, not
    all lines of a best seller.
    """
    buyers = orders.where(
        F.col("customer_id").isNotNull()
        & ~F.col("status").eqNullSafe(F.lit("RETURNED"))
        & (F.year("order_date") == F.lit(year))
    ).select("order_id", "customer_id")
    bought = lines.join(buyers, "order_id", "inner").groupBy("product_id", "customer_id").agg(F.count("*").alias("lines"))
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        bought.repartition(tasks, "product_id")
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"), F.sum("lines").alias("lines"))
    )


def approx_order_value_quantiles(
    orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles (rank error at most n / accuracy) of SUCCESS order totals per channel."""
    stats = (
        orders.where((F.col("status") == "SUCCESS") & F.col("total").isNotNull())
        .groupBy("channel")
        .agg(
            F.percentile_approx("total", list(quantiles), accuracy).alias("_values"),
            F.count("*").alias("n"),
        )
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return stats.select(
        "channel", F.posexplode(qs).alias("_i", "q"), "_values", "n"
    ).select("channel", "q", F.col("_values")[F.col("_i")].cast("bigint").alias("value"), "n")


CUR = f"WITH cur AS ({CUR_ORDERS}), cl AS ({CLEAN_LINES})"

DAILY_REVENUE_SQL = f"""
{CUR}
SELECT order_date, count(*) AS order_count, CAST(sum(coalesce(total, 0)) AS BIGINT) AS revenue
FROM cur WHERE status IS NOT NULL AND status <> 'RETURNED' GROUP BY order_date
"""

SALES_BY_SEGMENT_SQL = f"""
{CUR}
SELECT CASE WHEN customer_id IN (SELECT customer_id FROM loyalty_cards) THEN 'MEMBER' ELSE 'WALK_IN' END AS segment,
       channel, count(*) AS orders, CAST(sum(coalesce(total, 0)) AS BIGINT) AS revenue
FROM cur WHERE status IS NOT NULL AND status <> 'RETURNED' GROUP BY ALL
"""

_SOLD_2024 = """
SELECT cl.product_id, cl.qty, o.order_date, p.list_price, p.category_id, p.manufacturer
FROM cl JOIN cur o USING (order_id) JOIN products p USING (product_id)
WHERE o.status IS DISTINCT FROM 'RETURNED' AND o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

PRODUCT_SALES_BY_PRODUCT_SQL = f"""
{CUR}, s AS ({_SOLD_2024})
SELECT product_id, CAST(sum(qty) AS BIGINT) AS units, CAST(sum(qty * coalesce(list_price, 0)) AS BIGINT) AS revenue
FROM s GROUP BY product_id
"""

PRODUCT_ABC_CLASSES_SQL = f"""
{CUR}, s AS ({_SOLD_2024}),
r AS (SELECT p.product_id, CAST(coalesce(sum(s.qty * coalesce(s.list_price, 0)), 0) AS BIGINT) AS revenue
      FROM products p LEFT JOIN s USING (product_id) GROUP BY p.product_id),
c AS (SELECT *, row_number() OVER o AS rank, sum(revenue) OVER (o ROWS UNBOUNDED PRECEDING) AS upto, sum(revenue) OVER () AS total
      FROM r WINDOW o AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, rank, CAST(upto AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS cum_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM c
"""

PRODUCT_SALES_BY_CATEGORY_SQL = f"""
{CUR}, s AS ({_SOLD_2024})
SELECT s.category_id, trim(c.category_name) AS category_name, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(qty * coalesce(list_price, 0)) AS BIGINT) AS revenue
FROM s LEFT JOIN product_categories c USING (category_id) GROUP BY ALL
"""

PRODUCT_SALES_BY_MANUFACTURER_SQL = f"""
{CUR}, s AS ({_SOLD_2024})
SELECT manufacturer, CAST(sum(qty) AS BIGINT) AS units, CAST(sum(qty * coalesce(list_price, 0)) AS BIGINT) AS revenue
FROM s GROUP BY manufacturer
"""

MONTHLY_REVENUE_SQL = f"""
{CUR}
SELECT date_trunc('month', order_date)::DATE AS month, channel,
       count(*) FILTER (WHERE status = 'SUCCESS') AS orders,
       CAST(coalesce(sum(coalesce(total, 0)) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(coalesce(total, 0)) FILTER (WHERE status = 'RETURNED'), 0) AS BIGINT) AS returned,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'RETURNED')) AS other_orders
FROM cur GROUP BY ALL
"""

CATEGORY_REVENUE_ROLLUP_SQL = f"""
{CUR}, s AS ({_SOLD_2024})
SELECT 2 AS level, category_id, date_trunc('month', order_date)::DATE AS month, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(qty * coalesce(list_price, 0)) AS BIGINT) AS revenue FROM s GROUP BY 2, 3
UNION ALL
SELECT 1, category_id, NULL, CAST(sum(qty) AS BIGINT), CAST(sum(qty * coalesce(list_price, 0)) AS BIGINT) FROM s GROUP BY 2
UNION ALL
SELECT 0, NULL, NULL, CAST(sum(qty) AS BIGINT), CAST(sum(qty * coalesce(list_price, 0)) AS BIGINT) FROM s
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
{CUR}, s AS ({_SOLD_2024}),
u AS (SELECT category_id, product_id, CAST(sum(qty) AS BIGINT) AS units FROM s GROUP BY ALL)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS rank FROM u)
WHERE rank <= 10
"""

PAYMENT_MIX_SQL = f"""
{CUR}
SELECT channel, payment_method, count(*) AS orders, CAST(sum(coalesce(total, 0)) AS BIGINT) AS value,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM cur WHERE status = 'SUCCESS' GROUP BY channel, payment_method
"""

DELIVERY_BACKLOG_SQL = f"""
{CUR}
SELECT order_id, customer_id, order_date, ship_status, CAST(DATE '2024-12-31' - order_date AS INTEGER) AS age_days,
       coalesce(length(trim(ship_address)) > 0, false) AS has_address
FROM cur WHERE channel = 'ONLINE' AND (status IS NULL OR status NOT IN ('RETURNED', 'CANCELLED'))
  AND ship_status IS DISTINCT FROM 'DELIVERED'
"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
{CUR}
SELECT product_id, CAST(sum(qty) AS BIGINT) AS sold,
       CAST(sum(CASE WHEN status = 'RETURNED' THEN qty ELSE 0 END) AS BIGINT) AS returned,
       sum(CASE WHEN status = 'RETURNED' THEN qty ELSE 0 END) / sum(qty) AS rate
FROM cl JOIN cur USING (order_id) WHERE status IN ('SUCCESS', 'RETURNED') GROUP BY product_id
"""

RETURNED_QUANTITIES_SQL = f"""
{CUR}
SELECT product_id, CAST(sum(qty) AS BIGINT) AS qty FROM order_lines
WHERE qty > 0 AND order_id IN (SELECT order_id FROM cur WHERE status = 'RETURNED')
GROUP BY product_id
"""

COHORT_RETENTION_SQL = f"""
{CUR},
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM cur
      WHERE status = 'SUCCESS' AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
z AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT f.cohort, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_after, count(*) AS active, z.size,
       count(*) / z.size AS rate
FROM a JOIN f USING (customer_id) JOIN z USING (cohort) GROUP BY f.cohort, months_after, z.size
"""

BASKET_PAIR_COUNTS_SQL = f"""
{CUR},
b AS (SELECT DISTINCT order_id, product_id FROM cl WHERE order_id IN (SELECT order_id FROM cur WHERE status = 'SUCCESS')),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
i AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 20)
SELECT product_a, product_b, orders, orders / n.n AS support, orders * n.n / (ia.c * ib.c) AS lift
FROM p, n, i ia, i ib WHERE ia.product_id = product_a AND ib.product_id = product_b
"""
