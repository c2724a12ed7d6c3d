"""Order handling: queued order changes, appends, returns and restocking.

Queued changes must behave as if applied one at a time in ``seq`` order, but
they are evaluated as one batch:

* Checks that do not depend on earlier requests (unknown action, order or
  product, a bad ADD quantity) are plain joins.
* Whether a line exists just before request *i* depends only on the last
  ADD_LINE or REMOVE_LINE before it: after an ADD the line exists (it was
  added, or the ADD was refused because it already existed); after a REMOVE it
  does not.  So line existence, acceptance and the quantity a line holds at
  any moment are running ``last(... ignorenulls)`` windows over the requests
  of one (order_id, product_id), ordered by ``seq``.
* A RETURN is accepted for the first valid RETURN of an order that was not
  already returned.  It puts back what each line of the order holds at that
  moment: a marker row per line of the order is inserted into the line's
  timeline at the RETURN's ``seq`` and reads the same windows.

Lines, totals and stock are all derived from that one set of accepted
requests, so the three output tables always agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.sqltext import channel_sql, payment_sql, ship_sql, status_sql
from martlake.operators.stock import unique_movements
from martlake.plans.keys import left_join_nullable
from martlake.session import checkpoint

ACTIONS = ("ADD_LINE", "REMOVE_LINE", "SET_QTY", "RETURN")
LINE_ACTIONS = ("ADD_LINE", "REMOVE_LINE", "SET_QTY")
_MARK = "@RETURN"


@dataclass
class OrderChanges:
    """Outputs of one batch of order change requests."""

    lines: DataFrame
    orders: DataFrame
    stock: DataFrame
    rejected: DataFrame


def apply_order_requests(
    orders: DataFrame, lines: DataFrame, products: DataFrame, stock: DataFrame, requests: DataFrame
) -> OrderChanges:
    """Apply change requests in ``seq`` order.

    ``orders``: clean orders (order_id, total, status codes); ``lines``: clean
    lines (order_id, product_id, qty); ``products``: product_id, list_price;
    ``stock``: product_id, max_qty, on_hand; ``requests``: seq, action,
    order_id, product_id, qty.  The returned orders keep every column of
    ``orders``.  Only the lines of requested orders are evaluated; all others
    are copied.
    """
    req = requests.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.upper(F.trim("action")).alias("action"),
        "order_id", "product_id", F.col("qty").cast("int").alias("qty"),
    )
    requested = req.select("order_id").distinct()
    head = orders.join(requested, "order_id", "left_semi").select(
        "order_id", F.lit(True).alias("_order_ok"), F.col("status").alias("_status0")
    )
    prices = products.select(
        "product_id", F.lit(True).alias("_product_ok"),
        F.coalesce(F.col("list_price"), F.lit(0)).cast("bigint").alias("_price"),
    ).dropDuplicates(["product_id"])

    checked = req.join(head, "order_id", "left").join(prices, "product_id", "left")
    static_reason = (
        F.when(~F.col("action").isin(*ACTIONS) | F.col("action").isNull(), F.lit("unknown_action"))
        .when(F.col("_order_ok").isNull(), F.lit("unknown_order"))
        .when((F.col("action") == "ADD_LINE") & F.col("_product_ok").isNull(), F.lit("unknown_product"))
        .when((F.col("action") == "ADD_LINE") & (F.col("qty").isNull() | (F.col("qty") <= 0)), F.lit("bad_qty"))
    )
    # The checked requests feed the returns, the line timelines and the rejections: materialise
    # them once (they are as small as the request queue) instead of re-joining the orders for each.
    checked = checkpoint(checked.withColumn("_static", static_reason))
    req_cols = ["seq", "action", "order_id", "product_id", "qty"]
    static_rejected = checked.where(F.col("_static").isNotNull()).select(
        *req_cols, F.col("_static").alias("reason")
    )
    valid = checked.where(F.col("_static").isNull())

    # Returns: the first valid RETURN of an order not already returned is accepted.
    returns = valid.where(F.col("action") == "RETURN")
    accepted_returns = (
        returns.groupBy("order_id")
        .agg(
            F.min("seq").alias("_ret_seq"),
            F.max(F.col("_status0").eqNullSafe(F.lit("RETURNED"))).alias("_was_returned"),
        )
        .where(~F.col("_was_returned"))
        .select("order_id", "_ret_seq")
    )
    return_rejected = (
        returns.join(accepted_returns, "order_id", "left")
        .where(F.col("_ret_seq").isNull() | (F.col("seq") != F.col("_ret_seq")))
        .select(*req_cols, F.lit("already_returned").alias("reason"))
    )

    # Line timelines: valid line requests plus one RETURN marker per line of a returned order.
    own_lines = checkpoint(lines.join(valid.select("order_id").distinct(), "order_id", "left_semi"))
    line_reqs = valid.where(F.col("action").isin(*LINE_ACTIONS)).select(*req_cols, "_price")
    returned_ids = accepted_returns.select("order_id")
    keys_of_returned = (
        own_lines.join(returned_ids, "order_id", "left_semi").select("order_id", "product_id")
        .unionByName(line_reqs.join(returned_ids, "order_id", "left_semi").select("order_id", "product_id"))
        .distinct()
    )
    markers = keys_of_returned.join(accepted_returns, "order_id", "inner").select(
        F.col("_ret_seq").alias("seq"), F.lit(_MARK).alias("action"), "order_id", "product_id",
        F.lit(None).cast("int").alias("qty"), F.lit(0).cast("bigint").alias("_price"),
    )
    init = own_lines.select("order_id", "product_id", F.col("qty").cast("bigint").alias("_init_qty"))
    timeline = line_reqs.unionByName(markers).join(init, ["order_id", "product_id"], "left")

    w = Window.partitionBy("order_id", "product_id").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    add_or_remove = F.when(F.col("action") == "ADD_LINE", F.lit(1)).when(F.col("action") == "REMOVE_LINE", F.lit(0))
    t = timeline.withColumn("_ar", add_or_remove).withColumn(
        "_present", F.coalesce(F.last("_ar", ignorenulls=True).over(before) == 1, F.col("_init_qty").isNotNull())
    )
    qty_ok = F.col("qty").isNotNull() & (F.col("qty") > 0)
    t = t.withColumn(
        "_reason",
        F.when((F.col("action") == "ADD_LINE") & F.col("_present"), F.lit("duplicate_line"))
        .when(F.col("action").isin("REMOVE_LINE", "SET_QTY") & ~F.col("_present"), F.lit("unknown_line"))
        .when((F.col("action") == "SET_QTY") & ~qty_ok, F.lit("bad_qty")),
    ).withColumn(
        "_accepted", F.col("_reason").isNull() & (F.col("action") != _MARK)
    ).withColumn(
        "_setq", F.when(F.col("_accepted") & F.col("action").isin("ADD_LINE", "SET_QTY"), F.col("qty").cast("bigint"))
    )
    t = t.withColumn(
        "_qty_before",
        F.when(F.col("_present"), F.coalesce(F.last("_setq", ignorenulls=True).over(before), F.col("_init_qty"))),
    ).withColumn(
        "_delta",
        F.when(~F.col("_accepted"), F.lit(None).cast("bigint"))
        .when(F.col("action") == "ADD_LINE", F.col("qty") * F.col("_price"))
        .when(F.col("action") == "REMOVE_LINE", -F.col("_qty_before") * F.col("_price"))
        .when(F.col("action") == "SET_QTY", (F.col("qty") - F.col("_qty_before")) * F.col("_price")),
    ).withColumn(
        "_restock", F.when((F.col("action") == _MARK) & F.col("_present"), F.col("_qty_before"))
    )
    # Every output below reads the evaluated timelines; materialise them once.
    t = checkpoint(t)

    line_rejected = t.where(F.col("_reason").isNotNull() & (F.col("action") != _MARK)).select(
        *req_cols, F.col("_reason").alias("reason")
    )

    # Final state of every touched line: last add/remove decides existence, last accepted set decides qty.
    final = (
        t.groupBy("order_id", "product_id")
        .agg(
            F.max_by("_ar", F.when(F.col("_ar").isNotNull(), F.col("seq"))).alias("_last_ar"),
            F.max_by("_setq", F.when(F.col("_setq").isNotNull(), F.col("seq"))).alias("_last_setq"),
            F.first("_init_qty").alias("_init_qty"),
        )
        .where(F.coalesce(F.col("_last_ar") == 1, F.col("_init_qty").isNotNull()))
        .select("order_id", "product_id", F.coalesce("_last_setq", "_init_qty").alias("qty"))
    )
    touched = t.select("order_id", "product_id")
    new_lines = lines.select("order_id", "product_id", F.col("qty").cast("bigint").alias("qty")).join(
        touched, ["order_id", "product_id"], "left_anti"
    ).unionByName(final)

    deltas = (
        t.where(F.col("_accepted"))
        .groupBy("order_id")
        .agg(F.sum("_delta").alias("_delta"))
    )
    edited = F.coalesce(F.col("total"), F.lit(0)) + F.col("_delta")
    new_orders = (
        orders.join(deltas, "order_id", "left")
        .join(accepted_returns.select("order_id", F.lit(True).alias("_returned")), "order_id", "left")
        .withColumn("total", F.coalesce(edited, F.col("total")).cast("bigint"))
        .withColumn("status", F.when(F.col("_returned"), F.lit("RETURNED")).otherwise(F.col("status")))
        .select(*orders.columns)
    )

    restock = t.where(F.col("_restock").isNotNull()).groupBy("product_id").agg(F.sum("_restock").alias("_back"))
    on_hand = F.col("on_hand").cast("bigint") + F.coalesce(F.col("_back"), F.lit(0))
    new_stock = stock.join(restock, "product_id", "left").withColumn("on_hand", on_hand).select(*stock.columns)
    rejected = static_rejected.unionByName(return_rejected).unionByName(line_rejected)
    return OrderChanges(new_lines, new_orders, new_stock, rejected)


def _one_action(requests: DataFrame, action: str) -> DataFrame:
    """Requests of one kind as change requests: ``seq`` kept if given, else numbered in an arbitrary order."""
    seq = F.col("seq") if "seq" in requests.columns else F.monotonically_increasing_id()
    product = F.col("product_id") if "product_id" in requests.columns else F.lit(None).cast("string")
    qty = F.col("qty") if "qty" in requests.columns else F.lit(None).cast("int")
    return requests.select(
        seq.cast("bigint").alias("seq"), F.lit(action).alias("action"), "order_id",
        product.alias("product_id"), qty.cast("int").alias("qty"),
    )


def add_order_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, stock: DataFrame, requests: DataFrame
) -> OrderChanges:
    """Add lines (order_id, product_id, qty); totals rise by qty x list price; repeats are ``duplicate_line``."""
    return apply_order_requests(orders, lines, products, stock, _one_action(requests, "ADD_LINE"))


def remove_order_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, stock: DataFrame, requests: DataFrame
) -> OrderChanges:
    """Remove lines (order_id, product_id); totals fall by the removed value; missing lines are ``unknown_line``."""
    return apply_order_requests(orders, lines, products, stock, _one_action(requests, "REMOVE_LINE"))


def set_line_quantities(
    orders: DataFrame, lines: DataFrame, products: DataFrame, stock: DataFrame, requests: DataFrame
) -> OrderChanges:
    """Set absolute line quantities (order_id, product_id, qty); the last request of a line wins."""
    return apply_order_requests(orders, lines, products, stock, _one_action(requests, "SET_QTY"))


def return_orders(
    orders: DataFrame, lines: DataFrame, products: DataFrame, stock: DataFrame, requests: DataFrame
) -> OrderChanges:
    """Mark orders (order_id) RETURNED and put their lines back on the shelf; a second return is refused."""
    return apply_order_requests(orders, lines, products, stock, _one_action(requests, "RETURN"))


def restock_returns(stock: DataFrame, raw_lines: DataFrame, returned: DataFrame) -> DataFrame:
    """Add the quantities (qty > 0, repeats kept) of the returned orders' raw lines to on_hand.

    ``returned`` lists order ids; an id listed twice counts once.  No cap at max_qty.
    """
    back = (
        raw_lines.where(F.col("qty") > 0)
        .join(returned.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("qty").alias("_back"))
    )
    return stock.join(back, "product_id", "left").select(
        "product_id", (F.col("on_hand").cast("bigint") + F.coalesce("_back", F.lit(0))).alias("on_hand")
    )


def append_orders(existing: DataFrame, shoppers: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append order headers from ``requests`` (seq plus order columns).

    Rejects ``duplicate_order`` when the id exists already or an earlier
    request was accepted for it, and ``unknown_customer`` for a non-null
    customer id that is not a shopper.  Columns a request omits are null.
    Returns ``(orders, rejected)``.
    """
    known = shoppers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    have = existing.select("order_id").distinct().withColumn("_exists", F.lit(True))
    checked = left_join_nullable(requests.join(have, "order_id", "left"), known, "customer_id")
    ok_customer = F.col("customer_id").isNull() | F.col("_known").isNotNull()
    # The first request of an order id that passes the customer check is the one accepted.
    first_ok = F.min(F.when(ok_customer, F.col("seq"))).over(Window.partitionBy("order_id"))
    reason = (
        F.when(F.col("_exists").isNotNull(), F.lit("duplicate_order"))
        .when(F.col("_first_ok") < F.col("seq"), F.lit("duplicate_order"))
        .when(~ok_customer, F.lit("unknown_customer"))
    )
    decided = checked.withColumn("_first_ok", first_ok).withColumn("reason", reason)
    req_cols = [c for c in requests.columns]
    accepted = decided.where(F.col("reason").isNull()).select(*[c for c in req_cols if c != "seq"])
    rejected = decided.where(F.col("reason").isNotNull()).select(*req_cols, "reason")
    return existing.unionByName(accepted, allowMissingColumns=True), rejected


def decrement_stock(stock: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Subtract requested quantities from on_hand, with no floor at zero.

    Requests (product_id, qty) are summed per product before the join, so the
    result equals applying them one at a time in any order.  Requests for
    unknown products change nothing and come back with reason ``unknown_product``.
    """
    taken = requests.groupBy("product_id").agg(F.sum("qty").alias("_taken"))
    on_hand = F.col("on_hand").cast("bigint") - F.coalesce("_taken", F.lit(0))
    new_stock = stock.join(taken, "product_id", "left").withColumn("on_hand", on_hand).select(*stock.columns)
    rejected = requests.join(stock.select("product_id"), "product_id", "left_anti").withColumn(
        "reason", F.lit("unknown_product")
    )
    return new_stock, rejected


def sale_requests(movements: DataFrame) -> DataFrame:
    """Stock decrements from the movement feed: one per distinct sale movement (delta < 0), its first received copy."""
    sales = unique_movements(movements.where(F.col("delta") < 0))
    return sales.select("movement_id", "product_id", (-F.col("delta")).cast("bigint").alias("qty"))


def repeat_request_conflicts(requests: DataFrame) -> DataFrame:
    """Lines (and, for RETURN, orders) targeted by more than one request."""
    action = F.upper(F.trim("action"))
    keyed = requests.select(
        "seq", action.alias("action"), "order_id",
        F.when(action == "RETURN", F.lit(None).cast("string")).otherwise(F.col("product_id")).alias("product_id"),
    )
    return (
        keyed.groupBy("order_id", "product_id")
        .agg(
            F.count("*").alias("requests"),
            F.array_join(F.array_sort(F.collect_set("action")), ",").alias("actions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("requests") > 1)
    )


def snapshot_diff(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows INSERTED, DELETED or CHANGED between two versions of a keyed table.

    Non-key columns are compared null-safely; unchanged keys give no row.  The
    output has ``change`` and every non-key column as ``<col>_before`` and
    ``<col>_after``.
    """
    values = [c for c in before.columns if c not in keys]
    b = before.select(*keys, *[F.col(c).alias(f"{c}_before") for c in values], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"{c}_after") for c in values], F.lit(True).alias("_in_a"))
    joined = b.join(a, keys, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("INSERTED"))
        .when(F.col("_in_a").isNull(), F.lit("DELETED"))
        .when(~same, F.lit("CHANGED"))
    )
    cols = [*keys, "change"]
    for c in values:
        cols += [f"{c}_before", f"{c}_after"]
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(*cols)


def version_history(versions: DataFrame) -> DataFrame:
    """Every version of each order with its period of validity.

    ``versions``: clean order rows with ``loaded_at``; rows equal in order_id
    and loaded_at are copies.  A version is valid from its ``loaded_at`` until
    the order's next one (null: still valid).
    """
    w = Window.partitionBy("order_id").orderBy("loaded_at")
    return (
        versions.dropDuplicates(["order_id", "loaded_at"])
        .withColumn("version", F.row_number().over(w))
        .withColumn("valid_to", F.lead("loaded_at").over(w))
        .select(
            "order_id", "version", F.col("loaded_at").alias("valid_from"), "valid_to", "customer_id", "order_date",
            "total", "payment_method", "status", "channel", "ship_address", "ship_status",
        )
    )


def extend_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """``history`` with later deliveries added; one that arrives after a newer version splits its period."""
    known = history.withColumnRenamed("valid_from", "loaded_at").drop("version", "valid_to")
    return version_history(known.unionByName(versions.select(*known.columns)))


ORDER_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (order_id, loaded_at) * FROM store_orders)
SELECT order_id, CAST(row_number() OVER w AS INT) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       customer_id, order_date, total, {payment_sql()} AS payment_method, {status_sql()} AS status, {channel_sql()} AS channel,
       ship_address, {ship_sql()} AS ship_status
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
"""

REPEAT_REQUEST_CONFLICTS_SQL = """
WITH r AS (SELECT seq, upper(trim(action)) AS action, order_id,
                  CASE WHEN upper(trim(action)) = 'RETURN' THEN NULL ELSE product_id END AS product_id
           FROM order_requests)
SELECT order_id, product_id, count(*) AS requests, string_agg(DISTINCT action, ',' ORDER BY action) AS actions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM r GROUP BY order_id, product_id HAVING count(*) > 1
"""
