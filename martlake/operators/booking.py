"""Booking of incoming orders: headers, lines, stock and the buyers' tiers from one set of decisions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.loyalty import retier_customers
from martlake.operators.orders import decrement_stock
from martlake.plans.clean import latest_versions
from martlake.plans.keys import left_join_nullable
from martlake.session import checkpoint

KEEPS_STOCK = ("RETURNED", "CANCELLED")


@dataclass
class Booking:
    """Outputs of one batch: orders and lines to add, whole stock and cards tables, and a row per incoming order."""

    orders: DataFrame
    lines: DataFrame
    stock: DataFrame
    cards: DataFrame
    report: DataFrame


def book_orders(
    booked: DataFrame, shoppers: DataFrame, stock: DataFrame, cards: DataFrame, incoming: DataFrame, lines: DataFrame,
    as_of: str | dt.date = "2024-12-31",
) -> Booking:
    """Book ``incoming`` clean order headers with their ``lines`` (order_id, product_id, qty).

    An order or line that was sent several times is booked once, and an order
    that is among ``booked`` already is not booked again, so a repeated batch
    changes nothing.  An order of a customer who is no shopper is refused with
    its lines; walk-ins have none.  Booked orders take their quantities from the
    products in ``stock``, below zero if need be, unless returned or cancelled.
    Their buyers' cards are re-tiered over earlier and new orders.

    The report: ``order_id``, ``outcome`` (``BOOKED``, ``unknown_customer`` or
    ``already_booked``), ``units`` taken, ``short_products`` (taken products
    whose stock is below zero after the whole batch) and the buyer's ``tier``.
    """
    once = latest_versions(incoming)
    have = booked.select("order_id").distinct().withColumn("_have", F.lit(True))
    known = shoppers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    checked = left_join_nullable(once.join(have, "order_id", "left"), known, "customer_id")
    outcome = (
        F.when(F.col("_have").isNotNull(), "already_booked")
        .when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), "unknown_customer").otherwise("BOOKED")
    )
    decided = checkpoint(checked.withColumn("outcome", outcome).drop("_have", "_known"))
    new = decided.where("outcome = 'BOOKED'").drop("outcome")

    new_lines = checkpoint(lines.select("order_id", "product_id", "qty").distinct().join(new.select("order_id"), "order_id", "left_semi"))
    sold = new.where(~F.coalesce(F.col("status").isin(*KEEPS_STOCK), F.lit(False))).select("order_id")
    taken = new_lines.join(sold, "order_id", "left_semi").join(stock.select("product_id").distinct(), "product_id", "left_semi")
    new_stock = checkpoint(decrement_stock(stock, taken)[0])
    short = new_stock.select("product_id", (F.col("on_hand") < 0).cast("bigint").alias("_short"))
    per_order = taken.join(short, "product_id").groupBy("order_id").agg(F.sum("qty").alias("units"), F.sum("_short").alias("short_products"))

    buyers = new.where("customer_id is not null").select("customer_id").distinct()
    columns = ["customer_id", "order_date", "total", "status"]
    history = booked.select(*columns).unionByName(new.select(*columns)).join(buyers, "customer_id", "left_semi")
    new_cards = checkpoint(retier_customers(shoppers, cards, history, buyers, as_of)[0])

    tiers = new_cards.join(buyers, "customer_id", "left_semi").select("customer_id", F.col("tier").alias("_tier"))
    report = left_join_nullable(decided.select("order_id", "customer_id", "outcome"), tiers, "customer_id").join(per_order, "order_id", "left")
    return Booking(new, new_lines, new_stock, new_cards, report.select(
        "order_id", "outcome", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units", "short_products")],
        F.when(F.col("outcome") == "BOOKED", F.col("_tier")).alias("tier"),
    ))
