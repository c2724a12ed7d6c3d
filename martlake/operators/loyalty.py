"""Customer care: trailing-year spend, tiers, birthday vouchers and account changes.

Spend is always aggregated per customer *before* it meets the cards table, so
the only wide shuffle is the partial-then-final sum over orders; a customer
who owns a third of all orders is absorbed by the map-side partial sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import as_date, trailing_year_start
from martlake.functions.labels import (
    TIERS,
    tier_code,
    tier_for_spend,
    tier_min_spend,
    tier_rank,
    voucher_amount,
)
from martlake.functions.text import collapse_spaces, nfc
from martlake.functions.sqltext import CUR_ORDERS, band_sql, rank_sql, tier_sql
from martlake.session import checkpoint


def spend_by_customer(
    orders: DataFrame, as_of: str | dt.date, statuses: Iterable[str] | None = None
) -> DataFrame:
    """(customer_id, spend) over clean orders dated on or after the trailing-year start.

    No upper bound on the date; null totals count 0; walk-ins are dropped
    before the shuffle.  ``statuses`` restricts to those status codes.
    """
    cond = (F.col("order_date") >= trailing_year_start(as_of)) & F.col("customer_id").isNotNull()
    if statuses is not None:
        cond = cond & F.col("status").isin(list(statuses))
    return (
        orders.where(cond)
        .groupBy("customer_id")
        .agg(F.sum(F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("spend"))
    )


def customer_spend(
    shoppers: DataFrame, orders: DataFrame, as_of: str | dt.date = "2024-12-31",
    statuses: Iterable[str] | None = None,
) -> DataFrame:
    """Trailing-year spend of every registered customer, 0 when none."""
    spend = spend_by_customer(orders, as_of, statuses)
    return (
        shoppers.select("customer_id")
        .join(spend, "customer_id", "left")
        .select("customer_id", F.coalesce("spend", F.lit(0)).cast("bigint").alias("spend"))
    )


def _card_spend(cards: DataFrame, orders: DataFrame, as_of, statuses=None) -> DataFrame:
    spend = spend_by_customer(orders, as_of, statuses)
    return cards.join(spend, "customer_id", "left").withColumn(
        "spend", F.coalesce("spend", F.lit(0)).cast("bigint")
    )


def retier_all(cards: DataFrame, orders: DataFrame, as_of: str | dt.date = "2024-12-31") -> DataFrame:
    """Month-start re-tier of every card from trailing-year spend over orders of any status.

    Tiers may go down; cards whose customer has no shopper row are re-tiered too.
    Returns customer_id, birth_date, issued_on, tier (code), spend.
    """
    return _card_spend(cards, orders, as_of).select(
        "customer_id", "birth_date", "issued_on", tier_for_spend("spend").alias("tier"), "spend"
    )


def retier_customers(
    shoppers: DataFrame, cards: DataFrame, orders: DataFrame, requests: DataFrame,
    as_of: str | dt.date = "2024-12-31",
) -> tuple[DataFrame, DataFrame]:
    """Re-tier the requested customers from their SUCCESS orders of the trailing year.

    ``requests`` holds ``customer_id`` (and optionally ``seq``).  Returns
    ``(cards, rejected)``: all cards with requested ones carrying the new tier
    code and the rest their stored label, and requests for ids that are not
    shoppers with reason ``unknown_customer``.  A shopper without a card is a
    no-op.
    """
    known = shoppers.select("customer_id").distinct()
    rejected = requests.join(known, "customer_id", "left_anti").withColumn(
        "reason", F.lit("unknown_customer")
    )
    wanted = requests.select("customer_id").distinct().join(known, "customer_id", "left_semi")
    spend = spend_by_customer(orders, as_of, ["SUCCESS"])
    new_tiers = (
        wanted.join(spend, "customer_id", "left")
        .select("customer_id", tier_for_spend(F.coalesce("spend", F.lit(0))).alias("_new_tier"))
    )
    out = cards.join(new_tiers, "customer_id", "left").select(
        "customer_id", "birth_date", "issued_on",
        F.coalesce("_new_tier", "tier").alias("tier"),
    )
    return out, rejected


def stale_tiers(cards: DataFrame, orders: DataFrame, as_of: str | dt.date = "2024-12-31") -> DataFrame:
    """Cards whose stored tier differs from the tier their SUCCESS trailing-year orders earn."""
    return (
        _card_spend(cards, orders, as_of, ["SUCCESS"])
        .select(
            "customer_id",
            tier_code("tier").alias("stored_tier"),
            tier_for_spend("spend").alias("earned_tier"),
            "spend",
        )
        .where(~F.col("stored_tier").eqNullSafe(F.col("earned_tier")))
    )


def birthday_customers(shoppers: DataFrame, cards: DataFrame, birth_month: int = 12) -> DataFrame:
    """Card holders born in ``birth_month`` who are shoppers, with name and tier code."""
    return (
        cards.where(F.month("birth_date") == F.lit(birth_month))
        .join(shoppers.select("customer_id", "name").dropDuplicates(["customer_id"]), "customer_id", "inner")
        .select("customer_id", "name", "birth_date", tier_code("tier").alias("tier"))
    )


def campaign_of(year: int, month: int) -> str:
    """Campaign label of a birthday month: ``yyyy-mm``."""
    return f"{year:04d}-{month:02d}"


# A voucher code is 'PGG' and 12 hex digits.  For the usual 10-digit phone
# number ids the 46-bit (phone, campaign month) pair is run through a keyed
# Feistel permutation, so codes of different vouchers can never collide; other
# ids fall back to a salted SHA-256 with the top bit set, which keeps them
# apart from the permuted range.
_HALF_BITS = 23
_HALF_MASK = (1 << _HALF_BITS) - 1


def _feistel(value: Column, salt: str, rounds: int = 4) -> Column:
    left = F.shiftright(value, _HALF_BITS).bitwiseAND(F.lit(_HALF_MASK))
    right = value.bitwiseAND(F.lit(_HALF_MASK))
    for r in range(rounds):
        mix = F.xxhash64(right, F.lit(salt), F.lit(r)).bitwiseAND(F.lit(_HALF_MASK))
        left, right = right, left.bitwiseXOR(mix)
    return F.shiftleft(left, _HALF_BITS).bitwiseOR(right)


def voucher_code(customer_id: Column, campaign: Column, salt: str = "birthday") -> Column:
    """Stable code for (customer_id, campaign)."""
    year = F.substring(campaign, 1, 4).cast("int")
    month = F.substring(campaign, 6, 2).cast("int")
    phone_like = customer_id.rlike("^[0-9]{10}$") & year.between(2000, 2255) & month.between(1, 12)
    packed = (
        F.shiftleft(customer_id.cast("bigint"), 12)
        .bitwiseOR(F.shiftleft((year - F.lit(2000)).cast("bigint"), 4))
        .bitwiseOR(month.cast("bigint"))
    )
    hashed = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(salt), customer_id, campaign), 256), 1, 12), 16, 10)
    fallback = hashed.cast("bigint").bitwiseOR(F.lit(1 << 47))
    value = F.when(phone_like, _feistel(packed, salt)).otherwise(fallback)
    return F.concat(F.lit("PGG"), F.lpad(F.upper(F.hex(value)), 12, "0"))


def issue_birthday_vouchers(
    shoppers: DataFrame, cards: DataFrame, vouchers: DataFrame, birth_month: int = 12,
    as_of: str | dt.date = "2024-12-01", salt: str = "birthday",
) -> DataFrame:
    """New birthday vouchers: one per eligible card holder without one for the campaign.

    The campaign is the year of ``as_of`` and the birth month.  Amount by tier,
    valid for one month from ``as_of``.  Running it again after appending its
    output adds nothing, and the code of a (customer, campaign) never changes.
    """
    as_of = as_date(as_of)
    campaign = campaign_of(as_of.year, birth_month)
    holders = vouchers.where(F.col("campaign") == F.lit(campaign)).select("customer_id")
    return (
        birthday_customers(shoppers, cards, birth_month)
        .join(holders, "customer_id", "left_anti")
        .select(
            "customer_id",
            voucher_code(F.col("customer_id"), F.lit(campaign), salt).alias("code"),
            voucher_amount("tier").alias("amount"),
            F.lit(as_of).alias("valid_from"),
            F.add_months(F.lit(as_of), 1).alias("valid_to"),
            F.lit(campaign).alias("campaign"),
        )
    )


def missed_vouchers(
    shoppers: DataFrame, cards: DataFrame, vouchers: DataFrame, birth_month: int = 6, year: int = 2024
) -> DataFrame:
    """Birthday customers of a campaign month who hold no voucher for that campaign."""
    campaign = campaign_of(year, birth_month)
    holders = vouchers.where(F.col("campaign") == F.lit(campaign)).select("customer_id")
    return (
        birthday_customers(shoppers, cards, birth_month)
        .join(holders, "customer_id", "left_anti")
        .select("customer_id", "birth_date", "tier", F.lit(campaign).alias("campaign"))
    )


def duplicate_vouchers(vouchers: DataFrame) -> DataFrame:
    """Customers with several vouchers in one campaign, and codes used on several rows."""
    by_customer = (
        vouchers.groupBy("customer_id", "campaign")
        .agg(F.count("*").alias("n"), F.sum("amount").cast("bigint").alias("amount"))
        .where(F.col("n") > 1)
        .select(F.lit("customer").alias("kind"), "customer_id", "campaign",
                F.lit(None).cast("string").alias("code"), "n", "amount")
    )
    by_code = (
        vouchers.groupBy("code")
        .agg(F.count("*").alias("n"), F.sum("amount").cast("bigint").alias("amount"))
        .where(F.col("n") > 1)
        .select(F.lit("code").alias("kind"), F.lit(None).cast("string").alias("customer_id"),
                F.lit(None).cast("string").alias("campaign"), "code", "n", "amount")
    )
    return by_customer.unionByName(by_code)


def voucher_liability(vouchers: DataFrame, as_of: str | dt.date = "2024-12-15") -> DataFrame:
    """Count, distinct holders and value of vouchers valid on ``as_of``, by campaign."""
    d = F.lit(as_date(as_of))
    return (
        vouchers.where((F.col("valid_from") <= d) & (d <= F.col("valid_to")))
        .groupBy("campaign")
        .agg(
            F.count("*").alias("vouchers"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("amount").cast("bigint").alias("amount"),
        )
    )


def tier_distribution(cards: DataFrame, orders: DataFrame, as_of: str | dt.date = "2024-12-31") -> DataFrame:
    """Cards and summed spend per tier after a month-start re-tier; all six tiers present."""
    spark = cards.sparkSession
    tiers = spark.createDataFrame([(t,) for t in TIERS], "tier string")
    counts = retier_all(cards, orders, as_of).groupBy("tier").agg(
        F.count("*").alias("cards"), F.sum("spend").cast("bigint").alias("spend")
    )
    return tiers.join(counts, "tier", "left").select(
        "tier", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        F.coalesce("spend", F.lit(0)).cast("bigint").alias("spend"),
    )


def tier_migration(
    cards: DataFrame, orders: DataFrame, from_as_of="2024-11-01", to_as_of="2024-12-01"
) -> DataFrame:
    """Card counts per (from_tier, to_tier) between two month-start re-tiers.

    Both spends come from one pass over the orders: each order is attributed
    to the earlier window, the later one, or both, and summed per customer once.
    """
    start_a, start_b = trailing_year_start(from_as_of), trailing_year_start(to_as_of)
    amount = F.coalesce(F.col("total"), F.lit(0))
    spend = (
        orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") >= F.least(start_a, start_b)))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("order_date") >= start_a, amount).otherwise(0)).alias("spend_a"),
            F.sum(F.when(F.col("order_date") >= start_b, amount).otherwise(0)).alias("spend_b"),
        )
    )
    return (
        cards.select("customer_id")
        .join(spend, "customer_id", "left")
        .select(
            tier_for_spend(F.coalesce("spend_a", F.lit(0))).alias("from_tier"),
            tier_for_spend(F.coalesce("spend_b", F.lit(0))).alias("to_tier"),
        )
        .groupBy("from_tier", "to_tier")
        .agg(F.count("*").alias("cards"))
    )


def voucher_campaign_response(vouchers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign: holders, voucher value, and the holders' SUCCESS orders in the voucher period and before it.

    A holder's period runs from the first ``valid_from`` to the last
    ``valid_to`` of the campaign's vouchers; the one before is as long and ends
    the day before.  Rows that repeat a voucher in every column count once.
    """
    held = vouchers.distinct().groupBy("campaign", "customer_id").agg(
        F.sum("amount").alias("amount"), F.min("valid_from").alias("_from"), F.max("valid_to").alias("_to")
    )
    bought = orders.where((F.col("status") == "SUCCESS") & F.col("customer_id").isNotNull()).select("customer_id", "order_date", "total")
    earliest = F.date_sub("_from", F.datediff("_to", "_from") + 1)
    during = F.col("order_date") >= F.col("_from")
    hits = (
        held.join(bought, "customer_id")
        .where(F.col("order_date").between(earliest, F.col("_to")))
        .groupBy("campaign", "customer_id", during.alias("_during"))
        .agg(F.sum(F.coalesce("total", F.lit(0))).alias("_revenue"))
        .groupBy(F.col("campaign").alias("_campaign"))
        .agg(
            F.count_if("_during").alias("buyers"), F.count_if(~F.col("_during")).alias("buyers_before"),
            F.sum(F.when(F.col("_during"), F.col("_revenue"))).alias("revenue"),
            F.sum(F.when(~F.col("_during"), F.col("_revenue"))).alias("revenue_before"),
        )
    )
    campaigns = held.groupBy("campaign").agg(F.count("customer_id").alias("holders"), F.sum("amount").cast("bigint").alias("amount"))
    figures = ["buyers", "buyers_before", "revenue", "revenue_before"]
    return campaigns.join(hits, F.col("campaign").eqNullSafe(F.col("_campaign")), "left").select(
        "campaign", "holders", "amount", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures]
    )


def tier_next_month_projection(
    cards: DataFrame, orders: DataFrame, current_as_of="2024-12-01", next_as_of="2025-01-01"
) -> DataFrame:
    """Cards whose tier at the next month start would rank below the current one."""
    start_a, start_b = trailing_year_start(current_as_of), trailing_year_start(next_as_of)
    amount = F.coalesce(F.col("total"), F.lit(0))
    spend = (
        orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") >= F.least(start_a, start_b)))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("order_date") >= start_a, amount).otherwise(0)).alias("spend_a"),
            F.sum(F.when(F.col("order_date") >= start_b, amount).otherwise(0)).alias("spend_b"),
        )
    )
    return (
        cards.select("customer_id")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            tier_for_spend(F.coalesce("spend_a", F.lit(0))).alias("current_tier"),
            tier_for_spend(F.coalesce("spend_b", F.lit(0))).alias("next_tier"),
            F.coalesce("spend_b", F.lit(0)).cast("bigint").alias("_next_spend"),
        )
        .where(tier_rank("next_tier") < tier_rank("current_tier"))
        .select(
            "customer_id", "current_tier", "next_tier",
            (tier_min_spend("current_tier") - F.col("_next_spend")).cast("bigint").alias("spend_to_keep"),
        )
    )


def inactive_members(
    shoppers: DataFrame, cards: DataFrame, orders: DataFrame, as_of: str | dt.date = "2024-12-31"
) -> DataFrame:
    """Card holders without a SUCCESS order in the trailing year, with their last SUCCESS order date."""
    start = trailing_year_start(as_of)
    success = (
        orders.where((F.col("status") == "SUCCESS") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.max(F.when(F.col("order_date") >= start, F.lit(True))).alias("_recent"),
        )
    )
    names = shoppers.select("customer_id", "name").dropDuplicates(["customer_id"])
    return (
        cards.select("customer_id")
        .join(success, "customer_id", "left")
        .where(F.col("_recent").isNull())
        .join(names, "customer_id", "left")
        .select("customer_id", "name", "last_order_date")
    )


def customer_profile(shoppers: DataFrame, cards: DataFrame, orders: DataFrame, vouchers: DataFrame) -> DataFrame:
    """One summary row per shopper: card, tier, order counts, spend, first/last order, vouchers."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.count(F.when(F.col("status") == "RETURNED", 1)).alias("returned"),
            F.sum(F.when(F.col("status") == "SUCCESS", F.coalesce(F.col("total"), F.lit(0))).otherwise(0))
            .cast("bigint").alias("lifetime_spend"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    held = vouchers.groupBy("customer_id").agg(F.count("*").alias("vouchers"))
    card = cards.select("customer_id", F.lit(True).alias("_card"), tier_code("tier").alias("tier"))
    return (
        shoppers.join(card, "customer_id", "left")
        .join(per_customer, "customer_id", "left")
        .join(held, "customer_id", "left")
        .select(
            "customer_id",
            nfc(collapse_spaces(F.col("name"))).alias("name"),
            F.coalesce("_card", F.lit(False)).alias("has_card"),
            "tier",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
            F.coalesce("lifetime_spend", F.lit(0)).cast("bigint").alias("lifetime_spend"),
            "first_order", "last_order",
            F.coalesce("vouchers", F.lit(0)).cast("bigint").alias("vouchers"),
        )
    )


def manage_accounts(
    shoppers: DataFrame, cards: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create customer accounts with their cards from account requests.

    ``requests``: seq, action, customer_id, name, tier, issued_on, birth_date,
    has_card.  Only action 'C' (create) is known.  A create for an id that
    already exists, or that an earlier request created, is rejected as
    ``duplicate_customer``; other actions as ``unknown_action``.  Returns
    ``(shoppers, cards, rejected)`` derived from one set of accepted requests.
    """
    action = F.upper(F.trim("action"))
    reqs = requests.withColumn("action", action)
    unknown = reqs.where(~F.col("action").eqNullSafe(F.lit("C"))).withColumn("reason", F.lit("unknown_action"))
    creates = reqs.where(F.col("action") == "C")
    existing = shoppers.select("customer_id").distinct()
    fresh = creates.join(existing, "customer_id", "left_anti")
    first = Window.partitionBy("customer_id").orderBy("seq")
    ranked = fresh.withColumn("_rn", F.row_number().over(first))
    accepted = ranked.where(F.col("_rn") == 1).drop("_rn")
    duplicate = (
        creates.join(existing, "customer_id", "left_semi")
        .unionByName(ranked.where(F.col("_rn") > 1).drop("_rn"))
        .withColumn("reason", F.lit("duplicate_customer"))
    )
    new_shoppers = shoppers.unionByName(accepted.select("customer_id", "name"))
    new_cards = cards.unionByName(
        accepted.where(F.col("has_card")).select("customer_id", "birth_date", "issued_on", "tier")
    )
    return new_shoppers, new_cards, unknown.unionByName(duplicate)


@dataclass
class MonthStart:
    """Outputs of one month start: whole tables, the vouchers issued, refused requests, and a row per card."""

    shoppers: DataFrame
    cards: DataFrame
    vouchers: DataFrame
    rejected: DataFrame
    report: DataFrame


def month_start(
    shoppers: DataFrame, cards: DataFrame, orders: DataFrame, vouchers: DataFrame, requests: DataFrame,
    as_of: str | dt.date = "2024-12-01", birth_month: int = 12,
) -> MonthStart:
    """Open the requested accounts, re-tier every card, then issue birthday vouchers by the new tiers.

    Each step works on the result of the one before, so a newcomer gets a tier
    and, if born in ``birth_month``, a voucher.  ``requests`` are those of
    ``manage_accounts``.  The report has a row per card: ``customer_id``,
    ``is_new`` (opened now), ``spend``, ``tier`` and ``voucher_amount`` (issued
    now, else null).  Applied to its own results it opens and issues nothing.
    """
    before = cards.select("customer_id").distinct().withColumn("_held", F.lit(True))
    shoppers, opened, rejected = manage_accounts(shoppers, cards, requests)
    tiered = checkpoint(retier_all(opened, orders, as_of))
    issued = checkpoint(issue_birthday_vouchers(shoppers, tiered, vouchers, birth_month, as_of))
    amounts = issued.select("customer_id", F.col("amount").alias("voucher_amount"))
    report = tiered.join(before, "customer_id", "left").join(amounts, "customer_id", "left").select(
        "customer_id", F.col("_held").isNull().alias("is_new"), "spend", "tier", "voucher_amount"
    )
    return MonthStart(shoppers, tiered.drop("spend"), issued, rejected, report)


def shoppers_with_cards(shoppers: DataFrame, cards: DataFrame) -> DataFrame:
    """customer_id, name, has_card for every shopper."""
    card_ids = cards.select("customer_id").distinct().withColumn("has_card", F.lit(True))
    return shoppers.join(card_ids, "customer_id", "left").select(
        "customer_id", "name", F.coalesce("has_card", F.lit(False)).alias("has_card")
    )


# Reference SQL (DuckDB) for the jobs above, over the raw tables.
CUSTOMER_SPEND_SQL = f"""
WITH cur AS ({CUR_ORDERS})
SELECT s.customer_id, CAST(coalesce(sum(coalesce(o.total, 0)), 0) AS BIGINT) AS spend
FROM shoppers s LEFT JOIN cur o
  ON o.customer_id = s.customer_id AND o.order_date >= DATE '2024-12-31' - INTERVAL 12 MONTH
GROUP BY s.customer_id
"""

MONTHLY_RETIER_SQL = f"""
WITH cur AS ({CUR_ORDERS}),
sp AS (
  SELECT c.customer_id, c.birth_date, c.issued_on,
         CAST(coalesce(sum(coalesce(o.total, 0)), 0) AS BIGINT) AS spend
  FROM loyalty_cards c LEFT JOIN cur o
    ON o.customer_id = c.customer_id AND o.order_date >= DATE '2024-12-31' - INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT customer_id, birth_date, issued_on, {band_sql()} AS tier, spend FROM sp
"""

STALE_TIERS_SQL = f"""
WITH cur AS ({CUR_ORDERS}),
sp AS (
  SELECT c.customer_id, c.tier, CAST(coalesce(sum(coalesce(o.total, 0)), 0) AS BIGINT) AS spend
  FROM loyalty_cards c LEFT JOIN cur o
    ON o.customer_id = c.customer_id AND o.status = 'SUCCESS'
   AND o.order_date >= DATE '2024-12-31' - INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT customer_id, {tier_sql()} AS stored_tier, {band_sql()} AS earned_tier, spend FROM sp
WHERE {tier_sql()} IS DISTINCT FROM {band_sql()}
"""

BIRTHDAY_CUSTOMERS_SQL = f"""
SELECT c.customer_id, s.name, c.birth_date, {tier_sql('c.tier')} AS tier
FROM loyalty_cards c JOIN shoppers s USING (customer_id)
WHERE month(c.birth_date) = 12
"""

MISSED_VOUCHERS_SQL = f"""
SELECT c.customer_id, c.birth_date, {tier_sql('c.tier')} AS tier, '2024-06' AS campaign
FROM loyalty_cards c JOIN shoppers s USING (customer_id)
WHERE month(c.birth_date) = 6
  AND c.customer_id NOT IN (SELECT customer_id FROM vouchers WHERE campaign = '2024-06')
"""

DUPLICATE_VOUCHERS_SQL = """
SELECT 'customer' AS kind, customer_id, campaign, CAST(NULL AS VARCHAR) AS code,
       count(*) AS n, CAST(sum(amount) AS BIGINT) AS amount
FROM vouchers GROUP BY customer_id, campaign HAVING count(*) > 1
UNION ALL
SELECT 'code', NULL, NULL, code, count(*), CAST(sum(amount) AS BIGINT)
FROM vouchers GROUP BY code HAVING count(*) > 1
"""

VOUCHER_LIABILITY_SQL = """
SELECT campaign, count(*) AS vouchers, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS BIGINT) AS amount
FROM vouchers WHERE valid_from <= DATE '2024-12-15' AND DATE '2024-12-15' <= valid_to
GROUP BY campaign
"""

TIER_DISTRIBUTION_SQL = f"""
WITH r AS ({MONTHLY_RETIER_SQL}),
t(tier) AS (VALUES ('DIAMOND'), ('PLATINUM'), ('GOLD'), ('SILVER'), ('BRONZE'), ('BASE'))
SELECT t.tier, count(r.customer_id) AS cards, CAST(coalesce(sum(r.spend), 0) AS BIGINT) AS spend
FROM t LEFT JOIN r USING (tier) GROUP BY t.tier
"""


def _spend_at_sql(as_of: str) -> str:
    return f"""
    SELECT c.customer_id, CAST(coalesce(sum(coalesce(o.total, 0)), 0) AS BIGINT) AS spend
    FROM loyalty_cards c LEFT JOIN cur o
      ON o.customer_id = c.customer_id AND o.order_date >= DATE '{as_of}' - INTERVAL 12 MONTH
    GROUP BY c.customer_id"""


TIER_MIGRATION_SQL = f"""
WITH cur AS ({CUR_ORDERS}),
a AS ({_spend_at_sql('2024-11-01')}),
b AS ({_spend_at_sql('2024-12-01')})
SELECT {band_sql('a.spend')} AS from_tier, {band_sql('b.spend')} AS to_tier, count(*) AS cards
FROM a JOIN b USING (customer_id) GROUP BY ALL
"""

TIER_NEXT_MONTH_PROJECTION_SQL = f"""
WITH cur AS ({CUR_ORDERS}),
a AS ({_spend_at_sql('2024-12-01')}),
b AS ({_spend_at_sql('2025-01-01')}),
t AS (
  SELECT customer_id, {band_sql('a.spend')} AS current_tier, {band_sql('b.spend')} AS next_tier,
         b.spend AS next_spend
  FROM a JOIN b USING (customer_id)
)
SELECT customer_id, current_tier, next_tier,
       CAST((CASE current_tier WHEN 'DIAMOND' THEN 50000000 WHEN 'PLATINUM' THEN 30000000
             WHEN 'GOLD' THEN 15000000 WHEN 'SILVER' THEN 5000000 WHEN 'BRONZE' THEN 1000000 ELSE 0 END)
            - next_spend AS BIGINT) AS spend_to_keep
FROM t WHERE {rank_sql('next_tier')} < {rank_sql('current_tier')}
"""

INACTIVE_MEMBERS_SQL = f"""
WITH cur AS ({CUR_ORDERS})
SELECT c.customer_id, s.name,
       (SELECT max(o.order_date) FROM cur o WHERE o.customer_id = c.customer_id AND o.status = 'SUCCESS')
         AS last_order_date
FROM loyalty_cards c LEFT JOIN shoppers s USING (customer_id)
WHERE NOT EXISTS (
  SELECT 1 FROM cur o WHERE o.customer_id = c.customer_id AND o.status = 'SUCCESS'
    AND o.order_date >= DATE '2024-12-31' - INTERVAL 12 MONTH)
"""

CUSTOMER_PROFILE_SQL = f"""
WITH cur AS ({CUR_ORDERS}),
o AS (
  SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE status = 'RETURNED') AS returned,
         CAST(coalesce(sum(coalesce(total, 0)) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS spend,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
),
v AS (SELECT customer_id, count(*) AS n FROM vouchers GROUP BY customer_id)
SELECT s.customer_id, nfc_normalize(trim(regexp_replace(s.name, ' {{2,}}', ' ', 'g'))) AS name,
       c.customer_id IS NOT NULL AS has_card, {tier_sql('c.tier')} AS tier,
       coalesce(o.orders, 0) AS orders, coalesce(o.returned, 0) AS returned,
       coalesce(o.spend, 0) AS lifetime_spend, o.first_order, o.last_order, coalesce(v.n, 0) AS vouchers
FROM shoppers s LEFT JOIN loyalty_cards c USING (customer_id)
LEFT JOIN o USING (customer_id) LEFT JOIN v USING (customer_id)
"""

VOUCHER_CAMPAIGN_RESPONSE_SQL = f"""
WITH o AS (SELECT * FROM ({CUR_ORDERS}) WHERE status = 'SUCCESS'),
h AS (SELECT campaign, customer_id, sum(amount) AS amount, min(valid_from) AS a, max(valid_to) AS b
      FROM (SELECT DISTINCT * FROM vouchers) GROUP BY ALL),
r AS (SELECT h.*,
        (SELECT count(*) FROM o WHERE o.customer_id = h.customer_id AND order_date BETWEEN a AND b) AS n,
        (SELECT count(*) FROM o WHERE o.customer_id = h.customer_id AND order_date < a AND order_date >= a - CAST(b - a + 1 AS INT)) AS n0,
        (SELECT sum(total) FROM o WHERE o.customer_id = h.customer_id AND order_date BETWEEN a AND b) AS t,
        (SELECT sum(total) FROM o WHERE o.customer_id = h.customer_id AND order_date < a AND order_date >= a - CAST(b - a + 1 AS INT)) AS t0
      FROM h)
SELECT campaign, count(customer_id) AS holders, CAST(sum(amount) AS BIGINT) AS amount, count(*) FILTER (WHERE n > 0) AS buyers,
       count(*) FILTER (WHERE n0 > 0) AS buyers_before, CAST(coalesce(sum(t), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(t0), 0) AS BIGINT) AS revenue_before
FROM r GROUP BY campaign
"""
