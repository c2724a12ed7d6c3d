"""Mapping of the raw Vietnamese / English labels to stable codes.

Labels arrive with stray spaces, in any letter case and in composed or
decomposed Unicode.  Matching is done on ``lower(trim(raw))`` against a literal
map that holds both the composed (NFC) and the decomposed (NFD) spelling of
every known label, so the whole mapping is one JVM-side map lookup that stays
inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status labels and their codes.
STATUS_LABELS = {
    "Thành công": "SUCCESS",
    "Trả lại": "RETURNED",
    "Đang xử lý": "PROCESSING",
    "Đã hủy": "CANCELLED",
}

# Payment method labels and their codes.
PAYMENT_LABELS = {
    "Tiền mặt": "CASH",
    "Thẻ tín dụng": "CARD",
    "Chuyển khoản": "TRANSFER",
}

# Sales channel labels and their codes.
CHANNEL_LABELS = {
    "Online": "ONLINE",
    "Offline": "OFFLINE",
}

# Delivery status labels and their codes.
SHIP_LABELS = {
    "Đã giao": "DELIVERED",
    "Đang giao": "IN_TRANSIT",
    "Chưa giao": "NOT_SHIPPED",
}

# Loyalty tier labels, Vietnamese and English, and their codes.
TIER_LABELS = {
    "Kim Cương": "DIAMOND",
    "Bạch Kim": "PLATINUM",
    "Vàng": "GOLD",
    "Bạc": "SILVER",
    "Đồng": "BRONZE",
    "Thân Thiết": "BASE",
    "Diamond": "DIAMOND",
    "Platinum": "PLATINUM",
    "Gold": "GOLD",
    "Silver": "SILVER",
    "Bronze": "BRONZE",
}

STATUS_CODES = ("SUCCESS", "RETURNED", "PROCESSING", "CANCELLED")

# Tier codes from highest to lowest, with the least trailing-year spend (VND)
# that earns each one and the birthday voucher amount (VND) it carries.
TIERS = ("DIAMOND", "PLATINUM", "GOLD", "SILVER", "BRONZE", "BASE")
TIER_MIN_SPEND = {
    "DIAMOND": 50_000_000,
    "PLATINUM": 30_000_000,
    "GOLD": 15_000_000,
    "SILVER": 5_000_000,
    "BRONZE": 1_000_000,
    "BASE": 0,
}
VOUCHER_AMOUNT = {
    "DIAMOND": 1_200_000,
    "PLATINUM": 700_000,
    "GOLD": 500_000,
    "SILVER": 200_000,
    "BRONZE": 100_000,
    "BASE": 50_000,
}


def _variants(labels: dict[str, str]) -> dict[str, str]:
    """Lower-cased NFC and NFD spellings of every label, mapped to its code."""
    out: dict[str, str] = {}
    for label, code in labels.items():
        for form in ("NFC", "NFD"):
            out[unicodedata.normalize(form, label).lower()] = code
    return out


def label_key(col: Column | str) -> Column:
    """Match key of a raw label: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def _lookup(labels: dict[str, str], col: Column | str) -> Column:
    pairs = []
    for key, code in sorted(_variants(labels).items()):
        pairs += [F.lit(key), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), label_key(col))


def status_code(col: Column | str = "status") -> Column:
    """SUCCESS / RETURNED / PROCESSING / CANCELLED, else the trimmed raw text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_lookup(STATUS_LABELS, c), F.trim(c))


def payment_code(col: Column | str = "payment_method") -> Column:
    """CASH / CARD / TRANSFER, else the trimmed raw text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_lookup(PAYMENT_LABELS, c), F.trim(c))


def channel_code(col: Column | str = "channel") -> Column:
    """ONLINE / OFFLINE, else null."""
    return _lookup(CHANNEL_LABELS, col)


def ship_code(col: Column | str = "ship_status") -> Column:
    """DELIVERED / IN_TRANSIT / NOT_SHIPPED, else null."""
    return _lookup(SHIP_LABELS, col)


def tier_code(col: Column | str = "tier") -> Column:
    """DIAMOND .. BASE from a Vietnamese or English tier label, else null."""
    return _lookup(TIER_LABELS, col)


def tier_for_spend(spend: Column | str = "spend") -> Column:
    """Band a trailing-year spend into a tier; thresholds are inclusive, tested from the top."""
    s = F.col(spend) if isinstance(spend, str) else spend
    expr = None
    for tier in TIERS[:-1]:
        cond = s >= F.lit(TIER_MIN_SPEND[tier])
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit("BASE"))


def tier_rank(col: Column | str) -> Column:
    """0 for BASE up to 5 for DIAMOND; null for anything else."""
    pairs = []
    for rank, tier in enumerate(reversed(TIERS)):
        pairs += [F.lit(tier), F.lit(rank)]
    return F.try_element_at(F.create_map(*pairs), F.col(col) if isinstance(col, str) else col)


def tier_min_spend(col: Column | str) -> Column:
    """Least spend that earns the given tier code."""
    pairs = []
    for tier in TIERS:
        pairs += [F.lit(tier), F.lit(TIER_MIN_SPEND[tier]).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), F.col(col) if isinstance(col, str) else col)


def voucher_amount(tier_col: Column | str) -> Column:
    """Birthday voucher amount for a tier code; BASE, null or unknown earn the base amount."""
    pairs = []
    for tier in TIERS:
        pairs += [F.lit(tier), F.lit(VOUCHER_AMOUNT[tier]).cast("bigint")]
    c = F.col(tier_col) if isinstance(tier_col, str) else tier_col
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(VOUCHER_AMOUNT["BASE"]).cast("bigint"))
