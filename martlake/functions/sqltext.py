"""Fragments of DuckDB SQL shared by the reference queries kept beside each job.

Each job module carries, as a top-level constant, a plain-SQL statement of what
the job returns.  The tests run that SQL in DuckDB over the same Parquet tables
and compare it with the Spark result.  These helpers spell out the shared
pieces (label codes, current order versions, clean lines) once.
"""

from __future__ import annotations

from martlake.functions.labels import (
    CHANNEL_LABELS,
    PAYMENT_LABELS,
    SHIP_LABELS,
    STATUS_LABELS,
    TIER_LABELS,
    TIER_MIN_SPEND,
    TIERS,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def norm(col: str) -> str:
    return f"lower(trim(nfc_normalize({col})))"


def label_case(labels: dict[str, str], col: str, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN {_q(k.lower())} THEN {_q(v)}" for k, v in labels.items())
    return f"(CASE {norm(col)} {whens} ELSE {default} END)"


def status_sql(col: str = "status") -> str:
    return label_case(STATUS_LABELS, col, f"trim({col})")


def payment_sql(col: str = "payment_method") -> str:
    return label_case(PAYMENT_LABELS, col, f"trim({col})")


def channel_sql(col: str = "channel") -> str:
    return label_case(CHANNEL_LABELS, col)


def ship_sql(col: str = "ship_status") -> str:
    return label_case(SHIP_LABELS, col)


def tier_sql(col: str = "tier") -> str:
    return label_case(TIER_LABELS, col)


def band_sql(spend: str = "spend") -> str:
    whens = " ".join(f"WHEN {spend} >= {TIER_MIN_SPEND[t]} THEN {_q(t)}" for t in TIERS[:-1])
    return f"(CASE {whens} ELSE 'BASE' END)"


def rank_sql(col: str) -> str:
    whens = " ".join(f"WHEN {_q(t)} THEN {r}" for r, t in enumerate(reversed(TIERS)))
    return f"(CASE {col} {whens} END)"


# Current order versions with label codes, as a CTE body.
CUR_ORDERS = f"""
SELECT order_id, customer_id, order_date, total,
       {payment_sql()} AS payment_method, {status_sql()} AS status,
       {channel_sql()} AS channel, ship_address, {ship_sql()} AS ship_status, loaded_at
FROM store_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""

# Clean order lines (valid raw lines summed per order and product), as a CTE body.
CLEAN_LINES = """
SELECT l.order_id, l.product_id, CAST(sum(l.qty) AS BIGINT) AS qty
FROM order_lines l
WHERE l.qty > 0
  AND l.order_id IN (SELECT order_id FROM store_orders)
  AND l.product_id IN (SELECT product_id FROM products)
GROUP BY l.order_id, l.product_id
"""
