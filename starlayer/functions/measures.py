"""Repair of sales amount and unit price.

Both rules read the raw row, so they must be evaluated in one projection over
the raw columns, never chained. Arithmetic is 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def repaired_sales(sales: str, qty: str, price: str) -> Column:
    """``quantity * |price|`` when the amount is NULL, not positive, or differs
    from that product; otherwise the raw amount (a positive amount survives a
    NULL price or quantity)."""
    s = F.col(sales).cast("bigint")
    q = F.col(qty).cast("bigint")
    p = F.col(price).cast("bigint")
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s)


def repaired_price(sales: str, qty: str, price: str) -> Column:
    """Raw amount divided by quantity, truncated toward zero, when the price is
    NULL or not positive (NULL when the quantity is NULL or 0); otherwise the
    raw price."""
    q = F.col(qty)
    p = F.col(price)
    derived = F.when(
        q != 0, F.expr(f"CAST({_q(sales)} AS BIGINT) div CAST({_q(qty)} AS BIGINT)")
    )
    return F.when(p.isNull() | (p <= 0), derived.try_cast("int")).otherwise(p)
