"""Joins: enrichment, surrogate-key lookup, semi and anti joins.

Catalogues are broadcast by :func:`broadcast_if_small`, which measures them
first. Sides that grow with the business carry no hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size up to which a catalogue is sent to every task.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 32


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it takes at most ``limit`` bytes; beyond
    that Spark joins it by shuffle. Measuring gathers one number per task."""
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    size = df.agg(F.sum(sum(widths, F.lit(_ROW_BYTES)))).head()[0] or 0
    return F.broadcast(df) if size <= limit else df


def enrich_left(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, Column | str | Sequence[str]]]
) -> DataFrame:
    """Left-joins each lookup in turn. A miss gives NULLs and a repeated lookup
    key multiplies rows, as in SQL."""
    out = df
    for other, cond in lookups:
        out = out.join(other, on=cond, how="left")
    return out


def matched_rows(df: DataFrame, key: str | Column, other: DataFrame, other_key: str | Column) -> DataFrame:
    """Rows of ``df`` whose key equals some key of ``other`` (``IN`` subquery)."""
    left = F.col(key) if isinstance(key, str) else key
    right = other.select((F.col(other_key) if isinstance(other_key, str) else other_key).alias("_k"))
    return df.join(right, left == F.col("_k"), "left_semi")


def unmatched_rows(
    df: DataFrame,
    key: str | Column,
    other: DataFrame,
    other_key: str | Column,
    null_aware: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``other``.

    By default NULL child keys are returned and NULL parent keys ignored
    (anti join). With ``null_aware`` the SQL ``NOT IN`` rule applies: NULL
    child keys never qualify and any NULL parent key empties the result.
    """
    left = F.col(key) if isinstance(key, str) else key
    right = other.select((F.col(other_key) if isinstance(other_key, str) else other_key).alias("_k"))
    if not null_aware:
        return df.join(right.where(F.col("_k").isNotNull()), left == F.col("_k"), "left_anti")
    # One NULL parent key makes NOT IN unknown for every row: nothing qualifies.
    if right.where(F.col("_k").isNull()).limit(1).count() > 0:
        return df.limit(0)
    return df.where(left.isNotNull()).join(right, left == F.col("_k"), "left_anti")


def lookup_surrogate_keys(
    fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]
) -> DataFrame:
    """Swaps business keys for surrogate keys.

    Each lookup is ``(dimension, fact column, dimension business key,
    surrogate key)``: a left join on the business key adds the surrogate key
    and drops the fact's business-key column. Unmatched rows keep a NULL key;
    a business key held by k dimension rows yields k rows.
    """
    out = fact
    for dim, fact_col, dim_key, surrogate in lookups:
        side = dim.select(F.col(dim_key).alias("_bk"), surrogate)
        out = out.join(side, out[fact_col] == side["_bk"], "left").drop("_bk", fact_col)
    return out


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Widens a fact with dimension attributes: for each ``(dimension,
    surrogate key, attribute columns)`` a left join on the key."""
    out = fact
    for dim, key, attrs in dims:
        side = dim.select(F.col(key).alias("_sk"), *attrs)
        out = out.join(side, out[key] == side["_sk"], "left").drop("_sk")
    return out
