"""Profiling operators: counts, duplicates, domains and rule audits.

Every one is a grouped count, so it combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    return union_all(parts)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def distinct_values(df: DataFrame, cols: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Domain of a column or a column tuple, NULL being a value, with counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def mapping_audit(
    df: DataFrame, source: str, rule: Column, raw_name: str = "raw_value", clean_name: str = "clean_value"
) -> DataFrame:
    """Distinct raw values of ``source`` with the value ``rule`` turns them
    into and how many rows hold each."""
    return (
        df.select(F.col(source).alias(raw_name), rule.alias(clean_name))
        .groupBy(raw_name, clean_name)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def sorted_listing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending order on ``cols``, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def melt_columns(df: DataFrame, cols: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per input row and column, as (column name, value as text)."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in cols]
    )
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame, table: str, rows: int) -> DataFrame:
    """``(table_name, column_name, rows_written, filled, distinct_values)``: how
    many of a table's ``rows`` hold a value in each column, and how many different
    ones. All columns are counted in one pass."""
    counted = melt_columns(df, df.columns).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "distinct_values")]
    return names.join(found, "column_name", "left").select(F.lit(table).alias("table_name"), "column_name", F.lit(rows).cast("bigint").alias("rows_written"), *counts)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by column name of one or more frames."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

