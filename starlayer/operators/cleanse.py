"""Row-wise cleansing operators over named columns.

Each is one projection or filter; none shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer import functions as SF
from starlayer.schemas import UNKNOWN


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Removes leading and trailing spaces (U+0020 only)."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def decode_values(
    df: DataFrame, col: str, mapping: Mapping[str, Sequence[str]], default: str = UNKNOWN
) -> DataFrame:
    return df.withColumn(col, SF.decode_code(col, mapping, default))


def standardize_values(
    df: DataFrame, col: str, synonyms: Mapping[str, Sequence[str]], blank: str = UNKNOWN
) -> DataFrame:
    return df.withColumn(col, SF.standardize_value(col, synonyms, blank))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def split_composite_key(df: DataFrame, col: str, head: str, head_len: int = 5, tail_start: int = 7) -> DataFrame:
    """Writes the category part to ``head`` and keeps the rest in ``col``; both
    read the original value in one projection."""
    return df.withColumns(
        {head: SF.split_key_head(col, head_len), col: SF.split_key_tail(col, tail_start)}
    )


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    return df.withColumn(col, SF.strip_prefix(col, prefix))


def remove_key_separators(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    return df.withColumn(col, SF.remove_separators(col, sep))


def parse_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: SF.parse_compact_date(c) for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    return df.withColumn(col, SF.null_after(col, as_of))


def repair_measures(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Both repairs read the raw row, in one projection."""
    return df.withColumns(
        {
            sales: SF.repaired_sales(sales, qty, price),
            price: SF.repaired_price(sales, qty, price),
        }
    )


def resolve_attribute(
    df: DataFrame, out: str, sources: Sequence[str], unknown: str = UNKNOWN
) -> DataFrame:
    """First source whose value is known (not NULL and not ``unknown``)."""
    return df.withColumn(
        out, F.coalesce(*[F.nullif(F.col(c), F.lit(unknown)) for c in sources], F.lit(unknown))
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    return df.where(F.col(end_col).isNull())


def rename_project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Selects, orders and renames: ``{new_name: existing_column}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def lookup_rows(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def match_key_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """SQL ``LIKE`` match, e.g. ``'NAS%'`` or ``'%-%'``."""
    return df.where(F.col(col).like(pattern))
