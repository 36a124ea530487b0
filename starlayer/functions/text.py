"""String rules: code lists, prefixes, separators and composite keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.schemas import UNKNOWN


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_code(
    c: str | Column, mapping: Mapping[str, Sequence[str]], default: str = UNKNOWN
) -> Column:
    """Closed code list matched after trimming spaces and upper-casing.

    ``mapping`` sends each label to the codes that mean it. Anything else,
    NULL and blank included, becomes ``default``.
    """
    key = F.upper(F.trim(col_of(c)))
    out = None
    for label, codes in mapping.items():
        cond = key.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def standardize_value(
    c: str | Column, synonyms: Mapping[str, Sequence[str]], blank: str = UNKNOWN
) -> Column:
    """Open list, case-sensitive: known spellings get their label, blank or
    NULL becomes ``blank`` and any other value passes through trimmed."""
    value = F.trim(col_of(c))
    out = F.when(value.isNull() | (value == ""), F.lit(blank))
    for label, spellings in synonyms.items():
        out = out.when(value.isin(list(spellings)), F.lit(label))
    return out.otherwise(value)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Drops one leading ``prefix`` (exact case)."""
    value = col_of(c)
    return F.when(
        value.startswith(prefix), F.substring(value, len(prefix) + 1, 2_147_483_647)
    ).otherwise(value)


def remove_separators(c: str | Column, sep: str = "-") -> Column:
    """Deletes every occurrence of ``sep``."""
    return F.replace(col_of(c), F.lit(sep), F.lit(""))


def split_key_head(c: str | Column, length: int = 5) -> Column:
    """First ``length`` characters of a composite key, with ``-`` as ``_``."""
    return F.replace(F.substring(col_of(c), 1, length), F.lit("-"), F.lit("_"))


def split_key_tail(c: str | Column, start: int = 7) -> Column:
    """Characters from ``start`` (1-based) onward; empty when shorter."""
    return F.substring(col_of(c), start, 2_147_483_647)
