"""Column expressions for the cleansing rules.

Each function takes and returns a :class:`pyspark.sql.Column`, built only from
Spark built-ins so that it stays inside whole-stage code generation.
"""

from starlayer.functions.dates import (
    age_in_years,
    month_start,
    null_after,
    parse_compact_date,
)
from starlayer.functions.measures import repaired_price, repaired_sales
from starlayer.functions.text import (
    col_of,
    decode_code,
    remove_separators,
    split_key_head,
    split_key_tail,
    standardize_value,
    strip_prefix,
)

__all__ = [
    "age_in_years",
    "col_of",
    "decode_code",
    "month_start",
    "null_after",
    "parse_compact_date",
    "remove_separators",
    "repaired_price",
    "repaired_sales",
    "split_key_head",
    "split_key_tail",
    "standardize_value",
    "strip_prefix",
]
