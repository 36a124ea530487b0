"""Raw extract tables, held to their declared bronze schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.schemas import BRONZE

# Tables of delivered text, read with their declared schema as well.
_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
DELIVERY_SCHEMAS = {"extract_lines": _LINES, "delivery_series": _LINES}


def conform_schema(df: DataFrame, schema: T.StructType, max_chars: int | None = None) -> DataFrame:
    """Selects the declared columns by name, in declared order and types.

    With ``max_chars``, a string longer than that many characters fails the
    job instead of loading (the declared column width); without it, such
    values load and are reported by the conformance check.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if max_chars is not None and isinstance(f.dataType, T.StringType):
            c = F.when(
                F.length(c) > max_chars,
                F.raise_error(F.concat(F.lit(f"{f.name} longer than {max_chars} characters: "), c)),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Binds columns by position to the declared names and types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    # Positional names first, as a file may repeat or swap the declared ones.
    placed = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return placed.select(*[F.col(f"_{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as ``<folder>/<name>.parquet``. An extract's columns
    are bound by position to its bronze schema, whatever the file calls them."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name in BRONZE:
        return conform_by_position(spark.read.parquet(path), BRONZE[name])
    if name in DELIVERY_SCHEMAS:
        return conform_schema(spark.read.schema(DELIVERY_SCHEMAS[name]).parquet(path), DELIVERY_SCHEMAS[name])
    return spark.read.parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The six raw extracts of one delivery, as DataFrames."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RawTables:
        return cls(**{name: read_table(spark, folder, name) for name in BRONZE})

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BRONZE}
