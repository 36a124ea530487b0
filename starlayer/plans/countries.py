"""Country names typed by hand, brought to their common spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer import functions as SF
from starlayer.operators.spelling import common_spellings
from starlayer.plans.silver import COUNTRY_SYNONYMS
from starlayer.schemas import UNKNOWN


def country_name_repairs(locations: DataFrame, signups: DataFrame, branches: DataFrame) -> DataFrame:
    """Every country name of the three customer sources with its repaired form
    and rows. A name is a misspelling only beside a near one that is far more
    frequent, so rare countries keep theirs."""
    typed = locations.select(F.col("cntry").alias("country")).unionAll(signups.select("country")).unionAll(branches.select("country"))
    names = typed.select(SF.standardize_value("country", COUNTRY_SYNONYMS).alias("name")).where(F.col("name") != UNKNOWN)
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("row_count")).checkpoint()
    country = F.coalesce("spelling", "name")
    return counts.join(common_spellings(counts), "name", "left").select(
        F.col("name").alias("typed_country"), country.alias("country"), "row_count", (country != F.col("name")).alias("repaired")
    )
