"""A warehouse build over one delivery of raw extracts.

:class:`Warehouse` builds each layer lazily and keeps what it built, so the
checks and reports of one run share one numbering of the dimensions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starlayer.plans import gold, silver
from starlayer.sources.raw import RawTables

# Reference date of the cleansing rules and reports (future birth dates, recency).
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(eq=False)
class Warehouse:
    raw: RawTables
    as_of: dt.date = DEFAULT_AS_OF
    load_ts: dt.datetime = field(default_factory=now_utc)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        as_of: dt.date = DEFAULT_AS_OF,
        load_ts: dt.datetime | None = None,
    ) -> Warehouse:
        return cls(RawTables.from_folder(spark, folder), as_of, load_ts or now_utc())

    # silver
    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.raw.crm_cust_info, self.load_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.raw.crm_prd_info, self.load_ts)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.raw.crm_sales_details, self.load_ts)

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw.erp_cust_az12, self.as_of, self.load_ts)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return silver.silver_locations(self.raw.erp_loc_a101, self.load_ts)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return silver.silver_categories(self.raw.erp_px_cat_g1v2, self.load_ts)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "silver_customers": self.silver_customers,
            "silver_products": self.silver_products,
            "silver_sales": self.silver_sales,
            "silver_demographics": self.silver_demographics,
            "silver_locations": self.silver_locations,
            "silver_categories": self.silver_categories,
        }

    # gold
    @cached_property
    def customer_rows(self) -> DataFrame:
        """Unnumbered customer dimension with both source genders."""
        return gold.customer_rows(
            self.silver_customers, self.silver_demographics, self.silver_locations
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(
            self.silver_customers, self.silver_demographics, self.silver_locations
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products, self.silver_categories)

    @cached_property
    def star(self) -> DataFrame:
        return gold.star_rows(self.silver_sales, self.dim_products, self.dim_customers)

    @cached_property
    def product_lines(self) -> DataFrame:
        """Clean sales lines after the product join, before the customer join."""
        return gold.product_lines(self.silver_sales, self.dim_products)

    @cached_property
    def attribute_star(self) -> DataFrame:
        """The analysis star without surrogate keys (NULL key columns), built
        from unnumbered dimension rows; for reports that group only by
        attributes, so they skip numbering the dimensions."""
        products = gold.product_rows(self.silver_products, self.silver_categories)
        customers = self.customer_rows.select(*gold.CUSTOMER_COLUMNS)
        return gold.analysis_star(gold.star_rows(self.silver_sales, products, customers, with_keys=False))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.star)

    @cached_property
    def sales_star(self) -> DataFrame:
        return gold.sales_star(self.star)

    @cached_property
    def analysis_star(self) -> DataFrame:
        """Fact rows with every customer and product attribute, for reports."""
        return gold.analysis_star(self.star)

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "fact_sales": self.fact_sales,
        }
