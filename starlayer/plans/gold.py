"""Gold layer: customer and product dimensions, the sales fact and the star.

Keys are numbered after the joins, so a duplicated ERP row or a product
number current under two categories yields extra dimension rows, each with
its own key; the fan-out checks report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.keys import surrogate_keys
from starlayer.schemas import UNKNOWN

# ERP gender labels and the dimension's spelling of them.
ERP_GENDER_RECASE = {"FEMALE": "Female", "MALE": "Male"}

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance_required",
    "cost",
    "product_line",
    "start_date",
]


def resolved_gender(crm: str, erp: str):
    """CRM gender unless unknown, then the ERP gender recased, then unknown."""
    erp_recased = None
    for raw, label in ERP_GENDER_RECASE.items():
        cond = F.col(erp) == raw
        erp_recased = F.when(cond, label) if erp_recased is None else erp_recased.when(cond, label)
    return F.coalesce(F.nullif(F.col(crm), F.lit(UNKNOWN)), erp_recased, F.lit(UNKNOWN))


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Unnumbered customer dimension: silver customers left-joined to ERP
    demographics and locations on the exact customer number.

    Both joins use the same key, so the customer side is shuffled once. The
    ERP tables grow with the customer base and are never broadcast blindly.
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", F.col("gen").alias("erp_gen"))
    lo = locations.select(F.col("cid").alias("l_cid"), "cntry")
    joined = c.join(d, F.col("c.cst_key") == F.col("d_cid"), "left").join(
        lo, F.col("c.cst_key") == F.col("l_cid"), "left"
    )
    return joined.select(
        F.col("cust_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolved_gender("cst_gndr", "erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("crm_gender"),
        F.col("erp_gen").alias("erp_gender"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..N by customer id, ties by the remaining
    columns ascending, NULLs first."""
    rows = customer_rows(customers, demographics, locations).select(*CUSTOMER_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]
    return surrogate_keys(rows, order, "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Unnumbered product dimension: current versions with their category.

    The category list is a fixed catalogue; it is broadcast after a size check.
    """
    current = products.where(F.col("prd_end_dt").isNull())
    cats = broadcast_if_small(categories.select("id", "cat", "subcat", "maintenance"))
    joined = current.join(cats, current["cat_id"] == cats["id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance").alias("maintenance_required"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered by start date, product number, product id."""
    rows = product_rows(products, categories)
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_number", "product_id")]
    return surrogate_keys(rows, order, "product_key").select("product_key", *PRODUCT_COLUMNS)


def star_rows(sales: DataFrame, products: DataFrame, customers: DataFrame, with_keys: bool = True) -> DataFrame:
    """Every clean sales line with both surrogate keys and the attributes of
    the matched dimension rows.

    The product dimension is a catalogue that does not grow with sales, so it
    is broadcast after a size check (a hot product costs nothing extra). The
    customer dimension grows with the data and takes a shuffle join, where
    adaptive execution splits partitions of customers with outsized sales.
    Carrying the attributes here means the star needs no second join on the
    surrogate keys, which are unique per dimension row. Without keys, the
    unnumbered dimension rows serve: numbering changes no attribute.
    """
    product_key = [F.col("product_key")] if with_keys else [F.lit(None).cast("bigint").alias("product_key")]
    customer_key = [F.col("customer_key")] if with_keys else [F.lit(None).cast("bigint").alias("customer_key")]
    p = _product_side(products, product_key)
    c = customers.select(
        *customer_key,
        F.col("customer_id").alias("_c_id"),
        "customer_number",
        "country",
        "gender",
        "marital_status",
        "birthdate",
    )
    return sales.join(p, sales["sls_prd_key"] == p["_p_number"], "left").join(
        c, sales["sls_cust_id"] == c["_c_id"], "left"
    )


def product_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Clean sales lines joined to the product dimension only (a line
    matching k products appears k times, as in the fact), before any
    customer join; broadcast, so no shuffle."""
    p = _product_side(products, [F.col("product_key")])
    return sales.join(p, sales["sls_prd_key"] == p["_p_number"], "left")


def _product_side(products: DataFrame, product_key) -> DataFrame:
    return broadcast_if_small(
        products.select(
            *product_key,
            F.col("product_number").alias("_p_number"),
            "product_name",
            "category",
            "subcategory",
            "product_line",
            "cost",
        )
    )


def fact_sales(star: DataFrame) -> DataFrame:
    return star.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def sales_star(star: DataFrame) -> DataFrame:
    """The fact with the main customer and product attributes."""
    return star.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "customer_number",
        "country",
        "gender",
        F.col("_p_number").alias("product_number"),
        "product_name",
        "category",
        "subcategory",
        "product_line",
        "cost",
    )


def analysis_star(star: DataFrame) -> DataFrame:
    """All fact columns with every customer and product attribute the reports
    group by; one row per fact row."""
    return star.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "customer_number",
        "country",
        "gender",
        "marital_status",
        "birthdate",
        F.col("_p_number").alias("product_number"),
        "product_name",
        "category",
        "subcategory",
        "product_line",
        "cost",
    )
