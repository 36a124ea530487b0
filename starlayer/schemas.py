"""Declared table schemas of the three warehouse layers.

Bronze schemas are also the column order of the CSV extracts, which bind by
position. Strings are limited to :data:`MAX_STRING_CHARS` characters by the
declared tables; values beyond that are loaded but reported.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_STRING_CHARS = 50

# Placeholder for an unknown category; distinct from NULL.
UNKNOWN = "n/a"


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """Nullable struct from ``"name type, ..."`` text; needs no running JVM."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE = {
    "crm_cust_info": _schema(
        "cust_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost double, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# The six raw tables in load order: CRM first, then ERP.
BRONZE_TABLES = tuple(BRONZE)

SILVER = {
    "silver_customers": _schema(
        "cust_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp"
    ),
    "silver_products": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp"
    ),
    "silver_sales": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp"
    ),
    "silver_demographics": _schema("cid string, bdate date, gen string, dwh_create_date timestamp"),
    "silver_locations": _schema("cid string, cntry string, dwh_create_date timestamp"),
    "silver_categories": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp"
    ),
}

# Which raw table each silver table cleans.
SILVER_SOURCE = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_demographics": "erp_cust_az12",
    "silver_locations": "erp_loc_a101",
    "silver_categories": "erp_px_cat_g1v2",
}

GOLD = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, birthdate date, "
        "create_date date"
    ),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance_required string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount bigint, quantity int, price int"
    ),
}


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
