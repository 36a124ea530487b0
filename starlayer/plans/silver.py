"""Silver layer: one clean table per raw table.

Every function is a pure ``DataFrame -> DataFrame`` transformation stamped
with the run's load timestamp. Only customers (latest record per id) and
products (end dates from the next version) shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer import functions as SF
from starlayer.operators.keys import derive_end_dates, latest_per_key

# Code lists of the cleansing rules: label -> raw codes (after trim and upper-case).
MARITAL_STATUS_CODES = {"Single": ["S"], "Married": ["M"]}
CRM_GENDER_CODES = {"Female": ["F"], "Male": ["M"]}
PRODUCT_LINE_CODES = {"Mountain": ["M"], "Road": ["R"], "other Sales": ["S"], "Touring": ["T"]}
ERP_GENDER_CODES = {"FEMALE": ["F", "FEMALE"], "MALE": ["M", "MALE"]}
# Country spellings: label -> exact trimmed values (case-sensitive).
COUNTRY_SYNONYMS = {"Germany": ["DE"], "United States": ["US", "USA"]}

# Prefix some ERP systems put before the customer number.
ERP_CUSTOMER_PREFIX = "NAS"

# Tie order among customer records with the same create date.
CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def load_stamp(load_ts: dt.datetime | Column) -> Column:
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts)
    return ts.cast("timestamp").alias("dwh_create_date")


def clean_customer_records(raw: DataFrame, *kept: str) -> DataFrame:
    """Trims names and decodes marital status and gender, row by row; the columns
    ``kept`` stay as they are."""
    return raw.select(
        "cust_id",
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        SF.decode_code("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        SF.decode_code("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        *kept,
    )


def current_customer_records(raw: DataFrame) -> DataFrame:
    """The latest raw record per non-NULL customer id (whole row, raw values)."""
    return latest_per_key(
        raw.where(F.col("cust_id").isNotNull()), ["cust_id"], "cst_create_date", CUSTOMER_TIEBREAK
    )


def silver_customers(raw: DataFrame, load_ts: dt.datetime | Column) -> DataFrame:
    """One current, cleaned record per customer id; NULL ids are dropped.

    The winner is chosen on raw values, then cleaned.
    """
    return clean_customer_records(current_customer_records(raw)).select("*", load_stamp(load_ts))


def silver_products(raw: DataFrame, load_ts: dt.datetime | Column) -> DataFrame:
    """Every product version with its key split, cost fixed, line decoded and
    end date derived from the next version's start.

    End dates are computed over the raw, unsplit key, before the split.
    """
    versions = derive_end_dates(raw, ["prd_key"], "prd_start_dt", ["prd_id"], "_next_end")
    return versions.select(
        "prd_id",
        SF.split_key_head("prd_key").alias("cat_id"),
        SF.split_key_tail("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost").cast("int"), F.lit(0)).alias("prd_cost"),
        SF.decode_code("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        F.col("_next_end").alias("prd_end_dt"),
        load_stamp(load_ts),
    )


def clean_sales_lines(raw: DataFrame, *kept: str) -> DataFrame:
    """Parses the three dates and repairs amount and price; one projection,
    no shuffle, every line kept, and so are the columns ``kept``. Quantity and
    price keep their own columns."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        SF.parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        SF.parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        SF.parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        SF.repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        SF.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        *kept,
    )


def silver_sales(raw: DataFrame, load_ts: dt.datetime | Column) -> DataFrame:
    return clean_sales_lines(raw).select("*", load_stamp(load_ts))


def silver_demographics(raw: DataFrame, as_of: dt.date, load_ts: dt.datetime | Column) -> DataFrame:
    """Strips the ERP prefix, clears future birth dates, decodes gender.
    Every row is kept."""
    return raw.select(
        SF.strip_prefix("cid", ERP_CUSTOMER_PREFIX).alias("cid"),
        SF.null_after("bdate", as_of).alias("bdate"),
        SF.decode_code("gen", ERP_GENDER_CODES).alias("gen"),
        load_stamp(load_ts),
    )


def silver_locations(raw: DataFrame, load_ts: dt.datetime | Column) -> DataFrame:
    """Removes hyphens from customer numbers and standardises countries."""
    return raw.select(
        SF.remove_separators("cid").alias("cid"),
        SF.standardize_value("cntry", COUNTRY_SYNONYMS).alias("cntry"),
        load_stamp(load_ts),
    )


def silver_categories(raw: DataFrame, load_ts: dt.datetime | Column) -> DataFrame:
    return raw.select("id", "cat", "subcat", "maintenance", load_stamp(load_ts))
