"""The warehouse's data-quality checks, audits and profiles.

Checks return offending rows or keys (empty means pass); the two reports
condense a layer's whole suite into (table, rule, violations, passed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer import functions as SF
from starlayer.operators import checks as Q
from starlayer.operators.joins import unmatched_rows
from starlayer.operators.keys import superseded_rows, surrogate_keys
from starlayer.operators.profile import distinct_values, duplicate_keys, mapping_audit, melt_columns, row_counts, sorted_listing, union_all
from starlayer.plans import silver as S
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BRONZE, MAX_STRING_CHARS, SILVER, string_columns

# Plausible range of raw compact dates.
RAW_DATE_RANGE = (19000101, 20500101)
# Earliest plausible birth date.
EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)

# Primary key of each clean table that has one.
SILVER_KEYS = {
    "silver_customers": "cust_id",
    "silver_products": "prd_id",
    "silver_demographics": "cid",
    "silver_locations": "cid",
    "silver_categories": "id",
}


def _lit_str(v: str) -> Column:
    return F.lit(v).cast("string")


# bronze
def bronze_row_counts(wh: Warehouse) -> DataFrame:
    return row_counts(wh.raw.by_name())


def bronze_conformance(wh: Warehouse) -> DataFrame:
    """String values longer than the declared limit, counted in characters."""
    parts = []
    for name, df in wh.raw.by_name().items():
        cols = string_columns(BRONZE[name])
        long_values = melt_columns(df, cols).where(F.length("value") > MAX_STRING_CHARS)
        parts.append(
            long_values.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                _lit_str(name).alias("table_name"),
                "column_name",
                "value",
                F.length("value").alias("chars"),
                "row_count",
            )
        )
    return union_all(parts)


# silver checks
def key_violations(wh: Warehouse) -> DataFrame:
    tables = wh.silver_tables()
    parts = [
        Q.check_primary_key(tables[t].select(F.col(k).cast("string").alias("key_value")), ["key_value"])
        .select(_lit_str(t).alias("table_name"), "key_value", "row_count")
        for t, k in SILVER_KEYS.items()
    ]
    return union_all(parts)


def whitespace_violations(wh: Warehouse) -> DataFrame:
    parts = []
    for name, df in wh.silver_tables().items():
        cols = string_columns(SILVER[name])
        parts.append(
            melt_columns(df, cols)
            .where(Q.untrimmed("value"))
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(_lit_str(name).alias("table_name"), "column_name", "value", "row_count")
        )
    return union_all(parts)


def cost_violations(wh: Warehouse) -> DataFrame:
    return Q.check_non_negative(wh.silver_products, "prd_cost").select("prd_id", "cat_id", "prd_key", "prd_cost")


def _date_rule(df: DataFrame, rule: str, row_id: str, first: str, second: str) -> DataFrame:
    return Q.check_date_order(df, first, second).select(
        _lit_str(rule).alias("rule"),
        F.col(row_id).cast("string").alias("row_id"),
        F.col(first).alias("first_date"),
        F.col(second).alias("second_date"),
    )


def date_order_violations(wh: Warehouse) -> DataFrame:
    return union_all(
        [
            _date_rule(wh.silver_products, "end_before_start", "prd_id", "prd_start_dt", "prd_end_dt"),
            _date_rule(wh.silver_sales, "order_after_ship", "sls_ord_num", "sls_order_dt", "sls_ship_dt"),
            _date_rule(wh.silver_sales, "order_after_due", "sls_ord_num", "sls_order_dt", "sls_due_dt"),
        ]
    )


def raw_date_violations(wh: Warehouse) -> DataFrame:
    lo, hi = RAW_DATE_RANGE
    return Q.check_int_dates(
        wh.raw.crm_sales_details, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], lo, hi
    ).select("column_name", F.col("bad_value").cast("int").alias("bad_value"), "row_count")


def measure_violations(wh: Warehouse) -> DataFrame:
    return Q.check_measures(wh.silver_sales, "sls_sales", "sls_quantity", "sls_price")


def birthdate_violations(wh: Warehouse) -> DataFrame:
    return Q.check_date_range(wh.silver_demographics, "bdate", EARLIEST_BIRTHDATE, wh.as_of)


def _relations(wh: Warehouse):
    """(relation, child table, child, child key, parent, parent key)."""
    return [
        ("product_category", "silver_products", wh.silver_products, F.col("cat_id"), wh.silver_categories, F.col("id")),
        ("sale_product", "silver_sales", wh.silver_sales, F.col("sls_prd_key"), wh.silver_products, F.col("prd_key")),
        ("sale_customer", "silver_sales", wh.silver_sales, F.col("sls_cust_id").cast("string"), wh.silver_customers, F.col("cust_id").cast("string")),
        ("demographics_customer", "silver_demographics", wh.silver_demographics, F.col("cid"), wh.silver_customers, F.col("cst_key")),
        ("location_customer", "silver_locations", wh.silver_locations, F.col("cid"), wh.silver_customers, F.col("cst_key")),
    ]


def orphan_references(wh: Warehouse) -> DataFrame:
    parts = [
        Q.orphan_keys(child, ck, parent, pk).select(_lit_str(rel).alias("relation"), "child_key", "row_count")
        for rel, _, child, ck, parent, pk in _relations(wh)
    ]
    return union_all(parts)


# gold checks
def join_fanout_keys(wh: Warehouse) -> DataFrame:
    cust = duplicate_keys(wh.dim_customers, ["customer_id"], "row_count").select(
        _lit_str("customers").alias("dimension"), F.col("customer_id").cast("string").alias("business_key"), "row_count"
    )
    prod = duplicate_keys(wh.dim_products, ["product_number"], "row_count").select(
        _lit_str("products").alias("dimension"), F.col("product_number").alias("business_key"), "row_count"
    )
    return cust.unionByName(prod)


def surrogate_key_duplicates(wh: Warehouse) -> DataFrame:
    cust = duplicate_keys(wh.dim_customers, ["customer_key"]).select(
        _lit_str("customers").alias("dimension"), F.col("customer_key").alias("key_value"), "duplicate_count"
    )
    prod = duplicate_keys(wh.dim_products, ["product_key"]).select(
        _lit_str("products").alias("dimension"), F.col("product_key").alias("key_value"), "duplicate_count"
    )
    return cust.unionByName(prod)


def _with_reach(facts: DataFrame, wh: Warehouse) -> DataFrame:
    fact = Q.absent_key(facts, "product_key", wh.dim_products, "product_key", "_no_product")
    return Q.absent_key(fact, "customer_key", wh.dim_customers, "customer_key", "_no_customer")


def star_integrity_violations(wh: Warehouse) -> DataFrame:
    flagged = _with_reach(wh.fact_sales, wh)
    missing = (
        F.when(F.col("_no_product") & F.col("_no_customer"), "both")
        .when(F.col("_no_product"), "product")
        .when(F.col("_no_customer"), "customer")
    )
    return flagged.where(F.col("_no_product") | F.col("_no_customer")).select(
        "order_number", "product_key", "customer_key", "order_date", "sales_amount", missing.alias("missing")
    )


# reports of the check suites
def _report_rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Unpivots a one-row frame of rule counts into (table, rule, violations)."""
    return counts.select(
        F.inline(
            F.array(*[F.struct(_lit_str(table).alias("table_name"), _lit_str(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
        )
    )


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(cond).alias(name)


def silver_quality_report(wh: Warehouse) -> DataFrame:
    """The clean layer's suite: primary keys, whitespace, costs, date order,
    measures, birth dates and the five reference relations.

    Row rules of one table share a single aggregation pass over it.
    """
    tables = wh.silver_tables()
    parts = []
    for t, k in SILVER_KEYS.items():
        n = Q.check_primary_key(tables[t].select(k), [k]).agg(F.count(F.lit(1)).alias("primary_key"))
        parts.append(_report_rows(t, n, ["primary_key"]))
    lo_birth = EARLIEST_BIRTHDATE
    for name, df in tables.items():
        ws = Q.any_true([Q.untrimmed(c) for c in string_columns(SILVER[name])])
        aggs = [_count_if(ws, "whitespace")]
        if name == "silver_products":
            aggs += [
                _count_if((F.col("prd_cost") < 0) | F.col("prd_cost").isNull(), "cost"),
                _count_if(F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False)), "date_order"),
            ]
        if name == "silver_sales":
            aggs += [
                _count_if(
                    F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
                    | F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False)),
                    "date_order",
                ),
                _count_if(Q.measure_violation("sls_sales", "sls_quantity", "sls_price"), "measures"),
            ]
        if name == "silver_demographics":
            aggs.append(_count_if(F.coalesce(~F.col("bdate").between(F.lit(lo_birth), F.lit(wh.as_of)), F.lit(False)), "birthdate"))
        counts = df.agg(*aggs)
        parts.append(_report_rows(name, counts, counts.columns))
    for rel, child_table, child, ck, parent, pk in _relations(wh):
        n = Q.orphan_keys(child, ck, parent, pk).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias(rel))
        parts.append(_report_rows(child_table, n, [rel]))
    return union_all(parts).withColumn("passed", F.col("violations") == 0)


def gold_quality_report(wh: Warehouse) -> DataFrame:
    """Star checks: unique surrogate keys, business-key fan-out and facts
    that miss a dimension."""

    def dup_count(df: DataFrame, key: str, rule: str) -> DataFrame:
        return duplicate_keys(df, [key]).agg(F.count(F.lit(1)).alias(rule))

    # Counted by key pair first: a customer with outsized sales is few rows in the joins.
    pairs = wh.fact_sales.groupBy("product_key", "customer_key").agg(F.count(F.lit(1)).alias("_facts"))

    def facts_where(flag: str, rule: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("_facts"))), F.lit(0)).alias(rule)

    flagged = _with_reach(pairs, wh).agg(
        facts_where("_no_product", "missing_product"), facts_where("_no_customer", "missing_customer")
    )
    parts = [
        _report_rows("dim_customers", dup_count(wh.dim_customers, "customer_key", "customer_key_unique"), ["customer_key_unique"]),
        _report_rows("dim_customers", dup_count(wh.dim_customers, "customer_id", "customer_id_fanout"), ["customer_id_fanout"]),
        _report_rows("dim_products", dup_count(wh.dim_products, "product_key", "product_key_unique"), ["product_key_unique"]),
        _report_rows("dim_products", dup_count(wh.dim_products, "product_number", "product_number_fanout"), ["product_number_fanout"]),
        _report_rows("fact_sales", flagged, ["missing_product", "missing_customer"]),
    ]
    return union_all(parts).withColumn("passed", F.col("violations") == 0)


def ordered_quality_listings(wh: Warehouse) -> DataFrame:
    """Every violation and value domain of the clean layer, numbered from 1 in
    each listing, for people to work through. Listings are ordered by their
    key columns, numbers and dates by value, NULLs first."""
    listings = [
        ("key_violations", key_violations(wh), ["table_name", "key_value"], "row_count"),
        ("whitespace_violations", whitespace_violations(wh), ["table_name", "column_name", "value"], "row_count"),
        ("cost_violations", cost_violations(wh), ["prd_id"], None),
        ("raw_date_violations", raw_date_violations(wh), ["column_name", "bad_value"], "row_count"),
        ("measure_violations", measure_violations(wh), ["sls_sales", "sls_quantity", "sls_price"], "lines"),
        ("birthdate_violations", birthdate_violations(wh), ["bdate"], "row_count"),
        ("orphan_references", orphan_references(wh), ["relation", "child_key"], "row_count"),
        ("column_domains", column_domains(wh), ["table_name", "column_name", "value"], "row_count"),
    ]

    def sortable(df: DataFrame, name: str) -> Column:
        """One type for all keys: numbers and days since 1970 before text."""
        kind = dict(df.dtypes)[name]
        number = F.unix_date(name) if kind == "date" else F.lit(None) if kind == "string" else F.col(name)
        return F.struct(number.cast("bigint").alias("number"), (F.col(name) if kind == "string" else F.lit(None).cast("string")).alias("text"))

    rows = union_all(
        [
            df.select(
                _lit_str(name).alias("listing"),
                F.array(*[sortable(df, k) for k in keys]).alias("_order"),
                F.array(*[F.col(k).cast("string") for k in keys]).alias("entry"),
                (F.col(count) if count else F.lit(1)).cast("bigint").alias("row_count"),
            )
            for name, df, keys, count in listings
        ]
    )
    numbered = surrogate_keys(rows, [F.col("listing"), F.col("_order")], "_number")
    first = numbered.groupBy("listing").agg(F.min("_number").alias("_first"))
    placed = numbered.join(F.broadcast(first), "listing")  # one row per listing
    listed = placed.select("listing", (F.col("_number") - F.col("_first") + 1).alias("position"), "entry", "row_count")
    return sorted_listing(listed, ["listing", "position"])


# profiles and audits
def column_domains(wh: Warehouse) -> DataFrame:
    picks = [
        ("silver_customers", wh.silver_customers, ["cst_marital_status", "cst_gndr"]),
        ("silver_products", wh.silver_products, ["prd_line", "cat_id"]),
        ("silver_demographics", wh.silver_demographics, ["gen"]),
        ("silver_locations", wh.silver_locations, ["cntry"]),
        ("silver_categories", wh.silver_categories, ["cat", "subcat", "maintenance"]),
        ("dim_customers", wh.dim_customers, ["country", "gender"]),
    ]
    parts = [
        distinct_values(melt_columns(df, cols), ["column_name", "value"]).select(
            _lit_str(t).alias("table_name"), "column_name", "value", "row_count"
        )
        for t, df, cols in picks
    ]
    return union_all(parts)


def customer_gender_pairs(wh: Warehouse) -> DataFrame:
    return distinct_values(wh.customer_rows, ["crm_gender", "erp_gender", "gender"], "rows")


def leftover_prefix_keys(wh: Warehouse) -> DataFrame:
    demo = wh.silver_demographics.where(
        F.upper(F.col("cid")).contains(S.ERP_CUSTOMER_PREFIX) | ~F.col("cid").startswith("AW")
    )
    loc = wh.silver_locations.where(F.col("cid").contains("-") | ~F.col("cid").startswith("AW"))
    return union_all(
        [
            distinct_values(demo, ["cid"]).select(_lit_str("silver_demographics").alias("table_name"), "cid", "row_count"),
            distinct_values(loc, ["cid"]).select(_lit_str("silver_locations").alias("table_name"), "cid", "row_count"),
        ]
    )


def code_mapping_audit(wh: Warehouse) -> DataFrame:
    r = wh.raw
    rules = [
        ("crm_cust_info", "cst_marital_status", r.crm_cust_info, SF.decode_code("cst_marital_status", S.MARITAL_STATUS_CODES)),
        ("crm_cust_info", "cst_gndr", r.crm_cust_info, SF.decode_code("cst_gndr", S.CRM_GENDER_CODES)),
        ("crm_prd_info", "prd_line", r.crm_prd_info, SF.decode_code("prd_line", S.PRODUCT_LINE_CODES)),
        ("erp_cust_az12", "gen", r.erp_cust_az12, SF.decode_code("gen", S.ERP_GENDER_CODES)),
        ("erp_loc_a101", "cntry", r.erp_loc_a101, SF.standardize_value("cntry", S.COUNTRY_SYNONYMS)),
    ]
    parts = [
        mapping_audit(df, col, rule).select(
            _lit_str(t).alias("source_table"), _lit_str(col).alias("column_name"), "raw_value", "clean_value", "row_count"
        )
        for t, col, df, rule in rules
    ]
    return union_all(parts)


def measure_repair_audit(wh: Warehouse) -> DataFrame:
    raw = wh.raw.crm_sales_details
    repaired = raw.select(
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("raw_price"),
        SF.repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
        SF.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
    )
    changed = ~F.col("raw_sales").cast("bigint").eqNullSafe(F.col("new_sales")) | ~F.col("raw_price").eqNullSafe(F.col("new_price"))
    return distinct_values(repaired.where(changed), ["raw_sales", "quantity", "raw_price", "new_sales", "new_price"], "lines")


def superseded_customers(wh: Warehouse) -> DataFrame:
    return superseded_rows(wh.raw.crm_cust_info, ["cust_id"], "cst_create_date", S.CUSTOMER_TIEBREAK)


def product_cost_changes(wh: Warehouse) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy("prd_key", "cat_id").orderBy("prd_start_dt", "prd_id")
    p = wh.silver_products.select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", F.coalesce("prd_cost", F.lit(0)).alias("cost")
    ).withColumn("previous_cost", F.lag("cost").over(w)).withColumn("_has_prev", F.lag(F.lit(1)).over(w))
    return p.where(F.col("_has_prev").isNotNull()).select(
        "prd_id",
        "cat_id",
        F.col("prd_key").alias("product_number"),
        F.col("prd_start_dt").alias("start_date"),
        "previous_cost",
        "cost",
        (F.col("cost") - F.col("previous_cost")).alias("change"),
    )


# lookups over raw and clean tables
def customer_lookup(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Raw customer records of the ids in ``ids`` (a one-column frame of
    ``cust_id``), with how many raw ERP demographic and location rows and
    sales lines refer to each."""
    r = wh.raw
    wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("cust_id")).where(F.col("cust_id").isNotNull()).distinct()
    recs = r.crm_cust_info.join(wanted, "cust_id", "left_semi")
    demo = r.erp_cust_az12.groupBy(SF.strip_prefix("cid", S.ERP_CUSTOMER_PREFIX).alias("_num")).agg(F.count(F.lit(1)).alias("demographic_rows"))
    loc = r.erp_loc_a101.groupBy(SF.remove_separators("cid").alias("_num")).agg(F.count(F.lit(1)).alias("location_rows"))
    sales = r.crm_sales_details.join(wanted.withColumnRenamed("cust_id", "sls_cust_id"), "sls_cust_id", "left_semi")
    lines = sales.groupBy(F.col("sls_cust_id").alias("_id")).agg(F.count(F.lit(1)).alias("sales_lines"))
    out = (
        recs.join(demo, recs["cst_key"] == demo["_num"], "left").drop("_num")
        .join(loc, recs["cst_key"] == loc["_num"], "left").drop("_num")
        .join(lines, recs["cust_id"] == lines["_id"], "left").drop("_id")
    )
    return out.select(
        *BRONZE["crm_cust_info"].fieldNames(),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("demographic_rows", "location_rows", "sales_lines")],
    )


def duplicated_customer_ids(wh: Warehouse) -> DataFrame:
    """Customer ids held by more than one raw record: the ones worth drilling into."""
    return duplicate_keys(wh.raw.crm_cust_info.where(F.col("cust_id").isNotNull()), ["cust_id"]).select("cust_id")


def sold_products(wh: Warehouse) -> DataFrame:
    keys = wh.raw.crm_sales_details.select(F.col("sls_prd_key").alias("_k")).distinct()
    return wh.silver_products.join(keys, F.col("prd_key") == F.col("_k"), "left_semi").select("prd_id", "cat_id", "prd_key")


def unsold_products(wh: Warehouse) -> DataFrame:
    keys = wh.raw.crm_sales_details.select(F.col("sls_prd_key").alias("_k")).distinct()
    return wh.silver_products.join(keys, F.col("prd_key") == F.col("_k"), "left_anti").select("prd_id", "cat_id", "prd_key")


def orphan_sales_customers(wh: Warehouse, null_aware: bool = False) -> DataFrame:
    sales = wh.raw.crm_sales_details.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    parents = wh.raw.crm_cust_info.select("cust_id")
    return unmatched_rows(sales, "sls_cust_id", parents, "cust_id", null_aware=null_aware)
