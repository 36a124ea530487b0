"""Cleansing rules on hand-made rows, one per edge case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlayer import functions as SF
from starlayer.operators import cleanse, joins, keys
from starlayer.plans import gold, silver
from starlayer.schemas import BRONZE
from starlayer.sources.extracts import read_csv_extract

D = dt.date
AS_OF = D(2025, 1, 1)
TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# (sales, quantity, price) -> (sales after, price after); quantity never changes.
MEASURES = [
    ((60, 2, 30), (60, 30)),
    ((None, 2, 30), (60, 30)),
    ((-60, 2, 30), (60, 30)),
    ((40, 2, 30), (60, 30)),
    ((60, 2, None), (60, 30)),
    ((60, 2, -30), (60, 30)),
    ((40, 2, -30), (60, 20)),
    ((None, 2, -30), (60, None)),
    ((60, 2, 0), (0, 30)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((None, 2, None), (None, None)),
    ((60, 0, None), (60, None)),
    ((60, 0, 30), (0, 30)),
    ((60, None, 30), (60, 30)),
]


def test_measure_repair_truth_table(spark):
    rows = [("SO1", "P", 1, 20240101, 20240102, 20240103, s, q, p) for (s, q, p), _ in MEASURES]
    df = spark.createDataFrame(rows, BRONZE["crm_sales_details"])
    got = [(r["sls_sales"], r["sls_quantity"], r["sls_price"]) for r in silver.clean_sales_lines(df).collect()]
    want = [(s2, q, p2) for (_, q, _), (s2, p2) in MEASURES]
    assert sorted(got, key=str) == sorted(want, key=str)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_code_lists(spark):
    assert _one(spark, [" s ", "M", "Single", "", None], SF.decode_code("v", silver.MARITAL_STATUS_CODES)) == [
        "Single", "Married", "n/a", "n/a", "n/a"]
    assert _one(spark, ["f", "Female", None], SF.decode_code("v", silver.CRM_GENDER_CODES)) == ["Female", "n/a", "n/a"]
    assert _one(spark, [" female ", "F", "m", "x", None], SF.decode_code("v", silver.ERP_GENDER_CODES)) == [
        "FEMALE", "FEMALE", "MALE", "n/a", "n/a"]
    assert _one(spark, ["R ", "s", None], SF.decode_code("v", silver.PRODUCT_LINE_CODES)) == ["Road", "other Sales", "n/a"]
    assert _one(spark, [" DE", "USA", "de", " Peru ", " ", None], SF.standardize_value("v", silver.COUNTRY_SYNONYMS)) == [
        "Germany", "United States", "de", "Peru", "n/a", "n/a"]


def test_keys_and_prefixes(spark):
    assert _one(spark, ["ZZ-QQ-AB-12-X", "ZZ-Q"], SF.split_key_head("v")) == ["ZZ_QQ", "ZZ_Q"]
    assert _one(spark, ["ZZ-QQ-AB-12-X", "ZZ-Q"], SF.split_key_tail("v")) == ["AB-12-X", ""]
    assert _one(spark, ["NASAW01", "NASNAS1", "nasAW01"], SF.strip_prefix("v", "NAS")) == ["AW01", "NAS1", "nasAW01"]
    assert _one(spark, ["AW-0-1", None], SF.remove_separators("v")) == ["AW01", None]


def test_dates(spark):
    got = _one(spark, [20240229, 20600101, 0, 1234, None, 20230231, -20240101, 123456789], SF.parse_compact_date("v"), "int")
    assert got == [D(2024, 2, 29), D(2060, 1, 1), None, None, None, None, None, None]
    assert _one(spark, [D(2025, 1, 2), D(2025, 1, 1), D(1910, 1, 1)], SF.null_after("v", AS_OF), "date") == [
        None, D(2025, 1, 1), D(1910, 1, 1)]
    assert _one(spark, [D(2000, 1, 1), D(2000, 1, 2), D(1990, 12, 31)], SF.age_in_years("v", AS_OF), "date") == [25, 24, 34]


def _customers(spark):
    rows = [
        (1, "AW1", "Ann", "Lee", "S", "F", D(2024, 1, 1)),
        (1, "AW1", "Ann", "Lee", "M", "F", D(2024, 3, 1)),
        (1, "AW1", "Ann", "Lee", "S", "F", None),
        (None, "AW9", "X", "Y", "S", "F", D(2024, 5, 1)),
    ]
    return spark.createDataFrame(rows, BRONZE["crm_cust_info"])


def test_latest_customer_and_superseded(spark):
    out = silver.silver_customers(_customers(spark), TS).collect()
    assert len(out) == 1 and out[0]["cst_create_date"] == D(2024, 3, 1) and out[0]["cst_marital_status"] == "Married"
    lost = keys.superseded_rows(_customers(spark), ["cust_id"], "cst_create_date", silver.CUSTOMER_TIEBREAK).collect()
    assert sorted(((r["cust_id"], r["cst_create_date"], r["rank"]) for r in lost if r["cust_id"]), key=lambda t: t[2]) == [
        (1, D(2024, 1, 1), 2), (1, None, 3)]


def test_end_dates_and_tied_starts(spark):
    rows = [
        (1, "AA-BB-P1", "a", 1.0, "R", D(2020, 1, 1), None),
        (2, "AA-BB-P1", "a", 1.0, "R", D(2020, 3, 1), None),
        (3, "AA-BB-P1", "a", 1.0, "R", D(2021, 1, 1), None),
        (4, "CC-DD-P2", "b", 1.0, "R", D(2020, 1, 1), None),
        (5, "CC-DD-P2", "b", 1.0, "R", D(2020, 1, 1), None),
    ]
    out = {r["prd_id"]: r["prd_end_dt"] for r in silver.silver_products(spark.createDataFrame(rows, BRONZE["crm_prd_info"]), TS).collect()}
    assert out == {1: D(2020, 2, 29), 2: D(2020, 12, 31), 3: None, 4: D(2019, 12, 31), 5: None}


def test_cost_defaults(spark):
    rows = [(1, "AA-BB-P1", "a", None, "R", D(2020, 1, 1), None), (2, "AA-BB-P2", "a", -5.7, "R", D(2020, 1, 1), None)]
    out = {r["prd_id"]: r["prd_cost"] for r in silver.silver_products(spark.createDataFrame(rows, BRONZE["crm_prd_info"]), TS).collect()}
    assert out == {1: 0, 2: -5}


def test_gender_resolution_and_missing_location(spark):
    cust = spark.createDataFrame(
        [(1, "AW1", "a", "b", "n/a", "Male", D(2024, 1, 1)), (2, "AW2", "a", "b", "n/a", "n/a", D(2024, 1, 1)),
         (3, "AW3", "a", "b", "n/a", "n/a", D(2024, 1, 1)), (4, "AW4", "a", "b", "n/a", "n/a", D(2024, 1, 1))],
        BRONZE["crm_cust_info"],
    )
    demo = spark.createDataFrame([("AW1", None, "FEMALE"), ("AW2", None, "FEMALE"), ("AW3", None, "n/a")], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("AW1", "n/a")], "cid string, cntry string")
    out = {r["customer_id"]: (r["gender"], r["country"]) for r in gold.customer_rows(cust, demo, loc).collect()}
    assert out == {1: ("Male", "n/a"), 2: ("Female", None), 3: ("n/a", None), 4: ("n/a", None)}


@pytest.mark.parametrize("buckets", [None, 1, 4])
def test_surrogate_keys_gap_free_in_order(spark, buckets):
    df = spark.createDataFrame([(30,), (10,), (20,), (10,), (None,), (40,)], "id int")
    out = keys.surrogate_keys(df, [F.col("id").asc_nulls_first()], "k", buckets=buckets).collect()
    ordered = sorted(out, key=lambda r: r["k"])
    assert [r["k"] for r in ordered] == [1, 2, 3, 4, 5, 6]
    assert [r["id"] for r in ordered] == [None, 10, 10, 20, 30, 40]


def test_anti_join_null_rules(spark):
    children = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parents = spark.createDataFrame([(1,), (None,)], "p int")
    assert sorted(r[0] for r in joins.unmatched_rows(children, "k", parents, "p").collect() if r[0]) == [2]
    assert joins.unmatched_rows(children, "k", parents, "p").count() == 2
    assert joins.unmatched_rows(children, "k", parents, "p", null_aware=True).count() == 0


def test_csv_ingest_keeps_padding_and_binds_by_position(spark, scratch_dir):
    # A made-up category extract with CRLF line ends and padded values.
    path = f"{scratch_dir}/PX_CAT.csv"
    with open(path, "w", newline="") as f:
        f.write("ID,CAT,SUBCAT,MAINTENANCE\r\nCA_TE,Camping, Tents ,Yes\r\nCA_XT,Camping,,No")
    rows = read_csv_extract(spark, path, BRONZE["erp_px_cat_g1v2"]).collect()
    assert [tuple(r) for r in rows] == [("CA_TE", "Camping", " Tents ", "Yes"), ("CA_XT", "Camping", None, "No")]


def test_trim_and_filters(spark):
    df = spark.createDataFrame([(" a ", 1), ("NASb", None)], "s string, n int")
    assert [r[0] for r in cleanse.trim_columns(df, ["s"]).collect()] == ["a", "NASb"]
    assert cleanse.match_key_pattern(df, "s", "NAS%").count() == 1
    assert cleanse.drop_null_keys(df, ["n"]).count() == 1
    assert cleanse.lookup_rows(df, "n", [1]).count() == 1


def test_two_step_star_equals_one_pass_star(spark, small_dir):
    from starlayer.plans.warehouse import Warehouse
    from tests.compare import normalized

    wh = Warehouse.from_folder(spark, small_dir)
    sales = wh.silver_sales.drop("dwh_create_date")
    fact = joins.lookup_surrogate_keys(
        sales,
        [
            (wh.dim_products, "sls_prd_key", "product_number", "product_key"),
            (wh.dim_customers, "sls_cust_id", "customer_id", "customer_key"),
        ],
    )
    star = joins.star_join(
        fact,
        [
            (wh.dim_customers, "customer_key", ["customer_number", "country", "gender"]),
            (wh.dim_products, "product_key", ["product_number", "product_name", "category", "subcategory", "product_line", "cost"]),
        ],
    )
    cols = wh.sales_star.columns
    renamed = star.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"), *cols[7:],
    )
    assert normalized([tuple(r) for r in renamed.collect()]) == normalized([tuple(r) for r in wh.sales_star.collect()])


def test_conform_schema_width(spark):
    from starlayer.sources.raw import conform_schema

    df = spark.createDataFrame([("x" * 51,)], "id string")
    schema = BRONZE["erp_loc_a101"]
    wide = df.select(F.col("id").alias("cid"), F.lit("US").alias("cntry"))
    assert conform_schema(wide, schema).count() == 1
    with pytest.raises(Exception):
        conform_schema(wide, schema, max_chars=50).collect()
