"""The warehouse's layers from a few made-up raw rows, against tables worked
out by hand."""

import datetime as dt

import pytest

from starlayer.plans import quality
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BRONZE
from starlayer.sources.raw import RawTables

D = dt.date
RAW = {
    "crm_cust_info": [
        (7, "AW07", " Ann", "Lee ", "s", "F", D(2024, 1, 1)),
        (7, "AW07", "Ann", "Lee", "M ", "F", D(2024, 2, 1)),
        (8, "AW08", "Bo", None, None, None, D(2024, 1, 5)),
        (None, "AW09", "No", "Id", "S", "M", D(2024, 1, 5)),
    ],
    "crm_prd_info": [
        (1, "BI-RB-X-1", "Bike", None, "R ", D(2020, 1, 1), None),
        (2, "BI-RB-X-1", "Bike", 9.0, "R ", D(2021, 1, 1), None),
        (3, "AC-HE-Y-2", "Helmet", 3.0, None, D(2020, 6, 1), None),
    ],
    "crm_sales_details": [
        ("S1", "X-1", 7, 20240301, 20240302, 20240303, 18, 2, 9),
        ("S1", "Y-2", 7, 0, 20240302, 20240303, None, 1, -3),
        ("S2", "Z-9", 99, 20240305, 20240306, 20240307, 5, 1, None),
    ],
    "erp_cust_az12": [("NASAW07", D(1990, 5, 5), "m"), ("AW08", D(2190, 1, 1), "Female ")],
    "erp_loc_a101": [("AW-07", " DE "), ("AW-08", "")],
    "erp_px_cat_g1v2": [("BI_RB", "Bikes", "Road", "Yes")],
}
EXPECTED = {
    "silver_customers": [
        (7, "AW07", "Ann", "Lee", "Married", "Female", D(2024, 2, 1)),
        (8, "AW08", "Bo", None, "n/a", "n/a", D(2024, 1, 5)),
    ],
    "silver_products": [
        (1, "BI_RB", "X-1", "Bike", 0, "Road", D(2020, 1, 1), D(2020, 12, 31)),
        (2, "BI_RB", "X-1", "Bike", 9, "Road", D(2021, 1, 1), None),
        (3, "AC_HE", "Y-2", "Helmet", 3, "n/a", D(2020, 6, 1), None),
    ],
    "silver_sales": [
        ("S1", "X-1", 7, D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3), 18, 2, 9),
        # The amount is rebuilt from the price's size; the price needs a stored amount, and there is none.
        ("S1", "Y-2", 7, None, D(2024, 3, 2), D(2024, 3, 3), 3, 1, None),
        ("S2", "Z-9", 99, D(2024, 3, 5), D(2024, 3, 6), D(2024, 3, 7), 5, 1, 5),
    ],
    "silver_demographics": [("AW07", D(1990, 5, 5), "MALE"), ("AW08", None, "FEMALE")],
    "silver_locations": [("AW07", "Germany"), ("AW08", "n/a")],
    "silver_categories": [("BI_RB", "Bikes", "Road", "Yes")],
    "dim_customers": [
        (1, 7, "AW07", "Ann", "Lee", "Germany", "Married", "Female", D(1990, 5, 5), D(2024, 2, 1)),
        (2, 8, "AW08", "Bo", None, "n/a", "n/a", "Female", None, D(2024, 1, 5)),
    ],
    "dim_products": [
        (1, 3, "Y-2", "Helmet", "AC_HE", None, None, None, 3, "n/a", D(2020, 6, 1)),
        (2, 2, "X-1", "Bike", "BI_RB", "Bikes", "Road", "Yes", 9, "Road", D(2021, 1, 1)),
    ],
    "fact_sales": [
        ("S1", 2, 1, D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3), 18, 2, 9),
        ("S1", 1, 1, None, D(2024, 3, 2), D(2024, 3, 3), 3, 1, None),
        ("S2", None, None, D(2024, 3, 5), D(2024, 3, 6), D(2024, 3, 7), 5, 1, 5),
    ],
    "sales_star": [
        ("S1", 2, 1, D(2024, 3, 1), 18, 2, 9, "AW07", "Germany", "Female", "X-1", "Bike", "Bikes", "Road", "Road", 9),
        ("S1", 1, 1, None, 3, 1, None, "AW07", "Germany", "Female", "Y-2", "Helmet", None, None, "n/a", 3),
        ("S2", None, None, D(2024, 3, 5), 5, 1, 5, *[None] * 9),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark):
    raw = RawTables(**{name: spark.createDataFrame(rows, BRONZE[name]) for name, rows in RAW.items()})
    return Warehouse(raw, D(2025, 1, 1))


@pytest.mark.parametrize("table", EXPECTED)
def test_layer_table(warehouse, table):
    rows = getattr(warehouse, table).drop("dwh_create_date").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(EXPECTED[table], key=str)


def test_code_mapping_audit(warehouse):
    rows = {tuple(r)[1:] for r in quality.code_mapping_audit(warehouse).collect()}
    assert rows == {
        ("cst_marital_status", "s", "Single", 1), ("cst_marital_status", "M ", "Married", 1),
        ("cst_marital_status", None, "n/a", 1), ("cst_marital_status", "S", "Single", 1),
        ("cst_gndr", "F", "Female", 2), ("cst_gndr", None, "n/a", 1), ("cst_gndr", "M", "Male", 1),
        ("prd_line", "R ", "Road", 2), ("prd_line", None, "n/a", 1),
        ("gen", "m", "MALE", 1), ("gen", "Female ", "FEMALE", 1),
        ("cntry", " DE ", "Germany", 1), ("cntry", "", "n/a", 1),
    }


def test_listings_are_numbered_in_key_order(spark, warehouse):
    rows = quality.ordered_quality_listings(warehouse).collect()
    assert [(r["listing"], r["position"]) for r in rows] == sorted((r["listing"], r["position"]) for r in rows)
    found = {}
    for r in rows:
        found.setdefault(r["listing"], []).append((r["position"], r["entry"], r["row_count"]))
    assert found["measure_violations"] == [(1, ["3", "1", None], 1)]
    assert found["raw_date_violations"] == [(1, ["sls_order_dt", None], 1)]
    domains = [entry for _, entry, _ in found["column_domains"]]
    assert [p for p, _, _ in found["column_domains"]] == list(range(1, len(domains) + 1))
    assert domains == sorted(domains, key=lambda e: [(v is not None, v or "") for v in e])
    assert domains[:2] == [["dim_customers", "country", "Germany"], ["dim_customers", "country", "n/a"]]
