"""Connected components, customer segments and the sales forecast, checked
by brute force and on planted data."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.operators.components import connected_components
from starlayer.plans.warehouse import Warehouse


def test_components_on_chains_and_islands(spark):
    # A 40-node chain (long diameter), a 3-node star and a lone node.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(39)]
    star = [("s1", "s0"), ("s2", "s0")]
    edges = spark.createDataFrame(chain + star, "src string, dst string")
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(40)] + [("s0",), ("s1",), ("s2",), ("z",)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(40))
    assert got["s1"] == got["s2"] == got["s0"] == "s0"
    assert got["z"] == "z"


def test_identity_groups_partition_numbers(spark, small_dir):
    rows = jobs.customer_identity_links(spark, small_dir).collect()
    numbers = [r["customer_number"] for r in rows]
    assert len(numbers) == len(set(numbers))
    sizes = {}
    for r in rows:
        sizes.setdefault(r["group_id"], 0)
        sizes[r["group_id"]] += 1
        assert r["group_id"] <= r["customer_number"]
    for r in rows:
        assert r["group_size"] == sizes[r["group_id"]]


def test_forecast_covers_every_category(spark, small_dir):
    out = jobs.monthly_sales_forecast(spark, small_dir)
    cats = {r[0] for r in Warehouse.from_folder(spark, small_dir).sales_star.where("order_date IS NOT NULL").select("category").distinct().collect()}
    counts = {r["category"]: r["count"] for r in out.groupBy("category").count().collect()}
    assert set(counts) == cats and all(v == 12 for v in counts.values())
    assert out.where(F.col("forecast_sales") < 0).count() == 0


def test_duplicate_candidates_match_grouping(spark, small_dir):
    from collections import defaultdict

    wh = Warehouse.from_folder(spark, small_dir)
    rows = (
        wh.customer_rows.where("birthdate IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL")
        .select(
            "customer_number", "birthdate", "country",
            F.soundex(F.trim("first_name")).alias("sf"), F.soundex(F.trim("last_name")).alias("sl"),
        )
        .collect()
    )
    clusters = defaultdict(list)
    for r in rows:
        if r["sf"] and r["sl"]:
            clusters[(r["birthdate"], r["sf"], r["sl"])].append(r)
    want = {}
    for members in clusters.values():
        numbers = {m["customer_number"] for m in members}
        if len(numbers) > 1:
            for m in members:
                want.setdefault(m["customer_number"], min(numbers))
    got = jobs.customer_duplicate_candidates(spark, small_dir).collect()
    assert {(r["customer_number"], r["cluster_id"]) for r in got} == set(want.items())
    assert all(0.0 <= r["name_similarity"] <= 1.0 and r["cluster_numbers"] > 1 for r in got)


def test_duplicate_candidates_on_made_up_people(spark):
    # Made-up customer records for the test: two spellings of one person.
    rows = [
        (1, "AW1", "Jon", "Smith", "US", "Single", "Male", dt.date(1980, 5, 1), dt.date(2020, 1, 1)),
        (2, "AW2", "John", "Smyth", "US", "Single", "Male", dt.date(1980, 5, 1), dt.date(2021, 1, 1)),
        (3, "AW3", "Ann", "Lee", "DE", "Single", "Female", dt.date(1980, 5, 1), dt.date(2021, 1, 1)),
    ]
    df = spark.createDataFrame(
        rows,
        "customer_id bigint, customer_number string, first_name string, last_name string, country string, "
        "marital_status string, gender string, birthdate date, create_date date",
    )
    from starlayer.plans.identity import customer_duplicate_candidates

    got = {r["customer_number"]: r for r in customer_duplicate_candidates(df).collect()}
    assert set(got) == {"AW1", "AW2"}
    assert got["AW2"]["cluster_id"] == "AW1" and got["AW2"]["same_country"]
    assert math.isclose(got["AW2"]["name_similarity"], 1 - 2 / 10)
