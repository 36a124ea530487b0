"""Approximate reports stay within their error bounds of the exact answers,
and basket mining equals brute-force enumeration."""

import itertools
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.operators.sketches import sample_estimate
from starlayer.plans import reports
from starlayer.plans.warehouse import Warehouse


def _position_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_distinct_customers_within_five_percent(spark, small_dir):
    got = {r["month"]: r["approx_customers"] for r in jobs.approx_distinct_customers_monthly(spark, small_dir).collect()}
    wh = Warehouse.from_folder(spark, small_dir)
    exact = {
        r["month"]: r["n"]
        for r in wh.silver_sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
        .groupBy(F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.count_distinct("sls_cust_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_order_value_quantiles_rank_error(spark, small_dir):
    wh = Warehouse.from_folder(spark, small_dir)
    got = jobs.approx_order_value_quantiles(spark, small_dir).collect()
    amounts = defaultdict(list)
    counts = Counter()
    star = wh.analysis_star
    orders = star.groupBy("order_number").agg(
        F.sum("sales_amount").alias("amount"), F.min_by("country", "customer_key").alias("country")
    ).collect()
    for o in orders:
        counts[o["country"]] += 1
        if o["amount"] is not None:
            amounts[o["country"]].append(o["amount"])
    assert {r["country"] for r in got} == set(counts)
    for r in got:
        assert r["orders"] == counts[r["country"]]
        values = sorted(amounts[r["country"]])
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _position_ok(values, r[col], q), (r, col)


def test_heavy_hitters_cover_and_exclude(spark, small_dir):
    raw = Warehouse.from_folder(spark, small_dir).raw.crm_sales_details
    n = raw.count()
    exact = {r["sls_prd_key"]: r["count"] for r in raw.groupBy("sls_prd_key").count().collect()}
    got = {r["sls_prd_key"]: r["est_lines"] for r in jobs.approx_top_products(spark, small_dir).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n


def test_ship_delay_percentiles_rank_error(spark, small_dir):
    fact = Warehouse.from_folder(spark, small_dir).fact_sales
    rows = fact.where("order_date IS NOT NULL AND shipping_date IS NOT NULL").select(
        F.trunc("order_date", "month").alias("m"), F.datediff("shipping_date", "order_date").alias("d")
    ).collect()
    by_month = defaultdict(list)
    for r in rows:
        by_month[r["m"]].append(r["d"])
    got = jobs.approx_ship_delay_percentiles(spark, small_dir).collect()
    assert {r["month"] for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r["month"]])
        assert r["lines"] == len(values)
        assert _position_ok(values, r["p50_delay"], 0.5)
        assert _position_ok(values, r["p95_delay"], 0.95)


def test_sample_estimate_close_for_large_groups(spark):
    df = spark.range(400_000).select(
        (F.col("id") % 3).cast("string").alias("category"), (F.col("id") % 97 + 1).alias("sales_amount")
    )
    exact = {r["category"]: r["s"] for r in df.groupBy("category").agg(F.sum("sales_amount").alias("s")).collect()}
    got = {r["category"]: r for r in sample_estimate(df, ["category"], "sales_amount", 0.05, seed=7).collect()}
    for cat, s in exact.items():
        assert abs(got[cat]["est_sales"] - s) <= 0.15 * s
        assert 0.03 * 400_000 / 3 < got[cat]["sampled_lines"] < 0.07 * 400_000 / 3


def _baskets(spark, folder):
    fact = Warehouse.from_folder(spark, folder).fact_sales
    baskets = defaultdict(set)
    for r in fact.where("product_key IS NOT NULL").select("order_number", "product_key").collect():
        baskets[r[0]].add(r[1])
    return list(baskets.values())


def test_association_rules_match_enumeration(spark, small_dir):
    baskets = _baskets(spark, small_dir)
    total = len(baskets)
    min_count = math.ceil(0.002 * total - 1e-9)
    counts = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    frequent = {s: c for s, c in counts.items() if c >= min_count}
    want = set()
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for item in s:
            ante = tuple(x for x in s if x != item)
            conf = c / frequent[ante]
            if conf >= 0.3:
                want.add((ante, item, round(c / total, 12), round(conf, 12)))
    got = {
        (tuple(r["antecedent"]), r["consequent"], round(r["support"], 12), round(r["confidence"], 12))
        for r in jobs.product_association_rules(spark, small_dir).collect()
    }
    assert got == want


def test_customer_months_and_reports_agree(spark, small_dir):
    """Cohort month 0 always retains everyone, and new plus returning is active."""
    fact = Warehouse.from_folder(spark, small_dir).fact_sales
    for r in reports.customer_cohort_retention(fact).where("months_since = 0").collect():
        assert r["retention"] == 1.0
    for r in reports.new_vs_returning_monthly(fact).collect():
        assert r["new_customers"] + r["returning_customers"] == r["active_customers"]
