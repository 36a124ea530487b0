"""Recommendations against the plain rule of the products with most buyers."""

import numpy as np
from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.plans.recommendations import _best, recommend_products
from tests.conftest import data_root


def test_recommendations_hit_as_often_as_the_most_bought_products(spark):
    fact = jobs.fact_sales(spark, str(data_root() / "sf0.01")).select("customer_key", "product_key", "order_date").dropna().distinct().toPandas()
    split = jobs.LEARN_UNTIL
    before, after = fact[fact.order_date < split], fact[fact.order_date >= split]
    bought = before.groupby("customer_key").product_key.agg(set)
    later = set(zip(after.customer_key, after.product_key))
    buyers = before.drop_duplicates(["customer_key", "product_key"]).groupby("product_key").size()
    ranked = sorted(buyers.index, key=lambda p: (-buyers[p], p))
    plain = [(c, p) for c, own in bought.items() for p in [p for p in ranked if p not in own][:10]]
    found = recommend_products(spark.createDataFrame(fact), split).toPandas()
    assert len(found) == len(plain) and not found.duplicated(["customer_key", "product_key"]).any()
    for customer, rows in found.sort_values("rank").groupby("customer_key"):
        assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and rows.score.is_monotonic_decreasing
        assert not bought[customer] & set(rows.product_key)
    hits = lambda pairs: len(later & set(pairs))
    assert hits(zip(found.customer_key, found.product_key)) >= 0.95 * hits(plain)


def test_repeated_lines_change_nothing(spark):
    rows = [(c, p, "2024-01-01") for c, p in [(1, 1), (1, 2), (2, 1), (2, 3), (3, 2), (None, 4), (4, None)]] + [(5, 9, "2024-08-01"), (5, 1, None)]
    fact = spark.createDataFrame(rows, "customer_key long, product_key long, order_date string").withColumn("order_date", F.to_date("order_date"))
    once = sorted(map(tuple, recommend_products(fact, jobs.LEARN_UNTIL).collect()))
    assert once == sorted(map(tuple, recommend_products(fact.unionByName(fact), jobs.LEARN_UNTIL).collect()))
    assert {(r[0], r[2]) for r in once} == {(1, 3), (2, 2), (3, 1), (3, 3)}
    assert recommend_products(fact.limit(0), jobs.LEARN_UNTIL).collect() == []


def test_best_products_with_equal_scores():
    score = np.array([[0.5, 0.2, 0.5, 0.2, -1, 0.2], [-1, -1, -1, 0.1, -1, -1]], np.float32)
    rows, ranks, columns = _best(score, 3)
    assert list(zip(rows, ranks, columns)) == [(0, 0, 0), (0, 1, 2), (0, 2, 1), (1, 0, 3)]
