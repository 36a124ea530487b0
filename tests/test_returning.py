"""Return scores against the plain rule that ranks customers by their orders."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.operators import keys
from starlayer.plans.returning import customer_return_scores, order_behaviour
from tests.conftest import data_root


def pairs_in_order(score, returned) -> float:
    """Share of (returned, lost) pairs with the higher score first, ties half."""
    came, lost = score[returned][:, None], score[~returned]
    return float((came > lost).mean() + (came == lost).mean() / 2)


def test_scores_order_customers_as_well_as_their_number_of_orders(spark):
    wh, until = jobs.open_warehouse(spark, str(data_root() / "sf0.01")), jobs.LEARN_UNTIL
    found = customer_return_scores(wh.silver_sales, wh.silver_customers, until).toPandas().set_index("customer_id").probability
    lines = wh.silver_sales.join(wh.silver_customers, F.col("sls_cust_id") == F.col("cust_id"), "left_semi").select("sls_cust_id", "sls_ord_num", "sls_order_dt").dropna().toPandas()
    before = lines[lines.sls_order_dt < until].groupby("sls_cust_id").sls_ord_num.nunique()
    later = set(lines[(lines.sls_order_dt >= until) & (lines.sls_order_dt <= dt.date(2024, 12, 31))].sls_cust_id)
    assert found.index.is_unique and set(found.index) == set(before.index) and found.between(0, 1).all()
    returned = np.array([c in later for c in before.index])
    scores = found[before.index].to_numpy()
    assert pairs_in_order(scores, returned) >= 0.95 * pairs_in_order(before.to_numpy(), returned)
    assert abs(scores.mean() - returned.mean()) <= 0.1


def test_repeated_and_later_lines_change_nothing(spark):
    days = [(c, f"SO{c}-{m}", dt.date(2023, m, 1 + c)) for c in range(1, 9) for m in range(1, 13, c)] + [(99, "SO", dt.date(2024, 1, 1)), (1, "SO0", None)]
    sales = spark.createDataFrame(days, "sls_cust_id long, sls_ord_num string, sls_order_dt date")
    later = spark.createDataFrame([(2, "SO9", dt.date(2024, 8, 1)), (3, "SO8", dt.date(2025, 8, 1))], sales.schema)
    customers = spark.createDataFrame([(c,) for c in range(1, 9)], "cust_id long")
    once, again = (dict(map(tuple, customer_return_scores(s, customers, jobs.LEARN_UNTIL).collect())) for s in (sales, sales.unionAll(sales).unionAll(later)))
    assert set(once) == set(range(1, 9)) and once == pytest.approx(again)
    assert customer_return_scores(sales.limit(0), customers, jobs.LEARN_UNTIL).collect() == []


def test_orders_are_dealt_out_in_bounded_shares(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 50, raising=False)
    sales = spark.range(2_000).selectExpr("id % 400 as sls_cust_id", "concat('SO', id) as sls_ord_num", "date'2023-05-01' as sls_order_dt")
    behaviour = order_behaviour(sales, spark.range(400).toDF("cust_id"), jobs.LEARN_UNTIL)
    assert behaviour.select(F.spark_partition_id()).distinct().count() > 30
    assert behaviour.groupBy("start").count().where("count = 400").count() == 3
