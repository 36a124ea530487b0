"""How likely each customer is to order again within half a year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.keys import deal_out
from starlayer.session import checkpoint_dir

HALF_YEAR = 6
# Earlier half-years whose outcome is known and learnt from.
LEARNT_HALVES = 4
FEATURES = ["log_orders", "log_recent_orders", "log_days_since_last", "log_days_since_first"]


def order_behaviour(sales: DataFrame, customers: DataFrame, until: dt.date) -> DataFrame:
    """One row per customer and half-year start up to ``until``: the orders before it,
    and whether the customer ordered within the half-year. All starts are counted in
    one pass over the customers' different orders, dealt out by customer so that a
    task's share doesn't grow with the sales."""
    lines = sales.where("sls_order_dt is not null").where(F.col("sls_order_dt") < F.add_months(F.lit(until), HALF_YEAR))
    orders = lines.select(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num", F.col("sls_order_dt").alias("day"))
    known = deal_out(orders, sales.count(), "customer_id").distinct().join(customers.select(F.col("cust_id").alias("customer_id")), "customer_id", "left_semi")
    starts = F.array(*[F.add_months(F.lit(until), -HALF_YEAR * i) for i in range(LEARNT_HALVES + 1)])
    before, day = F.col("day") < F.col("start"), F.col("day")
    recent = before & (day >= F.add_months("start", -HALF_YEAR))
    counted = known.select("*", F.explode(starts).alias("start")).groupBy("customer_id", "start").agg(
        F.count_if(before).alias("orders"),
        F.count_if(recent).alias("recent_orders"),
        F.date_diff("start", F.max(F.when(before, day))).alias("days_since_last"),
        F.date_diff("start", F.min(F.when(before, day))).alias("days_since_first"),
        F.max((~before & (day < F.add_months("start", HALF_YEAR))).cast("double")).alias("returned"),
    )
    logs = [F.log1p(F.col(name.removeprefix("log_")).cast("double")).alias(name) for name in FEATURES]
    return counted.where("orders > 0").select("customer_id", "start", "returned", *logs)


def customer_return_scores(sales: DataFrame, customers: DataFrame, until: dt.date) -> DataFrame:
    """``(customer_id, probability)`` that a customer with an order before ``until``
    has another in the half-year from then on.

    Learnt by logistic regression from the outcomes of the half-years before; lines
    from ``until`` on are never learnt from. Without earlier outcomes all get one half.
    """
    checkpoint_dir(sales.sparkSession)
    behaviour = order_behaviour(sales, customers, until).checkpoint()
    current = behaviour.where(F.col("start") == F.lit(until))
    learnt = behaviour.where(F.col("start") < F.lit(until))
    if learnt.isEmpty():
        return current.select("customer_id", F.lit(0.5).alias("probability"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="returned", regParam=1e-3)]
    model = Pipeline(stages=stages).fit(learnt)
    fitted = model.stages[-1]
    margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, fitted.coefficients)), F.lit(float(fitted.intercept)))
    return current.select("customer_id", (1 / (1 + F.exp(-margin))).alias("probability"))
