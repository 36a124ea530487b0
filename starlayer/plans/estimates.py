"""Approximate reports: quick answers from sketches and samples whose error
is bounded, for questions where an exact distinct count or sort is not worth
its shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions import month_start
from starlayer.operators import sketches

# Share of all sales lines from which a product counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
# Sampling rate of the sampled category estimate.
SAMPLE_FRACTION = 0.05


def approx_distinct_customers_monthly(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return sketches.approx_distinct(rows, [month_start("sls_order_dt").alias("month")], "sls_cust_id", "approx_customers")


def approx_order_value_quantiles(star: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order amount per customer country.

    An order's country is that of its smallest customer key, taken in the
    same aggregation that totals the order, so no join is needed.
    """
    orders = star.groupBy("order_number").agg(
        F.sum(F.col("sales_amount").cast("bigint")).alias("order_amount"),
        F.min_by("country", "customer_key").alias("country"),
    )
    return sketches.approx_quantiles(
        orders, ["country"], "order_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, extra=[F.count(F.lit(1)).alias("orders")]
    )


def order_amounts_from_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order, the fact's amount and the country of its smallest customer
    key, computed before the customer join.

    Lines are totalled per (order, customer id) map-side; each id then
    counts as many times as it has dimension rows (once when it has none),
    which is how often the fact repeats its lines, and brings the country
    of its smallest key.
    """
    per = lines.groupBy("sls_ord_num", "sls_cust_id").agg(F.sum(F.col("sls_sales").cast("bigint")).alias("_amount"))
    ids = customers.groupBy(F.col("customer_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct("customer_key", "country")).alias("_first")
    )
    joined = per.join(ids, per["sls_cust_id"] == ids["_id"], "left")
    return joined.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.sum(F.col("_amount") * F.coalesce(F.col("_rows"), F.lit(1))).alias("order_amount"),
        F.min_by(F.col("_first.country"), F.col("_first.customer_key")).alias("country"),
    )


def approx_order_value_quantiles_from_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return sketches.approx_quantiles(
        order_amounts_from_lines(lines, customers),
        ["country"],
        "order_amount",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        extra=[F.count(F.lit(1)).alias("orders")],
    )


def approx_top_products(raw_sales: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    return sketches.heavy_hitters(raw_sales, "sls_prd_key", min_share, "est_lines")


def approx_ship_delay_percentiles(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()).select(
        month_start("order_date").alias("month"), F.datediff("shipping_date", "order_date").alias("delay")
    )
    return sketches.approx_quantiles(
        rows, ["month"], "delay", {"p50_delay": 0.5, "p95_delay": 0.95}, extra=[F.count(F.lit(1)).alias("lines")]
    )


def sampled_sales_by_category(star: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int | None = None) -> DataFrame:
    return sketches.sample_estimate(star, ["category"], "sales_amount", fraction, seed)
