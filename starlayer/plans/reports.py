"""Sales reports over the star.

Grouping keys keep NULL as a group of its own, so every report's totals equal
the fact's totals. All aggregates combine map-side before the shuffle; the
windows that follow run over the small aggregated tables, or, where a global
order over customers is needed, over the distributed numbering of
:func:`~starlayer.operators.keys.surrogate_keys`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions import age_in_years, month_start
from starlayer.operators.keys import quantile_groups, surrogate_keys
from starlayer.session import checkpoint_dir

# Age bands of the age report: (label, lowest age, highest age).
AGE_BANDS = [
    ("under 20", None, 19),
    ("20-29", 20, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60-69", 60, 69),
    ("70 and over", 70, None),
]
UNKNOWN_AGE_BAND = "unknown"

# Customer percentiles of the Pareto report.
PARETO_PERCENTS = [1, 5, 10, 20, 50, 100]


def _sum0(c: str) -> Column:
    """Sum ignoring NULLs, 0 when there is nothing to add, as bigint."""
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint"))


def _sum(c: str | Column) -> Column:
    """SQL sum as bigint: NULLs ignored, NULL when every value is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("bigint"))


def _lines() -> Column:
    return F.count(F.lit(1))


def _ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is NULL or 0."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def sales_by_country_category(star: DataFrame) -> DataFrame:
    """Sales amount, quantity, lines and distinct orders by customer country
    and product category."""
    return star.groupBy("country", "category").agg(
        _sum0("sales_amount").alias("sales_amount"),
        _sum0("quantity").alias("quantity"),
        _lines().alias("lines"),
        F.count_distinct("order_number").alias("orders"),
    )


def sales_rollup_country_category(star: DataFrame) -> DataFrame:
    """Country-category groups, country subtotals and the grand total."""
    level = (
        F.when(F.grouping_id() == 0, "country_category").when(F.grouping_id() == 1, "country").otherwise("total")
    )
    return star.rollup("country", "category").agg(
        level.alias("level"),
        _sum0("sales_amount").alias("sales_amount"),
        _sum0("quantity").alias("quantity"),
        _lines().alias("lines"),
    ).select("level", "country", "category", "sales_amount", "quantity", "lines")


def category_share_by_country(star: DataFrame) -> DataFrame:
    by_pair = star.groupBy("country", "category").agg(_sum("sales_amount").alias("sales_amount"))
    total = F.sum("sales_amount").over(Window.partitionBy("country"))
    return by_pair.withColumn("country_share", _ratio(F.col("sales_amount"), total))


def sales_by_category_year(star: DataFrame) -> DataFrame:
    by_pair = star.groupBy("category", F.year("order_date").alias("year")).agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
    )
    total = F.sum("sales_amount").over(Window.partitionBy("year"))
    return by_pair.withColumn("year_share", _ratio(F.col("sales_amount"), total))


def product_line_yoy(star: DataFrame) -> DataFrame:
    yearly = star.groupBy("product_line", F.year("order_date").alias("year")).agg(
        _sum("sales_amount").alias("sales_amount")
    )
    prev = yearly.select(
        F.col("product_line").alias("_line"), (F.col("year") + 1).alias("_year"), F.col("sales_amount").alias("prev_year_sales")
    )
    joined = yearly.join(
        prev, F.col("product_line").eqNullSafe(F.col("_line")) & (F.col("year") == F.col("_year")), "left"
    )
    return joined.select(
        "product_line",
        "year",
        "sales_amount",
        "prev_year_sales",
        (F.col("sales_amount") - F.col("prev_year_sales")).alias("yoy_change"),
        _ratio(F.col("sales_amount"), F.col("prev_year_sales")).alias("yoy_ratio"),
    )


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    return fact.groupBy((F.weekday("order_date") + 1).alias("weekday")).agg(
        _lines().alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        _sum("sales_amount").alias("sales_amount"),
    )


def lines_per_customer_row(lines: DataFrame, customers: DataFrame, attrs: list[str], by_order: bool = False) -> DataFrame:
    """Sales and quantity of the lines before the customer join, totalled per
    customer id (and order, with ``by_order``), then given to each dimension
    row of the id with its ``attrs``: exactly what the fact's lines of that
    key add up to. Totals of ids that match no dimension row keep NULL key and
    attributes. Only the per-id totals reach the join.
    """
    keys = ["sls_cust_id"] + (["sls_ord_num"] if by_order else [])
    per = lines.groupBy(*keys).agg(_sum("sls_sales").alias("sales"), _sum("sls_quantity").alias("qty"))
    dim = customers.select("customer_key", F.col("customer_id").alias("_id"), *attrs)
    return per.join(dim, per["sls_cust_id"] == dim["_id"], "left").select("customer_key", *attrs, *keys[1:], "sales", "qty")


def sales_by_gender_marital_from_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    rows = lines_per_customer_row(lines, customers, ["gender", "marital_status"])
    return rows.groupBy("gender", "marital_status").agg(
        F.count_distinct("customer_key").alias("customers"),
        _sum("sales").alias("sales_amount"),
        _sum("qty").alias("quantity"),
    )


def sales_by_age_band_from_lines(lines: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    rows = lines_per_customer_row(lines, customers, ["birthdate"], by_order=True)
    return rows.groupBy(age_band("birthdate", as_of).alias("age_band")).agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("sls_ord_num").alias("orders"),
        _sum("sales").alias("sales_amount"),
    )


def sales_by_gender_marital(star_with_customer: DataFrame) -> DataFrame:
    return star_with_customer.groupBy("gender", "marital_status").agg(
        F.count_distinct("customer_key").alias("customers"),
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
    )


def age_band(birth: str, as_of: dt.date) -> Column:
    age = age_in_years(birth, as_of)
    out = F.when(F.col(birth).isNull(), F.lit(UNKNOWN_AGE_BAND))
    for label, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        out = out.when(cond, F.lit(label))
    return out


def sales_by_age_band(star_with_customer: DataFrame, as_of: dt.date) -> DataFrame:
    return star_with_customer.groupBy(age_band("birthdate", as_of).alias("age_band")).agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        _sum("sales_amount").alias("sales_amount"),
    )


def sales_monthly_report(fact: DataFrame) -> DataFrame:
    """Monthly totals with a running total and the change from the previous
    month; the NULL month has neither."""
    monthly = fact.groupBy(month_start("order_date").alias("month")).agg(
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )
    # One row per month: the window runs over a table of a few hundred rows.
    w = Window.partitionBy(F.col("month").isNull()).orderBy("month")
    running = F.sum("total_sales").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    change = F.col("total_sales") - F.lag("total_sales").over(w)
    return monthly.select(
        "*",
        F.when(F.col("month").isNotNull(), running).alias("running_sales"),
        F.when(F.col("month").isNotNull(), change).alias("sales_change"),
    )


def ship_delay_by_month(fact: DataFrame) -> DataFrame:
    shipped = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    delay = F.datediff("shipping_date", "order_date")
    return shipped.groupBy(month_start("order_date").alias("month")).agg(
        _lines().alias("lines"),
        F.avg(delay).alias("avg_delay_days"),
        F.min(delay).alias("min_delay_days"),
        F.max(delay).alias("max_delay_days"),
        F.count_if(F.coalesce(F.col("due_date") < F.col("shipping_date"), F.lit(False))).alias("late_lines"),
    )


def late_shipments(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("shipping_date") > F.col("due_date")).select(
        "order_number",
        "product_key",
        "customer_key",
        "order_date",
        "shipping_date",
        "due_date",
        F.datediff("shipping_date", "due_date").alias("days_late"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_number").agg(
        _lines().alias("lines"),
        F.count_distinct("product_key").alias("distinct_products"),
        _sum("quantity").alias("units"),
        _sum("sales_amount").alias("order_amount"),
        F.min("customer_key").alias("customer_key"),
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("shipping_date"),
    )


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    return orders.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_amount").alias("avg_order_amount")
    )


def customer_report(star: DataFrame, as_of: dt.date) -> DataFrame:
    """Behaviour per customer key. Customer attributes are carried by the star
    and depend on the key alone, so no join back to the dimension is needed."""
    # Number and country depend on the key alone: as grouping keys they add
    # no groups and keep the aggregation hash-based.
    per = star.groupBy("customer_key", "customer_number", "country").agg(
        F.count_distinct("order_number").alias("orders"),
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return per.select(
        "*",
        F.datediff(F.lit(as_of), F.col("last_order")).alias("days_since_last"),
        _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
    )


def customer_report_from_lines(lines: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The customer report computed before the customer join.

    ``lines`` are the fact's lines before the customer join (clean sales
    lines after the product join). They are aggregated per customer id,
    combining map-side, so only one row per id and task reaches the
    shuffle instead of every line. Each dimension row then takes its id's
    totals, which is what the fact's lines of that key add up to. Lines of
    ids that match no dimension row (NULL ids included) form the NULL-key
    row.
    """

    def totals(df: DataFrame, *keys) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count_distinct("sls_ord_num").alias("orders"),
            _sum("sls_sales").alias("total_sales"),
            _sum("sls_quantity").alias("total_quantity"),
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
        )

    per_id = totals(lines, "sls_cust_id")
    dim = customers.select("customer_key", F.col("customer_id").alias("_id"), "customer_number", "country")
    matched = dim.join(per_id, dim["_id"] == per_id["sls_cust_id"]).drop("_id", "sls_cust_id")
    known_ids = dim.select("_id").distinct()
    lost_ids = per_id.select("sls_cust_id").join(known_ids, F.col("sls_cust_id") == F.col("_id"), "left_anti")
    lost_lines = lines.join(
        lost_ids.withColumnRenamed("sls_cust_id", "_lost"),
        F.col("sls_cust_id").eqNullSafe(F.col("_lost")),
        "left_semi",
    )
    unmatched = totals(lost_lines.withColumn("_none", F.lit(None).cast("bigint")), "_none").select(
        F.col("_none").alias("customer_key"),
        F.lit(None).cast("string").alias("customer_number"),
        F.lit(None).cast("string").alias("country"),
        "orders",
        "total_sales",
        "total_quantity",
        "first_order",
        "last_order",
    )
    per = matched.select(*unmatched.columns).unionByName(unmatched)
    return per.select(
        "*",
        F.datediff(F.lit(as_of), F.col("last_order")).alias("days_since_last"),
        _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
    )


def product_report(star: DataFrame) -> DataFrame:
    """Performance per product key, with margin at current cost and rank by
    sales within the category (ties share a rank, the next rank skips)."""
    line_cost = F.col("quantity").cast("bigint") * F.col("cost").cast("bigint")
    per = star.groupBy("product_key", "product_name", "category").agg(
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.count_distinct("customer_key").alias("customers"),
        F.coalesce(F.sum(line_cost), F.lit(0).cast("bigint")).alias("_cost"),
    )
    # One row per product of a fixed catalogue: a small window.
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last())
    return per.select(
        "product_key",
        "product_name",
        "category",
        "total_sales",
        "total_quantity",
        "customers",
        (F.col("total_sales") - F.col("_cost")).alias("margin"),
        F.rank().over(w).alias("category_rank"),
    )


def top_products_per_category(products: DataFrame, k: int = 5) -> DataFrame:
    return products.where((F.col("category_rank") <= k) & F.col("product_key").isNotNull()).select(
        "category", "product_key", "product_name", "total_sales", "category_rank"
    )


def top_customers_per_country(customers: DataFrame, k: int = 10) -> DataFrame:
    """Rank within country, keeping ties. Spark limits each group to its top
    ranks before the shuffle, so a country holding most customers stays cheap."""
    known = customers.where(F.col("customer_key").isNotNull())
    w = Window.partitionBy("country").orderBy(F.col("total_sales").desc_nulls_last())
    return (
        known.withColumn("country_rank", F.rank().over(w))
        .where(F.col("country_rank") <= k)
        .select("country", "customer_key", "customer_number", "total_sales", "country_rank")
    )


def repeat_purchase_rate_by_country(customers: DataFrame) -> DataFrame:
    known = customers.where(F.col("customer_key").isNotNull())
    per = known.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers")
    )
    return per.withColumn("repeat_rate", _ratio(F.col("repeat_customers"), F.col("customers")))


def customer_pareto_share(customers: DataFrame, percents=PARETO_PERCENTS) -> DataFrame:
    """Share of all sales made by the top p% of customers, for each p.

    Customers are numbered by sales (descending, ties by key) with the
    distributed numbering; every share is then one conditional sum.
    """
    known = customers.where(F.col("customer_key").isNotNull()).select("customer_key", "total_sales")
    order = [F.col("total_sales").desc_nulls_last(), F.col("customer_key").asc()]
    ranked = surrogate_keys(known, order, "_pos")
    n = ranked.count()
    tops = {p: -(-p * n // 100) for p in percents}
    sums = ranked.agg(
        F.sum("total_sales").alias("_all"),
        *[F.sum(F.when(F.col("_pos") <= t, F.col("total_sales"))).alias(f"_top{p}") for p, t in tops.items()],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("percent"),
                F.lit(t).cast("bigint").alias("top_customers"),
                _ratio(F.coalesce(F.col(f"_top{p}"), F.lit(0)), F.col("_all")).alias("sales_share"),
            )
            for p, t in tops.items()
        ]
    )
    return sums.select(F.inline(rows))


def customer_rfm_scores(customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles, 5 best, from the customer
    report's customers that have an order date."""
    known = customers.where(F.col("customer_key").isNotNull() & F.col("last_order").isNotNull()).select(
        "customer_key", "days_since_last", "orders", "total_sales"
    )
    # Three orderings read the same customers: materialise them once.
    checkpoint_dir(customers.sparkSession)
    known = known.checkpoint(eager=True)
    key = F.col("customer_key").asc()
    r = quantile_groups(known, [F.col("days_since_last").asc_nulls_last(), key], 5, "_g").select(
        "customer_key", (6 - F.col("_g")).alias("r_score")
    )
    f = quantile_groups(known, [F.col("orders").desc_nulls_last(), key], 5, "_g").select(
        F.col("customer_key").alias("_fk"), (6 - F.col("_g")).alias("f_score")
    )
    m = quantile_groups(known, [F.col("total_sales").desc_nulls_last(), key], 5, "_g").select(
        F.col("customer_key").alias("_mk"), (6 - F.col("_g")).alias("m_score")
    )
    joined = r.join(f, r["customer_key"] == f["_fk"]).join(m, r["customer_key"] == m["_mk"])
    return joined.select(
        "customer_key",
        F.col("r_score").cast("int").alias("r_score"),
        F.col("f_score").cast("int").alias("f_score"),
        F.col("m_score").cast("int").alias("m_score"),
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm"),
    )


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs with each customer's first month."""
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    return active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))


def customer_months_from_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`customer_months` computed before the customer join: distinct
    (customer id, month) pairs first, combining map-side, then each
    dimension row of an id takes the id's months."""
    pairs = (
        lines.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .select("sls_cust_id", month_start("sls_order_dt").alias("month"))
        .distinct()
    )
    dim = customers.select("customer_key", F.col("customer_id").alias("_id"))
    active = dim.join(pairs, dim["_id"] == pairs["sls_cust_id"]).select("customer_key", "month")
    return active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))


def customer_cohort_retention(fact: DataFrame, months: DataFrame | None = None) -> DataFrame:
    cm = months if months is not None else customer_months(fact)
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    per = cm.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # One row per cohort and month offset: a small window.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
    ).withColumn("retention", _ratio(F.col("active_customers"), F.col("cohort_size")))


def new_vs_returning_monthly(fact: DataFrame, months: DataFrame | None = None) -> DataFrame:
    cm = months if months is not None else customer_months(fact)
    return cm.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month") == F.col("cohort_month")).alias("new_customers"),
        F.count_if(F.col("month") != F.col("cohort_month")).alias("returning_customers"),
    )


def sales_by_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Attributes each clean sales line to the product versions valid on its
    order date. The versions form a catalogue and are broadcast after a size
    check; a line matching none, or without an order date, counts under a
    NULL version."""
    from starlayer.operators.joins import broadcast_if_small

    versions = broadcast_if_small(
        products.select(
            "prd_id", F.col("prd_key").alias("_number"), F.col("prd_start_dt").alias("_start"), F.col("prd_end_dt").alias("_end")
        )
    )
    valid = (
        (F.col("sls_prd_key") == F.col("_number"))
        & (F.col("_start") <= F.col("sls_order_dt"))
        & (F.col("_end").isNull() | (F.col("sls_order_dt") <= F.col("_end")))
    )
    matched = sales.select("sls_prd_key", "sls_order_dt", "sls_sales").join(versions, valid, "left")
    return matched.groupBy("prd_id").agg(_lines().alias("lines"), _sum("sls_sales").alias("sales_amount"))
