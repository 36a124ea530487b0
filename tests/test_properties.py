"""Properties over generated rows: the latest-record rule equals a plain
statement of it, results do not depend on input partitioning, keys are
exactly 1..N, and report totals reconcile with the fact."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlayer.operators.keys import surrogate_keys
from starlayer.plans import reports, silver
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BRONZE
from tests.compare import normalized

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.sampled_from(["S", "M", " s", "m ", "Single", "", None, "F", " f"])
names = st.sampled_from(["Ann", " Ann", "Bo ", None, "Cy", "Émile"])
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2018, 1, 10)))
customer = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(["AW1", "AW2", "AW3"]),
    names,
    names,
    codes,
    codes,
    dates,
)


def _decode(v, table):
    key = v.strip(" ").upper() if v is not None else None
    for label, options in table.items():
        if key in options:
            return label
    return "n/a"


def _strip(v):
    return v.strip(" ") if v is not None else None


def reference_latest(rows):
    """The rule in plain Python: per non-NULL id, latest date (NULL last),
    then smallest raw key, names and codes (NULL first)."""
    def rank(r):
        date = r[6]
        tiebreak = tuple((v is not None, v or "") for v in r[1:6])
        return (date is None, -(date.toordinal() if date else 0), tiebreak)

    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or rank(r) < rank(best[r[0]]):
            best[r[0]] = r
    return [
        (i, r[1], _strip(r[2]), _strip(r[3]), _decode(r[4], silver.MARITAL_STATUS_CODES), _decode(r[5], silver.CRM_GENDER_CODES), r[6])
        for i, r in best.items()
    ]


@SETTINGS
@given(rows=st.lists(customer, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_latest_customer_rule(spark, rows, parts):
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"]).repartition(parts)
    got = [tuple(r) for r in silver.silver_customers(df, TS).drop("dwh_create_date").collect()]
    assert normalized(got) == normalized(reference_latest(rows))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40), buckets=st.sampled_from([None, 1, 3, 7]))
def test_keys_are_one_to_n_in_order(spark, values, buckets):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    out = surrogate_keys(df, [F.col("v").asc_nulls_first(), F.col("i").asc()], "k", buckets=buckets).collect()
    ordered = sorted(out, key=lambda r: r["k"])
    assert [r["k"] for r in ordered] == list(range(1, len(values) + 1))
    assert [(r["v"], r["i"]) for r in ordered] == sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (t[0] is not None, t[0] or 0, t[1]))


def test_report_totals_equal_fact_totals(spark, small_dir):
    wh = Warehouse.from_folder(spark, small_dir)
    fact = wh.fact_sales.agg(F.sum("sales_amount"), F.count(F.lit(1))).first()
    flag = reports.sales_by_country_category(wh.attribute_star).agg(F.sum("sales_amount"), F.sum("lines")).first()
    monthly = reports.sales_monthly_report(wh.fact_sales).agg(F.sum("total_sales")).first()
    assert (flag[0], flag[1]) == (fact[0], fact[1])
    assert monthly[0] == fact[0]
    assert wh.fact_sales.count() >= wh.silver_sales.count()


def test_repartitioned_input_changes_nothing(spark, small_dir):
    from starlayer.sources.raw import RawTables

    raw = RawTables.from_folder(spark, small_dir)
    spread = RawTables(**{k: v.repartition(7) for k, v in raw.by_name().items()})
    a, b = Warehouse(raw), Warehouse(spread)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        assert normalized([tuple(r) for r in getattr(a, name).collect()]) == normalized([tuple(r) for r in getattr(b, name).collect()])


def test_customer_report_before_join_equals_after_join(spark, odd_dir):
    wh = Warehouse.from_folder(spark, odd_dir)
    after = reports.customer_report(wh.analysis_star, wh.as_of)
    before = reports.customer_report_from_lines(wh.product_lines, wh.dim_customers, wh.as_of).select(*after.columns)
    assert normalized([tuple(r) for r in before.collect()]) == normalized([tuple(r) for r in after.collect()])


def test_customer_months_before_join_equals_after_join(spark, odd_dir):
    wh = Warehouse.from_folder(spark, odd_dir)
    after = reports.customer_months(wh.fact_sales)
    before = reports.customer_months_from_lines(wh.product_lines, wh.dim_customers).select(*after.columns)
    assert normalized([tuple(r) for r in before.collect()]) == normalized([tuple(r) for r in after.collect()])


def test_customer_grouped_reports_before_join_equal_after_join(spark, odd_dir):
    wh = Warehouse.from_folder(spark, odd_dir)
    pairs = [
        (reports.sales_by_gender_marital(wh.analysis_star), reports.sales_by_gender_marital_from_lines(wh.product_lines, wh.dim_customers)),
        (reports.sales_by_age_band(wh.analysis_star, wh.as_of), reports.sales_by_age_band_from_lines(wh.product_lines, wh.dim_customers, wh.as_of)),
    ]
    for after, before in pairs:
        assert normalized([tuple(r) for r in before.select(*after.columns).collect()]) == normalized([tuple(r) for r in after.collect()])


def test_order_amounts_before_join_equal_after_join(spark, odd_dir):
    from starlayer.plans import estimates

    wh = Warehouse.from_folder(spark, odd_dir)
    after = wh.analysis_star.groupBy("order_number").agg(
        F.sum(F.col("sales_amount").cast("bigint")).alias("order_amount"),
        F.min_by("country", "customer_key").alias("country"),
    )
    before = estimates.order_amounts_from_lines(wh.product_lines, wh.dim_customers)
    assert normalized([tuple(r) for r in before.collect()]) == normalized([tuple(r) for r in after.collect()])
