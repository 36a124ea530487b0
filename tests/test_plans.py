"""Physical plans have the shape the design relies on."""

from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.operators.keys import surrogate_keys
from starlayer.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_cleansing_has_no_shuffle_and_no_python(spark, small_dir):
    plan = _plan(Warehouse.from_folder(spark, small_dir).silver_sales)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_customer_limits_before_shuffle(spark, small_dir):
    plan = _plan(Warehouse.from_folder(spark, small_dir).silver_customers)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(cust_id)]" in plan


def test_numbering_never_uses_single_partition(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("k"), "id")
    numbered = surrogate_keys(df, [F.col("k").asc(), F.col("id").asc()], "n", buckets=5)
    assert "SinglePartition" not in _plan(numbered)
    assert numbered.rdd.getNumPartitions() == 5
    assert sorted(r[0] for r in numbered.select("n").collect()) == list(range(1, 5001))


def test_warehouse_reports_run_without_python(spark, small_dir):
    for job in (jobs.sales_by_country_category, jobs.fact_sales, jobs.silver_quality_report, jobs.customer_report):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_pruning_reaches_scan(spark, small_dir):
    plan = _plan(jobs.sales_by_country_category(spark, small_dir))
    assert "sls_order_dt" not in plan.split("ReadSchema")[1].split("\n")[0]
