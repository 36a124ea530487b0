"""Loads: reloading never doubles rows, a failed load keeps the previous
contents, gold switches as one build, a stopped refresh resumes, and
delivered batches are appended exactly once."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.plans import loads
from starlayer.plans.warehouse import Warehouse
from starlayer.sources.catalog import TableStore
from starlayer.sources.raw import RawTables, read_table
from tests.compare import normalized


@pytest.fixture()
def store(spark):
    return TableStore(spark, f"t{uuid.uuid4().hex[:8]}_")


def _rows(df, drop=("dwh_create_date",)):
    return normalized([tuple(r) for r in df.drop(*drop).collect()])


def test_bronze_load_twice_same_tables(spark, store, small_dir):
    raw = RawTables.from_folder(spark, small_dir)
    first = dict(loads.bronze_load(loads.LoadRun(store), raw))
    second = dict(loads.bronze_load(loads.LoadRun(store), raw))
    assert first == second
    for name, df in raw.by_name().items():
        assert first[name] == df.count()
        assert _rows(store.table("bronze", name)) == _rows(df)


def test_failed_load_keeps_previous_contents(spark, store, small_dir):
    raw = RawTables.from_folder(spark, small_dir)
    loads.bronze_load(loads.LoadRun(store), raw)
    before = _rows(store.table("bronze", "erp_loc_a101"))
    broken = raw.erp_loc_a101.withColumn("cntry", F.raise_error(F.lit("made-up failure for the test")))
    bad_raw = RawTables(**{**raw.by_name(), "erp_loc_a101": broken})
    run = loads.LoadRun(store)
    with pytest.raises(Exception):
        loads.bronze_load(run, bad_raw)
    assert _rows(store.table("bronze", "erp_loc_a101")) == before
    log = store.table("audit", "load_log").where(F.col("run_id") == run.run_id).collect()
    failed = [r for r in log if r["status"] == "failed"]
    assert [r["table_name"] for r in failed] == ["erp_loc_a101"]
    assert failed[0]["rows_written"] is None and "made-up failure" in failed[0]["error_message"]


def test_gold_switches_only_after_all_three_writes(spark, store, small_dir, monkeypatch):
    raw = RawTables.from_folder(spark, small_dir)
    run = loads.LoadRun(store)
    loads.bronze_load(run, raw)
    loads.silver_load(run)
    loads.gold_build(run)
    dims_before = _rows(store.table("gold", "dim_customers"))
    original = TableStore.write_version

    def failing(self, df, layer, table, version, *rest):
        if table == "fact_sales":
            raise RuntimeError("made-up failure for the test")
        return original(self, df, layer, table, version, *rest)

    monkeypatch.setattr(TableStore, "write_version", failing)
    with pytest.raises(RuntimeError):
        loads.gold_build(loads.LoadRun(store))
    monkeypatch.undo()
    assert _rows(store.table("gold", "dim_customers")) == dims_before


def test_refresh_resumes_after_stop(spark, store, small_dir, monkeypatch):
    raw = RawTables.from_folder(spark, small_dir)
    run = loads.LoadRun(store)

    def stop(*args, **kwargs):
        raise RuntimeError("made-up stop for the test")

    monkeypatch.setattr(loads, "gold_build", stop)
    with pytest.raises(RuntimeError):
        loads.warehouse_refresh(run, raw)
    monkeypatch.undo()
    resumed = loads.LoadRun(store, run.run_id)
    rows = loads.warehouse_refresh(resumed, raw)
    log = store.table("audit", "load_log").where(F.col("run_id") == run.run_id)
    counts = {(r[0], r[1]): r[2] for r in log.groupBy("layer", "table_name").count().collect()}
    assert all(n == 1 for n in counts.values()), counts
    assert len(rows) == 17
    wh = Warehouse(raw)
    assert _rows(store.table("gold", "fact_sales")) == _rows(wh.fact_sales)
    assert _rows(store.table("silver", "silver_customers")) == _rows(wh.silver_customers)


def test_refresh_counts_and_audit_log(spark, small_dir):
    out = {(r[0], r[1]): r[2] for r in jobs.warehouse_refresh(spark, small_dir).collect()}
    raw = RawTables.from_folder(spark, small_dir)
    for name, df in raw.by_name().items():
        assert out[("bronze", name)] == df.count()
    log = jobs.load_audit_log(spark, small_dir).collect()
    assert len({r["run_id"] for r in log}) == 1
    assert all(r["status"] == "succeeded" and r["duration_seconds"] >= 0 and r["error_message"] is None for r in log)


def test_published_fact_joins_customers_without_shuffle(spark, store, small_dir):
    raw = RawTables.from_folder(spark, small_dir)
    run = loads.LoadRun(store)
    loads.bronze_load(run, raw)
    loads.silver_load(run)
    spark.conf.set(loads.GOLD_BUCKETS_CONF, "8")
    try:
        loads.gold_build(run)
    finally:
        spark.conf.unset(loads.GOLD_BUCKETS_CONF)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = store.table("gold", "fact_sales")
        dims = store.table("gold", "dim_customers")
        joined = fact.join(dims, "customer_key").groupBy("customer_key").count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan
        assert joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_refresh_drops_deliveries_and_each_kind_keeps_its_quarantine(spark, small_dir):
    store = TableStore(spark, f"t{uuid.uuid4().hex[:8]}_")
    raw = RawTables.from_folder(spark, small_dir)
    # Made-up delivery: one damaged line of each kind in the same batch.
    lines = spark.createDataFrame(
        [(f"delivery_20250101_0001/{name}.csv", 2, "not a valid line") for name in ("sales_details", "cust_info")],
        "file_name string, line_no long, line string",
    )
    before = raw.crm_sales_details.count()
    loads.sales_delivery_append(store, raw, spark.read.parquet(f"{small_dir}/extract_lines.parquet"))
    loads.sales_delivery_append(store, raw, lines)
    loads.customer_delivery_upsert(store, raw, lines)
    for base, kind in (("crm_sales_details", "sales"), ("crm_cust_info", "customers")):
        kept = store.table("bronze", loads.delivery_table(store, base, f"{loads.QUARANTINE}_{kind}"))
        assert kept.where("line = 'not a valid line'").count() == 1
    assert store.table("bronze", "crm_sales_details").count() > before
    loads.bronze_load(loads.LoadRun(store), raw)
    assert store.table("bronze", "crm_sales_details").count() == before


def test_extract_columns_bind_by_position(spark, scratch_dir):
    rows = spark.createDataFrame([("AW1", "US")], "customer string, cid string")
    rows.write.parquet(f"{scratch_dir}/erp_loc_a101.parquet")
    rows.withColumn("more", rows["cid"]).write.parquet(f"{scratch_dir}/wide/erp_loc_a101.parquet")
    assert [tuple(r) for r in read_table(spark, scratch_dir, "erp_loc_a101").select("cid", "cntry").collect()] == [("AW1", "US")]
    with pytest.raises(ValueError):
        read_table(spark, f"{scratch_dir}/wide", "erp_loc_a101")


def test_loads_leave_the_unfinished_files_of_other_runs(spark, store):
    """Made-up files stand for what another run is writing at the same time."""
    tables = [("audit", "load_log"), ("gold", "dim_products__builds")]
    others = [Path(store.folder(*table).removeprefix("file:")) / "_temporary/0/part" for table in tables]
    for other in others:
        other.parent.mkdir(parents=True)
        other.touch()
    for i in range(2):
        store.log(f"run{i}", "gold", "dim_products", "succeeded", 1, 0.0, None)
        store.write_version(spark.range(3), "gold", "dim_products", f"build{i}", shared=True)
    assert all(other.exists() for other in others)
    assert set(store.succeeded("run0")) == set(store.succeeded("run1")) == {("gold", "dim_products")}
    assert store.build("gold", "dim_products", "build0").count() == 3
