"""Series of delivery batches: published gold builds, customer keys and restated
months. The delivered lines are made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from starlayer.plans import deliveries, loads
from starlayer.sources.catalog import TableStore
from starlayer.sources.raw import RawTables, read_table

LINES = "file_name string, line_no long, line string"


def sale(order, day, amount):
    return f"{order},TE-1,20001,{day},{day},{day},{amount},1,{amount}\r"


def customer(cust_id):
    return f"{cust_id},AW{cust_id:08},Ann,Lee,S,F,2025-01-05\r"


def delivered(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(["header\r", *lines], 1)]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture()
def store(spark):
    return TableStore(spark, f"d{uuid.uuid4().hex[:8]}_")


def test_restated_months(spark):
    schema = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    sales = spark.createDataFrame([("A", "P", 1, d, d, d, 10, 1, 10) for d in (20241201, 20241215, 0)], schema)
    series = delivered(
        spark,
        {
            "d2/1_sales_details.csv": [sale("X", 20241220, 5), sale("X", 20250103, 7), "broken\r"],
            "d1/1_sales_details.csv": [sale("Y", 20241231, 3)],
            "d1/2_sales_details.csv": [sale("Y", 20241231, 3), sale("Z", 0, 4)],
        },
    )
    found = {(r.batch, str(r.month)): tuple(r)[2:] for r in deliveries.delivery_restatements(sales, series).collect()}
    assert found == {
        ("d1", "2024-12-01"): (2, 6, 20, True),
        ("d1", "None"): (1, 4, 10, True),
        ("d2", "2024-12-01"): (1, 5, 26, True),
        ("d2", "2025-01-01"): (1, 7, 0, False),
    }


def test_customer_keys_never_change(spark, store, monkeypatch):
    customers = spark.createDataFrame([(30,), (10,), (30,), (None,)], "cust_id long")
    first = delivered(spark, {"b1/1_cust_info.csv": [customer(20), customer(10), customer(5)]})
    both = first.unionByName(delivered(spark, {"b2/1_cust_info.csv": [customer(7), customer(20), "x\r"], "b3/1_cust_info.csv": [customer(1)]}))
    keys = lambda df: {r.cust_id: (r.customer_key, r.first_batch) for r in df.collect()}
    before = keys(deliveries.stable_customer_keys(store, customers, first))
    assert before == {10: (1, None), 30: (2, None), 5: (3, "b1"), 20: (4, "b1")}
    original = TableStore.write_batches

    def stop(self, df, layer, table, column):
        if df.where("batch = 'b3'").count():
            raise RuntimeError("made-up stop for the test")
        return original(self, df, layer, table, column)

    monkeypatch.setattr(TableStore, "write_batches", stop)
    with pytest.raises(RuntimeError):
        deliveries.stable_customer_keys(store, customers, both)
    monkeypatch.undo()
    for _ in range(2):
        assert keys(deliveries.stable_customer_keys(store, customers, both)) == before | {7: (5, "b2"), 1: (6, "b3")}


def test_each_delivery_publishes_one_build(spark, store, small_dir, monkeypatch):
    raw = RawTables.from_folder(spark, small_dir)
    known = {r[0] for r in raw.crm_cust_info.select("cust_id").distinct().collect()}
    new = max(k for k in known if k) + 1
    series = delivered(spark, {"b1/1_cust_info.csv": [customer(new)], "b1/1_sales_details.csv": [sale("NEW", 20250102, 9), "x\r"], "b2/1_cust_info.csv": ["x\r"]})
    original = TableStore.write_version
    seen = []

    def watched(self, df, layer, table, version, *rest):
        if layer == "gold" and store.exists("gold", "fact_sales"):
            # Between two steps of a build all three names still show the one before.
            seen.append(tuple(store.table("gold", t).count() for t in loads.GOLD_ROWS))
            if table == "fact_sales" and len(seen) == 3:
                raise RuntimeError("made-up stop for the test")
        return original(self, df, layer, table, version, *rest)

    monkeypatch.setattr(TableStore, "write_version", watched)
    with pytest.raises(RuntimeError):
        loads.publish_deliveries(store, raw, series)
    history = loads.publish_deliveries(store, raw, series).orderBy("run_number").collect()
    assert [(r.run_number, r.batch, r.is_current) for r in history] == [(1, None, False), (2, "b1", False), (3, "b2", True)]
    assert [r.previous_build_id for r in history] == [None, history[0].build_id, history[1].build_id]
    rows = [(r.customer_rows, r.product_rows, r.sales_rows) for r in history]
    assert rows[1][0] == rows[0][0] + 1 and rows[1][2] == rows[0][2] + 1 and rows[2] == rows[1]
    assert seen == [rows[0]] * 6 + [rows[1]] * 3
    assert store.table("gold", "fact_sales").where("order_number = 'NEW' and customer_key is not null").count() == 1
    failed = store.table("audit", "load_log").where("status = 'failed'").collect()
    assert sorted(r.table_name for r in failed) == ["dim_customers", "dim_products", "fact_sales"]
    assert loads.publish_deliveries(store, raw, series).count() == 3


def test_a_later_session_goes_on_where_a_run_stopped(spark, small_dir):
    store = TableStore(spark, f"d{uuid.uuid4().hex[:8]}_")
    raw = RawTables.from_folder(spark, small_dir)
    run = loads.LoadRun(store)
    loads.bronze_load(run, raw)
    loads.silver_load(run)
    loads.gold_build(run)
    contents = {t: store.table("gold", t).count() for t in loads.GOLD_ROWS}
    # A catalog that has forgotten every table, as in a new process; their files stay.
    for layer in ("audit", "bronze", "silver", "gold"):
        for table in spark.catalog.listTables(store.namespace(layer)):
            kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {store.name(layer, table.name)}")
    resumed = loads.LoadRun(store, run.run_id)
    assert len(loads.warehouse_refresh(resumed, raw)) == 17
    assert {t: store.table("gold", t).count() for t in loads.GOLD_ROWS} == contents
    log = store.table("audit", "load_log").where(F.col("run_id") == run.run_id)
    assert log.groupBy("layer", "table_name").count().where("count > 1").isEmpty()
