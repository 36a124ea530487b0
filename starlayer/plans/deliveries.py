"""What a series of delivery batches changes: customer keys that stay, and
monthly sales that were reported before.

Batches are the folders of the delivered files, in ascending order of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.keys import surrogate_keys
from starlayer.plans.silver import clean_sales_lines
from starlayer.sources import delivery
from starlayer.sources.catalog import TableStore

KEY_LAYER, KEY_TABLE = "gold", "customer_key_registry"
# Stands for the raw customer table among the batches of the registry.
FIRST_LOAD = "first_load"


def extend_customer_keys(store: TableStore, ids: DataFrame, batch: str) -> None:
    """Gives the values of ``cust_id`` that have no key yet the next keys, in
    ascending order. A batch that has been taken in is not read again."""
    new, highest = ids.select("cust_id").where("cust_id is not null").distinct(), 0
    if store.known(KEY_LAYER, KEY_TABLE):
        registry = store.table(KEY_LAYER, KEY_TABLE)
        if not registry.where(F.col("batch") == batch).isEmpty():
            return
        new = new.join(registry, "cust_id", "left_anti")
        highest = registry.agg(F.max("customer_key")).head()[0] or 0
    numbered = surrogate_keys(new, [F.col("cust_id")], "position")
    keys = numbered.select("cust_id", (F.col("position") + highest).alias("customer_key"), F.lit(batch).alias("batch"))
    store.write_batches(keys, KEY_LAYER, KEY_TABLE, "batch")


def stable_customer_keys(store: TableStore, customers: DataFrame, series: DataFrame) -> DataFrame:
    """``(cust_id, customer_key, first_batch)``: gap-free keys that never change
    once given, kept in a table that each delivery batch extends."""
    extend_customer_keys(store, customers, FIRST_LOAD)
    delivered = delivery.typed_rows(delivery.parse_lines(series), "customers").select("cust_id", delivery.batch_of("file_name").alias("batch")).distinct().checkpoint()
    for batch in sorted(r[0] for r in delivered.select("batch").distinct().collect()):
        extend_customer_keys(store, delivered.where(F.col("batch") == batch), batch)
    return store.table(KEY_LAYER, KEY_TABLE).select("cust_id", "customer_key", F.nullif("batch", F.lit(FIRST_LOAD)).alias("first_batch"))


def delivery_restatements(sales: DataFrame, series: DataFrame) -> DataFrame:
    """One row per batch and month of its sales lines: the lines and sales it adds,
    the month's sales before it, and whether the month had lines before.

    Lines are first added up per batch and month, so what is carried from batch
    to batch is one row per month.
    """

    month = F.trunc("sls_order_dt", "month").alias("month")
    totals = [F.count(F.lit(1)).alias("lines_added"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales_added")]
    delivered = delivery.typed_rows(delivery.parse_lines(series), "sales").withColumn("batch", delivery.batch_of("file_name"))
    first = clean_sales_lines(sales).groupBy(month).agg(*totals).withColumn("batch", F.lit(None).cast("string"))
    later = clean_sales_lines(delivered, "batch").groupBy("batch", month).agg(*totals)
    earlier = Window.partitionBy("month").orderBy(F.col("batch").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    carried = first.unionByName(later).select(
        "batch",
        "month",
        "lines_added",
        "sales_added",
        F.coalesce(F.sum("sales_added").over(earlier), F.lit(0)).alias("sales_before"),
        F.coalesce(F.sum("lines_added").over(earlier) > 0, F.lit(False)).alias("restated"),
    )
    return carried.where("batch is not null")
