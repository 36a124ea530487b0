"""Customer history: what was known of each customer, and from when to when.

The history is a stored table with one partition per batch. A batch writes the whole
history of the customers it touches and nothing of the others; readers take each
customer from the version written last. Each period keeps the raw records it was made
of, so a record that arrives late can split it, or merge it with its neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.keys import latest_per_key
from starlayer.plans.silver import CUSTOMER_TIEBREAK, clean_customer_records
from starlayer.schemas import BRONZE
from starlayer.sources import delivery
from starlayer.sources.catalog import TableStore

LAYER, TABLE, QUARANTINE = "silver", "customer_history", "customer_history_quarantine"
# Stands for the raw customer table among the batches.
FIRST_LOAD = "first_load"
RECORD = BRONZE["crm_cust_info"].fieldNames()
ATTRIBUTES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def periods(records: DataFrame) -> DataFrame:
    """Periods of validity from raw customer records.

    One record counts per customer and date, and undated ones only for customers
    without any date. It holds until the day before the next; neighbours that differ
    in nothing but dates are one period.
    """
    chosen = latest_per_key(records.where("cust_id is not null"), ["cust_id", "cst_create_date"], "cst_create_date", CUSTOMER_TIEBREAK)
    customer = Window.partitionBy("cust_id")
    by_date = customer.orderBy("cst_create_date")
    dated = F.max("cst_create_date").over(customer).isNull() | F.col("cst_create_date").isNotNull()
    cleaned = clean_customer_records(chosen.withColumn("record", F.struct(*RECORD)), "record").withColumn("counts", dated).where("counts")
    attributes = F.struct(*ATTRIBUTES)
    changed = ~F.lag(attributes).over(by_date).eqNullSafe(attributes)
    numbered = cleaned.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(by_date))
    merged = numbered.groupBy("cust_id", "period").agg(
        *[F.first(c).alias(c) for c in ATTRIBUTES], F.min("cst_create_date").alias("valid_from"), F.collect_list("record").alias("records")
    )
    following = F.lead("valid_from").over(customer.orderBy("period"))
    return merged.withColumn("valid_to", F.date_sub(following, 1)).withColumn("is_current", F.col("valid_to").isNull()).drop("period")


def stored_periods(store: TableStore) -> DataFrame:
    """Each customer's periods from the batch that touched it last."""
    last = F.max("version").over(Window.partitionBy("cust_id"))
    return store.table(LAYER, TABLE).withColumn("last_version", last).where("version = last_version").drop("last_version")


def add_batch(store: TableStore, records: DataFrame, batch: str) -> None:
    """Brings the stored history up to date with a batch of raw records. A batch
    that has been taken in is not read again."""
    records, version = records.select(*RECORD), 0
    if store.known(LAYER, TABLE):
        table = store.table(LAYER, TABLE)
        if not table.where(F.col("batch") == batch).isEmpty():
            return
        version = (table.agg(F.max("version")).head()[0] or 0) + 1
        touched = records.select("cust_id").distinct()
        stored = stored_periods(store).join(touched, "cust_id", "left_semi").select(F.inline("records"))
        records = records.unionByName(stored)
    rows = periods(records).withColumn("version", F.lit(version)).withColumn("batch", F.lit(batch))
    store.write_batches(rows, LAYER, TABLE, "batch")


def customer_history(store: TableStore, customers: DataFrame, series: DataFrame) -> DataFrame:
    """The history over the raw customer table and all delivery batches. Lines that
    cannot be loaded are kept in a quarantine table."""
    add_batch(store, customers, FIRST_LOAD)
    parsed = delivery.parse_lines(series).where("kind = 'customers'").withColumn("batch", delivery.batch_of("file_name")).checkpoint()
    store.write_batches(delivery.quarantine(parsed).withColumn("batch", delivery.batch_of("file_name")), LAYER, QUARANTINE, "batch")
    for batch in sorted(r[0] for r in parsed.select("batch").distinct().collect()):
        add_batch(store, delivery.typed_rows(parsed.where(F.col("batch") == batch), "customers"), batch)
    return stored_periods(store).select("cust_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current")
