"""Loads: bronze from the raw extracts, silver from bronze, gold from silver,
and the whole refresh, each table logged in the load log.

Every table is written as a new version and published by repointing its
view, so a failed or stopped load leaves the previous contents visible. The
three gold tables are written as one build and switched together. A refresh
given the run id of a stopped run resumes it, in the same session or a later one:
tables the log records as loaded in that run are not written again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.profile import column_profile, union_all
from starlayer.plans import gold, quality, silver
from starlayer.plans.warehouse import DEFAULT_AS_OF, Warehouse
from starlayer.schemas import BRONZE, BRONZE_TABLES, GOLD, SILVER
from starlayer.sources import delivery
from starlayer.sources.catalog import TableStore, new_run_id
from starlayer.sources.extracts import read_csv_extract
from starlayer.sources.raw import RawTables, conform_by_position

BRONZE_LAYER, SILVER_LAYER, GOLD_LAYER = "bronze", "silver", "gold"

# Tables of delivered rows that belong to a bronze table, partitioned by batch.
DELIVERY_TABLES = {"crm_sales_details": "crm_sales_details_deliveries", "crm_cust_info": "crm_cust_info_deliveries"}
BATCH_COLUMN = "batch_id"
BATCH_LOG = "delivery_batches"
QUARANTINE = "delivery_quarantine"

# The gold tables and where a publication holds their row counts.
GOLD_ROWS = {"dim_customers": "customer_rows", "dim_products": "product_rows", "fact_sales": "sales_rows"}

RESULT_SCHEMA = "table_name string, rows_written bigint"


def run_load_ts(run_id: str) -> dt.datetime:
    """The load timestamp of a run, fixed by its id so a resumed run stamps
    the same time."""
    return dt.datetime.strptime(run_id[:14], "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)


class LoadRun:
    """One run's loads against a store: timing, logging and resuming."""

    def __init__(self, store: TableStore, run_id: str | None = None):
        self.store = store
        self.run_id = run_id or new_run_id()
        self.done = store.succeeded(self.run_id)
        self.rows = store.written_rows(self.run_id)

    def load(self, layer: str, table: str, build: Callable[[], DataFrame], publish: bool = True) -> int:
        if (layer, table) in self.done and self.store.known(layer, f"{table}__v{self.run_id}"):
            restore(self.store, layer, table)
            return self.rows[(layer, table)]
        start = time.monotonic()
        try:
            rows = self.store.write_version(build(), layer, table, self.run_id)
            if publish:
                self.publish(layer, table)
        except Exception as exc:
            self.store.log(self.run_id, layer, table, "failed", None, time.monotonic() - start, str(exc))
            raise
        if publish:
            self.record(layer, table, rows, time.monotonic() - start)
        return rows

    def publish(self, layer: str, table: str) -> None:
        publish_version(self.store, layer, table, self.run_id)

    def record(self, layer: str, table: str, rows: int, seconds: float) -> None:
        self.store.log(self.run_id, layer, table, "succeeded", rows, seconds, None)
        self.done.add((layer, table))
        self.rows[(layer, table)] = rows


def publish_version(store: TableStore, layer: str, table: str, version: str) -> None:
    extra = []
    if layer == BRONZE_LAYER and table in DELIVERY_TABLES:
        extra = [_create_delivery_table(store, table, version)]
    store.publish(layer, table, version, extra)


def restore(store: TableStore, layer: str, table: str) -> bool:
    """Whether ``table`` is published. Where this session's catalog has
    forgotten it, its last loaded version is published again."""
    if store.exists(layer, table):
        return True
    version = store.last_version(layer, table)
    if version:
        publish_version(store, layer, table, version)
    return version is not None


def _create_delivery_table(store: TableStore, base: str, version: str) -> str:
    """An empty table for the rows delivered on top of one version of ``base``,
    so that a full refresh starts without them."""
    name = store.name(BRONZE_LAYER, f"{DELIVERY_TABLES[base]}__v{version}")
    schema = T.StructType(list(BRONZE[base].fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
    if not store.known(BRONZE_LAYER, f"{DELIVERY_TABLES[base]}__v{version}"):
        store.write_batches(store.spark.createDataFrame([], schema), BRONZE_LAYER, f"{DELIVERY_TABLES[base]}__v{version}", BATCH_COLUMN)
    return name


def delivery_table(store: TableStore, base: str, table: str | None = None) -> str:
    """The delivery table, quarantine or batch log of the version of ``base``
    that is published."""
    return f"{table or DELIVERY_TABLES[base]}__v{store.version(BRONZE_LAYER, base)}"


def bronze_load(run: LoadRun, raw: RawTables) -> list[tuple[str, int]]:
    """Replaces the six bronze tables with the raw extracts, values unchanged."""
    out = []
    for name in BRONZE_TABLES:
        df = getattr(raw, name)
        out.append((name, run.load(BRONZE_LAYER, name, lambda df=df, name=name: conform_by_position(df, BRONZE[name]))))
    return out


def csv_bronze_load(run: LoadRun, folder: str) -> DataFrame:
    """Replaces the six bronze tables with the CSV extracts ``<table>.csv`` of
    ``folder`` and profiles every loaded column.

    A table whose extract can't be read keeps its previous contents. The others
    are loaded all the same; then the first error is raised.
    """
    rows, errors = {}, []
    for name in BRONZE_TABLES:
        try:
            rows[name] = run.load(BRONZE_LAYER, name, lambda name=name: read_csv_extract(run.store.spark, f"{folder.rstrip('/')}/{name}.csv", BRONZE[name]))
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return union_all([column_profile(run.store.table(BRONZE_LAYER, name), name, n) for name, n in rows.items()])


def bronze_tables(store: TableStore) -> RawTables:
    return RawTables(**{name: store.table(BRONZE_LAYER, name) for name in BRONZE_TABLES})


def silver_load(run: LoadRun, as_of: dt.date = DEFAULT_AS_OF) -> list[tuple[str, int]]:
    """Replaces the six silver tables, each cleaned from its bronze table."""
    wh = Warehouse(bronze_tables(run.store), as_of, run_load_ts(run.run_id))
    return [(name, run.load(SILVER_LAYER, name, lambda df=df: df)) for name, df in wh.silver_tables().items()]


def silver_warehouse(store: TableStore, as_of: dt.date, load_ts: dt.datetime) -> Warehouse:
    """A warehouse whose silver layer is the published silver tables."""
    wh = Warehouse(bronze_tables(store), as_of, load_ts)
    for name in SILVER:
        wh.__dict__[name] = store.table(SILVER_LAYER, name)
    return wh


# Session setting naming the bucket count of the published fact and customer
# dimension; unset means the two are written unbucketed.
GOLD_BUCKETS_CONF = "starlayer.gold.buckets"


def gold_buckets(spark) -> int | None:
    """Bucket count of the published fact and customer dimension, from the
    session setting ``starlayer.gold.buckets`` (a cluster sets it to its
    shuffle partition count); ``None`` when unset."""
    value = spark.conf.get(GOLD_BUCKETS_CONF, None)
    return int(value) if value else None


def gold_build(run: LoadRun, as_of: dt.date = DEFAULT_AS_OF, batch: str | None = None) -> list[tuple[str, int]]:
    """Writes both dimensions, then the fact keyed by exactly those written
    dimensions, and only then switches the three published names together.
    ``batch`` names the delivery that the build takes in, for the record.

    With ``starlayer.gold.buckets`` set when gold is first built, the fact and
    the customer dimension are bucketed by customer key with that bucket count, so
    readers joining or grouping them by customer need no shuffle; the product
    dimension is a catalogue and is broadcast.
    """
    store, build = run.store, f"build_{run.run_id}"
    started = time.monotonic()
    published = store.publications(GOLD_LAYER).where(F.col("build_id") == build).collect()
    if published:
        rows = {t: published[0][c] for t, c in GOLD_ROWS.items()}
        store.publish_build(GOLD_LAYER, list(GOLD_ROWS), build, list(rows.values()))
    else:
        wh = silver_warehouse(store, as_of, run_load_ts(run.run_id))
        rows = {}
        try:
            buckets = gold_buckets(store.spark)
            by_customer = (buckets, "customer_key") if buckets else None
            rows["dim_customers"] = store.write_version(wh.dim_customers, GOLD_LAYER, "dim_customers", build, by_customer, True)
            rows["dim_products"] = store.write_version(wh.dim_products, GOLD_LAYER, "dim_products", build, None, True)
            customers, products = (store.build(GOLD_LAYER, t, build) for t in ("dim_customers", "dim_products"))
            fact = gold.fact_sales(gold.star_rows(wh.silver_sales, products, customers))
            rows["fact_sales"] = store.write_version(fact, GOLD_LAYER, "fact_sales", build, by_customer, True)
            store.publish_build(GOLD_LAYER, list(GOLD_ROWS), build, [rows[t] for t in GOLD_ROWS], batch)
        except Exception as exc:
            for t in GOLD:
                reason = f"written but not published: {exc}" if t in rows else str(exc)
                store.log(run.run_id, GOLD_LAYER, t, "failed", None, time.monotonic() - started, reason)
            raise
    for t in GOLD:
        if (GOLD_LAYER, t) not in run.done:
            run.record(GOLD_LAYER, t, rows[t], time.monotonic() - started)
    return [(t, rows[t]) for t in GOLD]


def published_warehouse(store: TableStore, as_of: dt.date, load_ts: dt.datetime) -> Warehouse:
    """A warehouse over the published silver and gold tables."""
    wh = silver_warehouse(store, as_of, load_ts)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        wh.__dict__[name] = store.table(GOLD_LAYER, name)
    return wh


def quality_reports(run: LoadRun, as_of: dt.date = DEFAULT_AS_OF) -> list[tuple[str, str, int]]:
    wh = published_warehouse(run.store, as_of, run_load_ts(run.run_id))
    return [
        (SILVER_LAYER, "silver_quality_report", run.load(SILVER_LAYER, "silver_quality_report", lambda: quality.silver_quality_report(wh))),
        (GOLD_LAYER, "gold_quality_report", run.load(GOLD_LAYER, "gold_quality_report", lambda: quality.gold_quality_report(wh))),
    ]


def warehouse_refresh(run: LoadRun, raw: RawTables, as_of: dt.date = DEFAULT_AS_OF) -> list[tuple[str, str, int]]:
    """Bronze, silver and gold, then both quality reports, in one run. A
    failure is logged and raised, and later layers do not run."""
    out = [(BRONZE_LAYER, t, n) for t, n in bronze_load(run, raw)]
    out += [(SILVER_LAYER, t, n) for t, n in silver_load(run, as_of)]
    out += [(GOLD_LAYER, t, n) for t, n in gold_build(run, as_of)]
    out += quality_reports(run, as_of)
    return out


def load_audit_log(store: TableStore) -> DataFrame:
    """Log rows of the latest run."""
    store.open_log()
    log = store.table("audit", "load_log")
    latest = log.groupBy("run_id").agg(F.max("logged_at").alias("_last")).orderBy(F.desc("_last")).limit(1)
    return log.join(latest.select("run_id"), "run_id", "left_semi").select(
        "run_id", "layer", "table_name", "status", "rows_written", "duration_seconds", "error_message"
    )


# deliveries
def _loaded_batches(store: TableStore, base: str, kind: str) -> DataFrame:
    log = delivery_table(store, base, BATCH_LOG)
    store.open_appended(BRONZE_LAYER, log, f"{BATCH_COLUMN} string, kind string")
    return store.table(BRONZE_LAYER, log).where(F.col("kind") == kind).select(BATCH_COLUMN)


def append_deliveries(store: TableStore, lines: DataFrame, kind: str) -> None:
    """Writes each not yet loaded batch of delivered ``kind`` rows, and the
    quarantined lines of those batches, then records the batches.

    Batches are written with partition overwrite, so a run stopped between
    writing and recording rewrites the same batch instead of doubling it.
    """
    base = "crm_sales_details" if kind == "sales" else "crm_cust_info"
    parsed = delivery.parse_lines(lines).withColumn(BATCH_COLUMN, delivery.batch_of("file_name"))
    parsed = parsed.join(broadcast_if_small(_loaded_batches(store, base, kind)), BATCH_COLUMN, "left_anti")
    parsed = parsed.where(F.col("kind") == kind).checkpoint(eager=True)
    rows = delivery.typed_rows(parsed, kind).withColumn(BATCH_COLUMN, delivery.batch_of("file_name"))
    store.write_batches(rows.select(*BRONZE[base].fieldNames(), BATCH_COLUMN), BRONZE_LAYER, delivery_table(store, base), BATCH_COLUMN)
    bad = delivery.quarantine(parsed).withColumn(BATCH_COLUMN, delivery.batch_of("file_name"))
    store.write_batches(bad.withColumn("kind", F.lit(kind)), BRONZE_LAYER, delivery_table(store, base, f"{QUARANTINE}_{kind}"), BATCH_COLUMN)
    batches = parsed.select(BATCH_COLUMN).distinct().withColumn("kind", F.lit(kind))
    store.append_rows(batches.select(BATCH_COLUMN, "kind"), BRONZE_LAYER, delivery_table(store, base, BATCH_LOG))


def ensure_bronze(store: TableStore, raw: RawTables, tables: tuple[str, ...]) -> None:
    """Loads the named bronze tables when the store has none yet."""
    missing = [t for t in tables if not restore(store, BRONZE_LAYER, t)]
    if missing:
        run = LoadRun(store)
        for name in missing:
            df = getattr(raw, name)
            run.load(BRONZE_LAYER, name, lambda df=df, name=name: conform_by_position(df, BRONZE[name]))


def sales_delivery_append(store: TableStore, raw: RawTables, lines: DataFrame) -> DataFrame:
    """The bronze sales table after appending every delivered batch once."""
    ensure_bronze(store, raw, ("crm_sales_details",))
    append_deliveries(store, lines, "sales")
    return store.table(BRONZE_LAYER, "crm_sales_details")


def customer_delivery_upsert(store: TableStore, raw: RawTables, lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merges delivered customer records into the clean customer table by
    customer id: ids the delivery touches are chosen again from all their
    raw records, delivered ones included; other ids keep their row."""
    ensure_bronze(store, raw, ("crm_cust_info",))
    if not restore(store, SILVER_LAYER, "silver_customers"):
        run = LoadRun(store)
        run.load(SILVER_LAYER, "silver_customers", lambda: silver.silver_customers(store.table(BRONZE_LAYER, "crm_cust_info"), run_load_ts(run.run_id)))
    append_deliveries(store, lines, "customers")
    delivered = store.table(BRONZE_LAYER, delivery_table(store, "crm_cust_info"))
    touched = delivered.select("cust_id").where(F.col("cust_id").isNotNull()).distinct()
    run = LoadRun(store)
    current = store.table(SILVER_LAYER, "silver_customers")
    records = store.table(BRONZE_LAYER, "crm_cust_info").join(touched, "cust_id", "left_semi")
    updated = silver.silver_customers(records, run_load_ts(run.run_id))
    kept = current.join(touched, "cust_id", "left_anti")
    merged = kept.unionByName(updated)
    run.load(SILVER_LAYER, "silver_customers", lambda: merged)
    return store.table(SILVER_LAYER, "silver_customers").drop("dwh_create_date")


def publish_deliveries(store: TableStore, raw: RawTables, series: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publishes gold from the raw extracts, then anew with each delivery batch of
    ``series`` in the order of their names, and returns all publications.

    A batch's valid lines are added to bronze and the others quarantined. What was
    published before is not repeated, so a stopped series goes on where it ended.
    """
    published = {r["batch"] for r in store.publications(GOLD_LAYER).select("batch").collect()}
    if None not in published or not all(restore(store, BRONZE_LAYER, t) for t in BRONZE_TABLES):
        run = LoadRun(store)
        bronze_load(run, raw)
        silver_load(run, as_of)
        gold_build(run, as_of)
    for batch in sorted(r[0] for r in series.select(delivery.batch_of("file_name")).distinct().collect()):
        if batch not in published:
            lines = series.where(delivery.batch_of("file_name") == batch)
            for kind in delivery.FILE_KINDS:
                append_deliveries(store, lines, kind)
            run = LoadRun(store)
            silver_load(run, as_of)
            gold_build(run, as_of, batch)
    history = store.publications(GOLD_LAYER)
    return history.withColumn("is_current", F.col("run_number") == history.agg(F.max("run_number")).head()[0])
