"""Runnable jobs: each takes a session and the folder holding the raw
extracts (one ``<table>.parquet`` per table) and returns a DataFrame.

These are the entry points a scheduler or the command line calls; they build
a :class:`~starlayer.plans.warehouse.Warehouse` over the folder and return one
table, check or report of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.plans import accounts, countries, deliveries, discovery, drift, estimates, history, identity, loads, mining, quality, recommendations, reports, returning, segments
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BRONZE_TABLES
from starlayer.session import checkpoint_dir
from starlayer.sources import delivery
from starlayer.sources.catalog import TableStore
from starlayer.sources.raw import RawTables, read_table
from starlayer.streaming import jobs as streams
from starlayer.streaming.sinks import StreamPaths, table_path


def open_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, source_dir)


# silver tables
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).silver_customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).silver_products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).silver_sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).silver_demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).silver_locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).silver_categories


# gold tables
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).fact_sales


def sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).sales_star


# reports
def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_country_category(open_warehouse(spark, source_dir).attribute_star)


# bronze profiles
def bronze_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bronze_row_counts(open_warehouse(spark, source_dir))


def bronze_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bronze_conformance(open_warehouse(spark, source_dir))


# silver checks
def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_violations(open_warehouse(spark, source_dir))


def whitespace_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.whitespace_violations(open_warehouse(spark, source_dir))


def cost_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cost_violations(open_warehouse(spark, source_dir))


def date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_order_violations(open_warehouse(spark, source_dir))


def raw_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_date_violations(open_warehouse(spark, source_dir))


def measure_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.measure_violations(open_warehouse(spark, source_dir))


def birthdate_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.birthdate_violations(open_warehouse(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_references(open_warehouse(spark, source_dir))


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_quality_report(open_warehouse(spark, source_dir))


# gold checks
def join_fanout_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.join_fanout_keys(open_warehouse(spark, source_dir))


def surrogate_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.surrogate_key_duplicates(open_warehouse(spark, source_dir))


def star_integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.star_integrity_violations(open_warehouse(spark, source_dir))


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.gold_quality_report(open_warehouse(spark, source_dir))


# profiles, audits and lookups
def column_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_domains(open_warehouse(spark, source_dir))


def customer_gender_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_gender_pairs(open_warehouse(spark, source_dir))


def leftover_prefix_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.leftover_prefix_keys(open_warehouse(spark, source_dir))


def ordered_quality_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ordered_quality_listings(open_warehouse(spark, source_dir))


def code_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.code_mapping_audit(open_warehouse(spark, source_dir))


def measure_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.measure_repair_audit(open_warehouse(spark, source_dir))


def superseded_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.superseded_customers(open_warehouse(spark, source_dir))


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_cost_changes(open_warehouse(spark, source_dir))


def customer_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill-down into every customer id that has more than one raw record."""
    wh = open_warehouse(spark, source_dir)
    return quality.customer_lookup(wh, quality.duplicated_customer_ids(wh))


def sold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sold_products(open_warehouse(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unsold_products(open_warehouse(spark, source_dir))


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_sales_customers(open_warehouse(spark, source_dir))


def orphan_sales_customers_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_sales_customers(open_warehouse(spark, source_dir), null_aware=True)


# sales reports
def sales_rollup_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_rollup_country_category(open_warehouse(spark, source_dir).attribute_star)


def category_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share_by_country(open_warehouse(spark, source_dir).attribute_star)


def sales_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category_year(open_warehouse(spark, source_dir).attribute_star)


def product_line_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_line_yoy(open_warehouse(spark, source_dir).attribute_star)


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_weekday(open_warehouse(spark, source_dir).attribute_star)


def sales_by_gender_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    return reports.sales_by_gender_marital_from_lines(wh.product_lines, wh.dim_customers)


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    return reports.sales_by_age_band_from_lines(wh.product_lines, wh.dim_customers, wh.as_of)


def sales_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_monthly_report(open_warehouse(spark, source_dir).fact_sales)


def ship_delay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ship_delay_by_month(open_warehouse(spark, source_dir).attribute_star)


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_shipments(open_warehouse(spark, source_dir).fact_sales)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_totals(open_warehouse(spark, source_dir).fact_sales)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.basket_size_distribution(reports.order_totals(open_warehouse(spark, source_dir).fact_sales))


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    return reports.customer_report_from_lines(wh.product_lines, wh.dim_customers, wh.as_of)


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_report(open_warehouse(spark, source_dir).analysis_star)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_category(product_report(spark, source_dir))


def top_customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_per_country(customer_report(spark, source_dir))


def repeat_purchase_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate_by_country(customer_report(spark, source_dir))


def customer_pareto_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_pareto_share(customer_report(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_rfm_scores(customer_report(spark, source_dir))


def _customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    return reports.customer_months_from_lines(wh.product_lines, wh.dim_customers)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(None, _customer_months(spark, source_dir))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_vs_returning_monthly(None, _customer_months(spark, source_dir))


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    return reports.sales_by_product_version(wh.silver_sales, wh.silver_products)


# estimates
def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_monthly(open_warehouse(spark, source_dir).silver_sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    return estimates.approx_order_value_quantiles_from_lines(wh.product_lines, wh.dim_customers)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_products(open_warehouse(spark, source_dir).raw.crm_sales_details)


def approx_ship_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_ship_delay_percentiles(open_warehouse(spark, source_dir).attribute_star)


def sampled_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.sampled_sales_by_category(open_warehouse(spark, source_dir).attribute_star)


# basket analysis
def _order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order, product key) of every fact line. The customer join can only
    repeat lines, never change an order's product set, so it is skipped."""
    lines = open_warehouse(spark, source_dir).product_lines
    return lines.select(F.col("sls_ord_num").alias("order_number"), "product_key")


def product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return mining.product_pairs_in_orders(_order_products(spark, source_dir))


def product_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return mining.product_association_rules(_order_products(spark, source_dir))


# deliveries of CSV text
def _parsed_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.parse_lines(read_table(spark, source_dir, "extract_lines"))


def extract_sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.typed_rows(_parsed_delivery(spark, source_dir), "sales")


def extract_customer_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.typed_rows(_parsed_delivery(spark, source_dir), "customers")


def extract_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.quarantine(_parsed_delivery(spark, source_dir))


# loads into the session catalog
def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_source(spark, source_dir)


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables.from_folder(spark, source_dir)


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    run = loads.LoadRun(_store(spark, source_dir))
    return spark.createDataFrame(loads.bronze_load(run, _raw(spark, source_dir)), loads.RESULT_SCHEMA)


def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    run = loads.LoadRun(_store(spark, source_dir))
    loads.bronze_load(run, _raw(spark, source_dir))
    return spark.createDataFrame(loads.silver_load(run), loads.RESULT_SCHEMA)


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    run = loads.LoadRun(_store(spark, source_dir))
    loads.bronze_load(run, _raw(spark, source_dir))
    loads.silver_load(run)
    return spark.createDataFrame(loads.gold_build(run), loads.RESULT_SCHEMA)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    run = loads.LoadRun(_store(spark, source_dir))
    rows = loads.warehouse_refresh(run, _raw(spark, source_dir))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint")


def load_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    loads.warehouse_refresh(loads.LoadRun(store), _raw(spark, source_dir))
    return loads.load_audit_log(store)


def sales_delivery_append(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_table(spark, source_dir, "extract_lines")
    return loads.sales_delivery_append(_store(spark, source_dir), _raw(spark, source_dir), lines)


def customer_delivery_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_table(spark, source_dir, "extract_lines")
    return loads.customer_delivery_upsert(_store(spark, source_dir), _raw(spark, source_dir), lines)


def gold_publish_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which gold build each run published: a full refresh, then one run per
    delivery batch. It has a warehouse of its own, which later runs continue."""
    store = TableStore.for_source(spark, f"{source_dir.rstrip('/')}/published")
    return loads.publish_deliveries(store, _raw(spark, source_dir), read_table(spark, source_dir, "delivery_series"))


def stable_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    series = read_table(spark, source_dir, "delivery_series")
    return deliveries.stable_customer_keys(_store(spark, source_dir), _raw(spark, source_dir).crm_cust_info, series)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    series = read_table(spark, source_dir, "delivery_series")
    return history.customer_history(_store(spark, source_dir), _raw(spark, source_dir).crm_cust_info, series)


def delivery_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    series = read_table(spark, source_dir, "delivery_series")
    return deliveries.delivery_restatements(_raw(spark, source_dir).crm_sales_details, series)


# streaming: each run streams the folder's table in a fresh checkpoint
def streaming_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "silver-sales")
    streams.silver_sales_stream(spark, table_path(source_dir, "crm_sales_details"), paths)
    return streams.silver_sales_result(spark, paths)


def streaming_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "monthly-sales")
    streams.monthly_sales_stream(spark, table_path(source_dir, "crm_sales_details"), paths)
    return streams.monthly_sales_result(spark, paths)


def streaming_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "sales-dedup")
    streams.sales_dedup_stream(spark, table_path(source_dir, "crm_sales_details"), paths)
    return streams.sales_dedup_result(spark, paths)


def streaming_customer_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "customer-latest")
    streams.customer_latest_stream(spark, table_path(source_dir, "crm_cust_info"), paths)
    return streams.customer_latest_result(spark, paths)


def streaming_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "orphan-sales")
    streams.orphan_sales_stream(
        spark,
        table_path(source_dir, "crm_sales_details"),
        read_table(spark, source_dir, "crm_prd_info"),
        read_table(spark, source_dir, "crm_cust_info"),
        paths,
    )
    return streams.orphan_sales_result(spark, paths)


def streaming_delivery_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "delivery-ingest")
    streams.delivery_ingest_stream(spark, table_path(source_dir, "extract_lines"), paths)
    return streams.delivery_ingest_result(spark, paths)


# customer identity
def customer_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.customer_identity_links(_raw(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.customer_segments(customer_report(spark, source_dir))[0]


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.monthly_sales_forecast(open_warehouse(spark, source_dir).attribute_star)


def customer_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.customer_duplicate_candidates(open_warehouse(spark, source_dir).customer_rows)


# Purchases before this day are learnt from; later ones are left to judge the result.
LEARN_UNTIL = dt.date(2024, 7, 1)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommendations.recommend_products(open_warehouse(spark, source_dir).fact_sales, LEARN_UNTIL)


def customer_return_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    return returning.customer_return_scores(wh.silver_sales, wh.silver_customers, LEARN_UNTIL)


def web_account_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return accounts.web_account_customers(read_table(spark, source_dir, "web_signups"), open_warehouse(spark, source_dir).customer_rows)


# discovery and repair
def column_references(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = open_warehouse(spark, source_dir).silver_tables()
    return discovery.column_references({name: df.drop("dwh_create_date") for name, df in tables.items()})


def key_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    raw = _raw(spark, source_dir)
    return discovery.key_candidates({name: getattr(raw, name) for name in BRONZE_TABLES})


def country_name_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    branches = read_table(spark, source_dir, "branch_customers")
    return countries.country_name_repairs(_raw(spark, source_dir).erp_loc_a101, read_table(spark, source_dir, "web_signups"), branches)


def delivery_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    series = read_table(spark, source_dir, "delivery_series")
    return drift.delivery_drift(_store(spark, source_dir), _raw(spark, source_dir).crm_sales_details, series)
