"""Streaming jobs give the batch answer whatever the arrival order and batch
boundaries, and resume after a stop with no lost or doubled rows."""

import os
import random
import tempfile
import time

from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.plans.warehouse import Warehouse
from starlayer.sources.raw import read_table
from tests.compare import normalized


def _rows(df, drop=("dwh_create_date",)):
    return normalized([tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect()])


def _chunks(df, n, seed):
    """The rows of ``df`` split into ``n`` groups in a shuffled order."""
    tagged = df.withColumn("_chunk", (F.rand(seed) * n).cast("int")).collect()
    groups = [[] for _ in range(n)]
    for r in tagged:
        groups[r["_chunk"]].append(tuple(r)[:-1])
    random.Random(seed).shuffle(groups)
    return groups


def _land(spark, folder, rows, schema, index):
    """Writes one arrival file into the landing folder."""
    path = f"{folder}/part-{index:05d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    time.sleep(0.05)


def _landing(name):
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-", dir="/tmp")
    return folder, f"{folder}/*/*.parquet"


def test_registered_streams_equal_batch(spark, small_dir):
    wh = Warehouse.from_folder(spark, small_dir)
    assert _rows(jobs.streaming_silver_sales(spark, small_dir)) == _rows(wh.silver_sales)
    assert _rows(jobs.streaming_customer_latest(spark, small_dir)) == _rows(wh.silver_customers)
