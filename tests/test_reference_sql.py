"""Every check and report that has a reference SQL statement returns exactly
its rows, on the regular small tables and on the copy with nulls and repeated
keys. The statements read the clean and dimensional tables that Spark built;
``test_layers.py`` holds those to rows worked out by hand."""

import datetime as dt

import pytest

from starlayer import jobs
from starlayer.plans.reference_sql import LAYER_TABLES, available, layers_read, reference_sql
from starlayer.plans.warehouse import Warehouse
from tests.compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def layers(spark, small_dir, odd_dir, tmp_path_factory):
    """Paths of the layer tables built from each folder."""
    paths = {}
    for folder in (small_dir, odd_dir):
        target = tmp_path_factory.mktemp("layers")
        wh = Warehouse.from_folder(spark, folder, load_ts=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
        for name in LAYER_TABLES:
            getattr(wh, name).write.parquet(f"{target}/{name}")
        paths[folder] = {name: f"{target}/{name}/*.parquet" for name in LAYER_TABLES}
    return paths


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, layers, name, which):
    folder = small_dir if which == "small" else odd_dir
    tables = {t: layers[folder][t] for t in layers_read(name)}
    cols, rows = duckdb_rows(folder, reference_sql(name), tables)
    assert_same_rows(getattr(jobs, name)(spark, folder), cols, rows)
