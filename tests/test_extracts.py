"""CSV extracts: quoted commas, quotes and line breaks, also where a file is read
in many ranges. The files are made up for the tests."""

import csv
import random
import uuid
from pathlib import Path

import pytest

from starlayer.plans import loads
from starlayer.schemas import BRONZE
from starlayer.session import checkpoint_dir
from starlayer.sources.catalog import TableStore
from starlayer.sources.extracts import read_csv_extract

SCHEMA = BRONZE["erp_px_cat_g1v2"]


def write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\r\n").writerows([SCHEMA.fieldNames(), *rows])


def test_records_survive_any_file_range(spark, scratch_dir):
    draw = random.Random(3)
    parts = ["a", ",", '"', "\n", "\r\n", " ", "é", '""', "日", "q", "f", ""]
    rows = [[f"{i}", *("".join(draw.choices(parts, k=draw.randrange(5))) for _ in range(3))] for i in range(400)]
    write(f"{scratch_dir}/x.csv", rows)
    expected = sorted([tuple(v or None for v in row) for row in rows], key=repr)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (previous, "300b", "37b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, read_csv_extract(spark, f"{scratch_dir}/x.csv", SCHEMA).collect()), key=repr) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_lines_without_quotes_stay_where_they_are_read(spark, scratch_dir):
    write(f"{scratch_dir}/x.csv", [[str(i), "a", "b", "c"] for i in range(50_000)])
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("part-*"))

    before = stored()
    rows = read_csv_extract(spark, f"{scratch_dir}/x.csv", SCHEMA)
    assert [int(r.id) for r in rows.select("id").collect()] == list(range(50_000))
    assert stored() - before < 50_000


@pytest.mark.parametrize("line", ["a,b,c", "a,b,c,d,e", 'a,b"c"d,c,d', 'a,"b,c,d', ""])
def test_damaged_records_fail_the_read(spark, scratch_dir, line):
    with open(f"{scratch_dir}/x.csv", "w", newline="") as file:
        file.write(f"h,h,h,h\r\na,b,c,d\r\n{line}\r\ne,f,g,h")
    with pytest.raises(Exception, match="unreadable record|never closed"):
        read_csv_extract(spark, f"{scratch_dir}/x.csv", SCHEMA).collect()


def test_a_bad_extract_fails_only_its_table(spark, scratch_dir):
    values = {"string": 'a "b", c', "bigint": "7", "int": "20250101", "double": "2.5", "date": "2025-01-01"}
    for name, schema in BRONZE.items():
        with open(f"{scratch_dir}/{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([schema.fieldNames()] + [[values[f.dataType.simpleString()] for f in schema.fields]] * 2 + [[""] * len(schema.fields)])
    store = TableStore(spark, f"c{uuid.uuid4().hex[:8]}_")
    for _ in range(2):
        profile = loads.csv_bronze_load(loads.LoadRun(store), scratch_dir).collect()
        assert len(profile) == sum(len(s.fields) for s in BRONZE.values())
        assert {tuple(r)[2:] for r in profile} == {(3, 2, 1)}
    with open(f"{scratch_dir}/crm_prd_info.csv", "a") as file:
        file.write("not a number,,,,,,\n")
    write(f"{scratch_dir}/erp_px_cat_g1v2.csv", [])
    with pytest.raises(Exception, match="unreadable record"):
        loads.csv_bronze_load(loads.LoadRun(store), scratch_dir)
    assert store.table("bronze", "crm_prd_info").count() == 3 and store.table("bronze", "erp_px_cat_g1v2").count() == 0
