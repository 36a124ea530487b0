"""Helpers that compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from starlayer.schemas import BRONZE


def duckdb_rows(folder: str, sql: str, extra_tables: dict[str, str] | None = None):
    con = duckdb.connect()
    for name in list(BRONZE) + ["extract_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, path in (extra_tables or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, expected_cols, expected_rows, drop=(), rel=1e-9):
    cols = [c for c in spark_df.columns if c not in drop]
    got = normalized([tuple(r) for r in spark_df.select(*cols).collect()])
    assert cols == [c for c in expected_cols if c not in drop], (cols, expected_cols)
    keep = [i for i, c in enumerate(expected_cols) if c not in drop]
    want = normalized([tuple(r[i] for i in keep) for r in expected_rows])
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
