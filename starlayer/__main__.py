"""Command line: run one job over a folder of raw tables.

    python -m starlayer sales_by_country_category /data/raw --show 20
    python -m starlayer fact_sales /data/raw --output /data/out/fact_sales
    python -m starlayer --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from starlayer import jobs
from starlayer.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starlayer", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")
    spark = build_session(f"starlayer-{args.job}", args.master)
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
