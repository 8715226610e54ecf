"""Command line: list the analyses or run one.

    python -m tidewater list
    python -m tidewater run ad_clicks_by_province --base-dir /data/events \\
        --out /data/results/ad_clicks --format parquet
    python -m tidewater run page_views --base-dir /data/events --show 20
    python -m tidewater run sensor_running_total --base-dir /data/events --explain
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["traffic", "marketing", "ads", "sensors", "sensor_tables", "logins", "orders", "files",
                "topics", "custom", "shop_log", "sensor_levels", "visits"]


def catalog() -> dict:
    """Every analysis: the functions each plan module exports, all taking
    ``(spark, base_dir)``."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tidewater.plans.{name}")
        for attr in module.__all__:
            found[attr] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run an analysis; returns the exit code."""
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--base-dir", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--explain", action="store_true", help="print the physical plan")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    analyses = catalog()
    if args.command == "list":
        for name, fn in sorted(analyses.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.name not in analyses:
        print(f"unknown analysis {args.name!r}; see 'list'", file=sys.stderr)
        return 2
    from tidewater.session import build_session
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = analyses[args.name](spark, args.base_dir)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
