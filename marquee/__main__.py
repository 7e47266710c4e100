"""Command line: run one job over a folder of tables.

    python -m marquee list
    python -m marquee run roas_by_channel /data/warehouse --param as_of=2025-12-20 [--out /data/reports/roas]

Without ``--out`` the first rows are printed; with it the result is written
as a new Parquet folder (an existing folder is refused).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from marquee.session import cluster_session

PLAN_MODULES = [
    "campaign_reports", "usage_reports", "audit_jobs", "pipeline_jobs", "governance_jobs", "search_jobs",
    "catalog_jobs", "ai_jobs", "scalar_families",
]


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"marquee.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not fname.startswith("_") and params[:2] == ["spark", "folder"]:
                found[fname] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--out", help="write the result as a new Parquet folder")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m marquee list`", file=sys.stderr)
        return 2
    params = dict(p.split("=", 1) for p in args.param)
    spark = cluster_session()
    df = registry[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
