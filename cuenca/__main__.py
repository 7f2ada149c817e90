"""Command line: run one job over a folder of raw tables.

    python -m cuenca list
    python -m cuenca run top_airlines /data/raw [--show 20] [--out /data/results/top_airlines]
        [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cuenca.jobs import aviation, ecommerce, rentals, streams, warehouse
from cuenca.session import build_session

JOB_MODULES = (warehouse, aviation, rentals, ecommerce, streams)
HELPERS = {"raw_flights", "raw_airports", "flights", "airports", "raw_listings", "raw_states", "rentals", "hits"}


def available_jobs() -> dict:
    """Public ``job(spark, data_dir)`` functions of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                jobs.setdefault(name, fn)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cuenca", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None, help="Spark master; omit to use the cluster's")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'python -m cuenca list'")
    spark = build_session(args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
