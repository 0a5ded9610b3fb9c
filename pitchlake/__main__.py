"""Command line: run one job over a folder of tables.

    python -m pitchlake list
    python -m pitchlake <job> <tables_dir> [--show N] [--output PATH] [--master URL]

``--output`` writes the result as Parquet (overwriting PATH); otherwise the
first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pitchlake.plans import marts, monitoring, ratings, store_jobs, stream_jobs
from pitchlake.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (marts, monitoring, ratings, store_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    jobs[name.removeprefix("run_")] = fn
    return dict(sorted(jobs.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pitchlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
