"""Run one job from the command line (also under ``spark-submit``).

    python -m fareline monthly_ticket_summary /data/bookings --output /warehouse/monthly_summary
    python -m fareline --list

Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fareline.jobs import checks, models, reports, runs, streams, tables
from fareline.session import build_session

JOB_MODULES = (models, checks, reports, tables, streams, runs)


def available_jobs() -> dict:
    """Every public ``job(spark, folder)`` function of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(value) or value.__module__ != module.__name__:
                continue
            if list(inspect.signature(value).parameters) == ["spark", "folder"]:
                jobs[name] = value
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareline", description="Run a fareline job over a folder of booking tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
