"""Run one job and store its result.

    python -m tubetally JOB TABLES_DIR OUT_DIR [--master local[8]] [--format parquet]
    spark-submit --py-files tubetally.zip -m tubetally JOB TABLES_DIR OUT_DIR

``JOB`` is any function of :mod:`tubetally.jobs` (``--list`` prints them).
The result is written to ``OUT_DIR`` in the chosen format; nothing is
collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tubetally import jobs
from tubetally.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tubetally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.out_dir) or args.job not in registry:
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(app_name=f"tubetally-{args.job}", master=args.master)
    registry[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
