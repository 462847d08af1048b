"""Command line: run one job over a folder of raw tables.

    python -m bookflow.cli JOB DATA_DIR [--as-of 2026-06-30T00:00:00Z] [--store DIR]
                          [--out PATH] [--show N] [--master local[*]]

The result is written as Parquet to ``--out`` or its first rows are printed. ``model_build``
and ``full_refresh_run`` exit with status 2 when an error-severity check fails.
"""

from __future__ import annotations

import argparse
import sys

from bookflow import jobs
from bookflow.config import AS_OF_CONF, STORE_CONF, local_session
from bookflow.plans.pipeline import ChecksFailed, raise_on_errors

CHECKED_RUNS = ("model_build", "full_refresh_run")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bookflow")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--as-of")
    parser.add_argument("--store")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="*")
    args = parser.parse_args(argv)

    extra = {}
    if args.as_of:
        extra[AS_OF_CONF] = args.as_of
    if args.store:
        extra[STORE_CONF] = args.store
        extra["spark.sql.warehouse.dir"] = f"{args.store.rstrip('/')}/warehouse"
    spark = local_session("bookflow-" + args.job, cores=args.master.strip("local[]") or "*", extra=extra)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job in CHECKED_RUNS:
        try:
            raise_on_errors(result)
        except ChecksFailed as failure:
            print(failure, file=sys.stderr)
            return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
