"""Command line: ``python -m score_audit list`` or ``python -m score_audit run JOB --tables DIR``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from score_audit.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="score_audit", description="Error analysis of a binary classifier's scores on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding payments.parquet and the other tables")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = SparkSession.builder.appName(f"score_audit {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
