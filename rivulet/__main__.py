"""Command line: ``python -m rivulet list`` and ``python -m rivulet run JOB BASE_DIR``.

``run`` executes a job over the tables in BASE_DIR and either writes its result (``--out``,
in ``--format``) or prints ``--show`` rows. Stream jobs need ``spark.checkpoint.dir``. The
session comes from the environment (``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rivulet.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding one Parquet table per name")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36} {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"rivulet {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
