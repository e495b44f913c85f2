"""Run one job from the command line and write its result as Parquet.

    python -m ledgerline <job> <tables_dir> <output_path>
    python -m ledgerline --landing <folder> <tables_dir> <output_path>
    python -m ledgerline --list

The second form runs the monthly metric job on the files of a landing folder and
writes the daily table, the run report and the rejected files' problems below the
output path.

The session comes from the environment (spark-submit, or local mode when run
directly); the output path must not exist yet."""

from __future__ import annotations

import argparse
import sys

from ledgerline.plans import measurements, metrics, monthly, raw_history, shipments

PREFIXES = ("shipment_", "metric_", "raw_")


def jobs() -> dict:
    found = {}
    for module in (shipments, metrics, monthly, measurements, raw_history):
        for name in dir(module):
            if name.startswith(PREFIXES) and callable(getattr(module, name)):
                found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--landing", metavar="FOLDER", help="run the monthly metric job on the files of this folder")
    args = parser.parse_args(argv)
    if args.landing:
        tables_dir, output_path = args.job, args.tables_dir
        if not (tables_dir and output_path):
            parser.error("tables_dir and output_path are required")
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("ledgerline-landing").getOrCreate()
        for name, result in zip(("daily", "report", "problems"), monthly.run_landing_folder(spark, args.landing, tables_dir)):
            result.write.mode("errorifexists").parquet(f"{output_path}/{name}")
        return 0
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output_path):
        parser.error("job, tables_dir and output_path are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see --list")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
