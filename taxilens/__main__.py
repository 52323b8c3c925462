"""Command line: run a refresh, a checked run, a streaming refresh, an output audit or an input check.

    python -m taxilens run --trips <path> --zones <path> --output <folder> --expected <manifest.parquet> --listing <listing.parquet>
    python -m taxilens refresh --trips <path> --zones <zone_lookup.csv> --output <folder>
    python -m taxilens stream --trips <landing folder> --zones <path> --output <folder> --checkpoints <folder>
    python -m taxilens audit --output <folder>
    python -m taxilens check-inputs --expected <manifest.parquet> --listing <listing.parquet> [--needed trips zones]

Global options come first: ``--master`` (default: the configured master, else ``local[*]``) and
any number of ``--conf key=value``. The same module runs under ``spark-submit taxilens/__main__.py``.
Every command exits with status 0 only when its work succeeded; any failure prints the error and
exits with status 1, so a scheduler sees it and can retry.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="taxilens", description="Trip-record refresh and checks on Spark.")
    p.add_argument("--master", default=None, help="Spark master URL")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="a Spark setting")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="full refresh: detail and three reports")
    r.add_argument("--trips", required=True, help="trip Parquet file, folder or glob")
    r.add_argument("--zones", required=True, help="zone CSV file (.csv) or Parquet data")
    r.add_argument("--output", required=True, help="output folder; its four datasets are replaced")
    r.add_argument("--by-date", action="store_true", help="lay the detail out in one folder per pickup date")

    k = sub.add_parser("run", help="check the inputs, refresh, audit and summarise the outputs, show the reports")
    k.add_argument("--trips", required=True)
    k.add_argument("--zones", required=True)
    k.add_argument("--output", required=True)
    k.add_argument("--expected", required=True, help="manifest table (dataset, path_prefix, required)")
    k.add_argument("--listing", required=True, help="file listing table (path, modificationTime, length)")

    s = sub.add_parser("stream", help="incremental refresh over a landing folder")
    s.add_argument("--trips", required=True, help="landing folder of trip Parquet files")
    s.add_argument("--zones", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoints", required=True, help="checkpoint folder on shared storage")
    s.add_argument("--every", default=None, help='keep running with this trigger interval, e.g. "10 minutes"')
    s.add_argument("--max-files", type=int, default=None, help="bound each micro-batch to this many files")

    a = sub.add_parser("audit", help="read the four datasets back and check their coverage")
    a.add_argument("--output", required=True)

    c = sub.add_parser("check-inputs", help="list manifest entries without a usable file")
    c.add_argument("--expected", required=True, help="manifest table (dataset, path_prefix, required)")
    c.add_argument("--listing", required=True, help="file listing table (path, modificationTime, length)")
    c.add_argument("--needed", nargs="*", default=None, help="only these datasets stop the check")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    from taxilens.operators import audit as A
    from taxilens.plans import checks
    from taxilens.plans import refresh as RF

    def rows(df) -> list[dict]:
        return [r.asDict() for r in df.collect()]

    if args.command == "run":
        done = checks.checked_run(spark, args.trips, args.zones, args.output, spark.read.parquet(args.expected), spark.read.parquet(args.listing), inputs_needed=checks.REFRESH_INPUTS)
        reports = {name: rows(report) for name, report in done.reports.items()}
        return {"missing": [r.asDict() for r in done.missing], "counts": done.counts, "audit": rows(done.audit), "files": rows(done.summary), "reports": reports}
    if args.command == "refresh":
        with checks.run_lock(spark, args.output):
            result = RF.full_refresh(spark, args.trips, args.zones, args.output, partition_by_date=args.by_date)
            RF.require_complete_outputs(RF.audit_outputs(spark, args.output))
        return {"counts": result.counts, "paths": result.paths}
    if args.command == "stream":
        from taxilens.streaming import refresh as SR

        zones = RF.read_zones(spark, args.zones)
        with checks.run_lock(spark, args.output):
            run_ = SR.start_incremental_refresh(
                spark, args.trips, zones, args.output, args.checkpoints, processing_time=args.every, max_files_per_trigger=args.max_files
            )
            run_.await_termination()
        return {"paths": run_.paths}
    if args.command == "audit":
        rows = RF.require_complete_outputs(RF.audit_outputs(spark, args.output))
        return {"audit": [r.asDict() for r in rows]}
    missing = A.missing_inputs(spark.read.parquet(args.expected), spark.read.parquet(args.listing))
    A.require_inputs(missing, tuple(args.needed) if args.needed else None)
    return {"missing": [r.asDict() for r in missing.collect()]}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"taxilens-{args.command}")
    if args.master or not SparkConf().contains("spark.master"):
        builder = builder.master(args.master or "local[*]")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        print(json.dumps(run(args, spark), default=str))
        return 0
    except Exception as err:
        print(f"taxilens {args.command} failed: {type(err).__name__}: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
