"""Command-line entry point for the jobs, for ``spark-submit``.

    spark-submit --py-files caselake.zip caselake/plans/cli.py etl --raw s3a://lake/raw \\
        --trusted s3a://lake/trusted/cases --run-ts 2024-01-01T00:00:00

Every job takes its input and output locations and the run's load time as arguments.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


#: Unreadable raw files that are named in a job's output; the others are counted.
NAMED_FILES = 20


def _raw(spark: SparkSession, path: str, fmt: str):
    from caselake.schemas import RAW_CASE_COLUMNS, RAW_CASE_SCHEMA
    from caselake.sources import raw_zone

    if fmt == "json-lines":
        return raw_zone.as_raw_cases(raw_zone.read_raw_json(spark, path, "lines", RAW_CASE_COLUMNS))
    if fmt == "json":
        records, unreadable = raw_zone.read_raw_zone(spark, path, RAW_CASE_COLUMNS)
        print(f"unreadable raw files: {unreadable.count()}")
        for r in unreadable.orderBy("path").take(NAMED_FILES):
            print(f"unreadable raw file: {r['path']} ({r['bytes']} bytes)")
        return raw_zone.as_raw_cases(records)
    return spark.read.schema(RAW_CASE_SCHEMA).parquet(path)


def _jdbc_props(args) -> dict:
    props = {"driver": args.driver} if args.driver else {}
    if args.user:
        props["user"] = args.user
    if args.password_env:
        import os

        props["password"] = os.environ[args.password_env]
    return props


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="caselake")
    p.add_argument("--overwrite", action="store_true",
                   help="replace existing output tables (by default an existing output fails the job)")
    sub = p.add_subparsers(dest="job", required=True)

    def raw_args(sp):
        sp.add_argument("--raw", required=True, help="raw zone folder")
        sp.add_argument("--raw-format", choices=["json", "json-lines", "parquet"], default="json",
                        help="json: any layout, one task per file; json-lines: splittable line reader")
        sp.add_argument("--run-ts", default=None, help="load time, ISO 8601 (default: now)")

    def db_args(sp):
        sp.add_argument("--url", required=True)
        sp.add_argument("--table", required=True)
        sp.add_argument("--driver", default=None)
        sp.add_argument("--user", default=None)
        sp.add_argument("--password-env", default=None, help="environment variable holding the password")
        sp.add_argument("--connections", type=int, default=8)

    sp = sub.add_parser("etl", help="raw zone -> trusted table")
    raw_args(sp)
    sp.add_argument("--trusted", required=True)

    sp = sub.add_parser("etl-db", help="raw zone -> trusted table and database append")
    raw_args(sp)
    db_args(sp)
    sp.add_argument("--trusted", required=True)
    sp.add_argument("--idempotent", action="store_true", help="skip rows already loaded")

    sp = sub.add_parser("combine", help="trusted table + database table -> combined table")
    db_args(sp)
    sp.add_argument("--trusted", required=True)
    sp.add_argument("--combined", required=True)
    sp.add_argument("--slice-column", default=None,
                    help="read the database table in even slices of this column, one per connection")

    sp = sub.add_parser("analyze", help="combined table -> summaries and one-hot table")
    sp.add_argument("--combined", required=True)
    sp.add_argument("--output", required=True)

    sp = sub.add_parser("predict", help="trusted table -> model, AUC, predictions CSV")
    sp.add_argument("--trusted", required=True)
    sp.add_argument("--output", required=True)
    sp.add_argument("--run-ts", default=None)

    sp = sub.add_parser("run", help="the whole run: JSON files -> trusted and combined tables, summaries, predictions")
    db_args(sp)
    sp.add_argument("--raw", required=True, help="raw zone folder of JSON files")
    sp.add_argument("--other-table", required=True, help="database table to combine the trusted cases with")
    sp.add_argument("--other-key", required=True, help="column in whose slices that table is read")
    sp.add_argument("--output", required=True, help="new folder for the run's tables")
    sp.add_argument("--run-ts", default=None)

    sp = sub.add_parser("audit", help="ingest calls + raw zone -> control and error logs")
    sp.add_argument("--attempts", required=True, help="Parquet table of ingest calls")
    sp.add_argument("--raw", required=True)
    sp.add_argument("--logs", required=True)
    sp.add_argument("--run-ts", default=None)

    sp = sub.add_parser("upsert", help="raw batches -> current-state table")
    raw_args(sp)
    sp.add_argument("--state", required=True)
    return p


def main(argv=None) -> dict:
    from caselake.plans import jobs
    from caselake.sources import jdbc, raw_zone

    args = build_parser().parse_args(argv)
    mode = "overwrite" if args.overwrite else "errorifexists"
    spark = SparkSession.builder.appName(f"caselake-{args.job}").getOrCreate()
    if args.job == "etl":
        out = jobs.etl_to_lake(_raw(spark, args.raw, args.raw_format), args.trusted, args.run_ts, mode=mode)
    elif args.job == "etl-db":
        out = jobs.etl_to_lake_and_db(_raw(spark, args.raw, args.raw_format), args.trusted, args.url, args.table,
                                      _jdbc_props(args), args.run_ts, args.connections, args.idempotent, mode)
    elif args.job == "combine":
        source = (spark, args.url, args.table, _jdbc_props(args))
        other = jdbc.read_evenly(*source, args.slice_column, args.connections) if args.slice_column else jdbc.read_jdbc(*source)
        jobs.combine_sources(spark, args.trusted, other, args.combined, mode)
        out = {"combined": args.combined}
    elif args.job == "analyze":
        out = jobs.describe_and_encode(spark, args.combined, args.output, mode)
    elif args.job == "predict":
        out = jobs.predict_outcome(spark, args.trusted, args.output, args.run_ts, mode=mode)
        out.pop("model")
    elif args.job == "run":
        jobs.run_case_workflow(spark, args.raw, args.url, _jdbc_props(args), args.table, args.other_table, args.output,
                               args.other_key, args.run_ts, args.connections)
        out = {r["stage"]: r["rows"] for r in spark.read.parquet(f"{args.output.rstrip('/')}/run_log").collect()}
    elif args.job == "audit":
        jobs.ingest_audit(spark, spark.read.parquet(args.attempts), raw_zone.read_bodies(spark, args.raw),
                          args.logs, args.run_ts)
        out = {"logs": args.logs}
    else:
        state = jobs.upsert_case_state(spark, args.state, _raw(spark, args.raw, args.raw_format))
        out = {"state": args.state, "cases": state.count()}
    print(json.dumps(out, default=str))
    return out


if __name__ == "__main__":
    main()
