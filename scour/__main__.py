"""Run jobs and loads from the command line.

    python -m scour list
    python -m scour run <job> <tables_dir> <output_path> [--show N]
    python -m scour import-csv <files> <schema> <table> <staging>
    python -m scour import-tables <csv_dir> <tables_dir> <quarantine>
    python -m scour snapshot <locations> <history> [--versions DIR] [--every INTERVAL --checkpoint DIR]
    python -m scour weekly <landing> <rounds> <checkpoint> [--csv QUARANTINE] [--base TABLES_DIR --base-time TIME] [--every INTERVAL]

``<job>`` is a function of ``scour.jobs.income``, ``scour.jobs.life``,
``scour.jobs.golf`` or ``scour.jobs.audits`` taking ``(spark, tables_dir)``. The Spark session comes from the
environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from scour.jobs import audits, golf, income, life
from scour.jobs.imports import import_source_tables
from scour.plans.golf import clean_rounds
from scour.sources.csv import ingest_csv
from scour.sources.sinks import append_rows
from scour.sources.tables import Tables
from scour.streaming import arrivals, snapshots


def available_jobs() -> dict:
    jobs = {}
    for module in (income, life, golf, audits):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    available_jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_path)
    if args.show:
        spark.read.parquet(args.output_path).show(args.show, truncate=False)


def import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    schema = spark.createDataFrame([], args.schema).schema
    accepted, rejects = ingest_csv(spark, args.files, schema, args.staging)
    append_rows(accepted, args.table)
    print(f"{accepted.count()} rows added, {rejects.count()} records rejected")


def import_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    import_source_tables(spark, args.csv_dir, args.tables_dir, args.quarantine).show(truncate=False)


def load_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.every:
        snapshots.schedule_snapshots(
            spark, args.locations, args.history, args.checkpoint, args.every, args.versions
        ).awaitTermination()
    else:
        snapshots.load_snapshot(spark.read.parquet(args.locations), args.history, versions_path=args.versions)


def load_weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.base:
        arrivals.stamp_base(clean_rounds(Tables(spark, args.base).golf_rounds), args.rounds, args.base_time)
    if args.csv:
        load = arrivals.run_csv_load(spark, args.landing, args.csv, args.rounds, args.checkpoint, every=args.every)
    else:
        schema = spark.read.parquet(args.landing).schema
        load = arrivals.run_weekly_load(spark, args.landing, schema, args.rounds, args.checkpoint, every=args.every)
    load.awaitTermination()


def read_arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m scour")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, run, summary: str, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=summary)
        added.set_defaults(run=run)
        for argument in positional:
            added.add_argument(argument)
        return added

    command("list", None, "list the jobs")
    run = command("run", run_job, "run a job and write its result", "job", "tables_dir", "output_path")
    run.add_argument("--show", type=int, default=0, help="also print the first N rows")
    command("import-csv", import_csv, "append CSV files to a table", "files", "schema", "table", "staging")
    command("import-tables", import_tables, "replace all source tables by their CSV exports", "csv_dir", "tables_dir", "quarantine")
    snapshot = command("snapshot", load_snapshots, "clean a full copy of the locations into a history", "locations", "history")
    snapshot.add_argument("--every", help="repeat at this interval, e.g. '2 minutes'")
    snapshot.add_argument("--versions", help="also keep the periods in which each location stayed the same in this folder")
    snapshot.add_argument("--checkpoint", help="folder for the state of the repeated load")
    weekly = command("weekly", load_weekly, "add newly landed rounds to the cleaned ones", "landing", "rounds", "checkpoint")
    weekly.add_argument("--csv", metavar="QUARANTINE", help="the landed files are CSV; records that don't parse go to this folder")
    weekly.add_argument("--base", help="folder of tables whose cleaned rounds are stored first")
    weekly.add_argument("--base-time", help="load time of these, before the first arrival, e.g. 2026-01-01T00:00:00Z")
    weekly.add_argument("--every", help="repeat at this interval, e.g. '1 week'; else load what has landed and stop")
    args = parser.parse_args(argv)
    if args.command == "snapshot" and args.every and not args.checkpoint:
        parser.error("--every needs --checkpoint")
    if args.command == "weekly" and args.base and not args.base_time:
        parser.error("--base needs --base-time")
    return args


def main(argv: list[str] | None = None) -> int:
    args = read_arguments(argv)
    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.command == "run" and args.job not in available_jobs():
        print(f"unknown job {args.job!r}; try 'python -m scour list'", file=sys.stderr)
        return 2
    args.run(SparkSession.builder.appName(f"scour-{args.command}").getOrCreate(), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
