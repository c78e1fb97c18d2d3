"""Command-line interface to refresh a warehouse from an export, query it, or run a job on a data directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomledger.jobs import JOBS
from roomledger.plans.loading import ExportRejected
from roomledger.plans.refresh import full_refresh, strict_refresh
from roomledger.session import start_session
from roomledger.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the whole result; by default a preview is shown",
    )
    output_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json"],
        help="of --output",
    )
    output_parser.add_argument(
        "--preview", type=int, default=40, metavar="ROWS", help="the rows to show"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    common_parser.add_argument(
        "--name", default="estate", help="the prefix of the warehouse's namespaces"
    )
    common_parser.add_argument(
        "--sql", help="a query over the warehouse, whose result replaces the job's"
    )

    parser = argparse.ArgumentParser(prog="roomledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that can be run")

    refresh = commands.add_parser(
        "refresh", parents=[common_parser], help="load an export and rebuild the marts"
    )
    refresh.add_argument(
        "export",
        help="the folder with properties.jsonl, rooms.jsonl and tenancies.jsonl",
    )
    refresh.add_argument(
        "--warehouse", required=True, help="the folder in which tables are stored"
    )
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict", action="store_true", help="also reject unreadable dates"
    )
    mode_group.add_argument(
        "--new-keys",
        action="store_true",
        help="give every new key a column in its raw table",
    )

    query = commands.add_parser(
        "query",
        parents=[output_parser],
        help="query a stored warehouse without rebuilding it",
    )
    query.add_argument(
        "sql", help="such as 'SELECT * FROM estate_marts.fm_occupancy_rate'"
    )
    query.add_argument(
        "--warehouse", required=True, help="the folder in which tables are stored"
    )

    unused = commands.add_parser(
        "unused", help="list the folders of replaced and rejected data"
    )
    unused.add_argument(
        "--warehouse", required=True, help="the folder in which tables are stored"
    )

    run = commands.add_parser(
        "run", parents=[common_parser], help="run one job over a data folder"
    )
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'roomledger jobs'"
    )
    run.add_argument(
        "data_dir", help="the folder of raw tables, update logs and archived exports"
    )
    run.add_argument(
        "--warehouse",
        help="the folder in which the job keeps its tables, if it stores any",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "query":
        return Warehouse.open(spark, args.warehouse).spark.sql(args.sql)
    warehouse_kwargs = (
        {"warehouse": Warehouse(spark, args.name, args.warehouse)}
        if args.warehouse
        else {}
    )
    if args.command == "refresh" and args.strict:
        result = strict_refresh(export=args.export, **warehouse_kwargs)
    elif args.command == "refresh":
        result = full_refresh(
            export=args.export, new_keys=args.new_keys, **warehouse_kwargs
        )
    else:
        result = JOBS[args.job](spark, args.data_dir, **warehouse_kwargs)
    return spark.sql(args.sql) if args.sql else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if an export was rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "unused":
        warehouse = Warehouse(start_session(), None, args.warehouse)
        for relation in warehouse.published():
            for folder in warehouse.unused_folders(relation):
                print(folder)
        return 0
    if args.command == "run" and args.warehouse:
        if "warehouse" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(
                f"{args.job} stores no tables; use --output to keep its result"
            )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = _run_job(start_session(), args)
    except ExportRejected as exc:
        print(exc, file=sys.stderr)
        return 1
    if args.output:
        result.write.save(args.output, args.format, header=True)
    else:
        result.show(args.preview, truncate=40)
    return 0
