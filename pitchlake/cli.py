"""Command-line interface: load log files, run the job, query the store, or run a built-in query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from pitchlake.catalog import PACKAGES, get_all_queries, get_package_queries
from pitchlake.functions.urls import DEFAULT_SITE, Site
from pitchlake.plans.job import run_job
from pitchlake.plans.run import Run
from pitchlake.plans.summaries import record_failures
from pitchlake.session import build_session
from pitchlake.sources.inputs import Source, read_table, read_tables
from pitchlake.sources.logfiles import load_log_files
from pitchlake.sources.store import MANAGED_TABLES, RUN_METADATA_TABLES, Store
from pitchlake.traffic.captures import CapturedTraffic


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("pitchlake").setLevel(logging.INFO)
    options.command(options)


def _open_store(options: argparse.Namespace) -> Store:
    return Store(
        build_session(options.master), options.store, options.history, options.documents
    )


def _cmd_adopt(options: argparse.Namespace) -> None:
    print(json.dumps({"adopted": _open_store(options).artifacts.adopt_files()}))


def _cmd_load(options: argparse.Namespace) -> None:
    store = _open_store(options)
    captures = read_table(store.spark, options.captures, "captures")
    load_result = load_log_files(
        options.files, captures, store.load_path(uuid.uuid4().hex)
    )
    _output_result(load_result.summary(), options)


def _cmd_run(options: argparse.Namespace) -> None:
    run_options = {
        field.name: getattr(options, field.name, None) for field in fields(Run)
    }
    run = Run(**{name: value for name, value in run_options.items() if value})
    store = _open_store(options)
    captures, bodies = read_tables(
        store.spark, options.captures, "captures", "response_bodies"
    )
    network_log = read_table(
        store.spark, store if options.loaded_log else options.captures, "network_log"
    )
    traffic = CapturedTraffic(captures, network_log, bodies, Site(options.site))
    for report in run_job(store, traffic, run, options.attempts):
        print(json.dumps({"run_id": run.run_id, **asdict(report)}))
    record_failures(store, run.run_id)


def _cmd_sql(options: argparse.Namespace) -> None:
    store = _open_store(options)
    store.register_views(*MANAGED_TABLES, *RUN_METADATA_TABLES)
    parameters = dict(pair.split("=", 1) for pair in options.param)
    _output_result(store.sql(options.text, **parameters), options)


def _cmd_query(options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    parameters = inspect.signature(query).parameters
    if options.location:
        if "location" not in parameters:
            raise SystemExit(
                f"{options.name} keeps no tables, so it takes no --location."
            )
        query = partial(query, location=options.location)
    spark = build_session(options.master)
    source: Source = options.data
    if options.history:
        if "source" not in parameters:
            raise SystemExit(
                f"{options.name} reads no store, so it takes no --history."
            )
        source = Store(spark, options.data, options.history)
    _output_result(query(spark, source), options)


def _cmd_list(_: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    session_args, store_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    session_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    store_args.add_argument("--store", required=True, help="location of the store")
    store_args.add_argument(
        "--history", help="folder of earlier NAME.parquet tables, read in place"
    )
    store_args.add_argument(
        "--documents", help="root of the per-match files; default: STORE/artifacts"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="pitchlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run = commands.add_parser(
        "run", parents=[session_args, store_args], help="run the three steps"
    )
    run.set_defaults(command=_cmd_run)
    run.add_argument(
        "--captures", required=True, help="folder of captures, log and bodies"
    )
    run.add_argument(
        "--loaded-log", action="store_true", help="use the log loaded into the store"
    )
    run.add_argument(
        "--site", default=DEFAULT_SITE.base_url, help="base URL of the source"
    )
    run.add_argument("--attempts", type=int, default=3)
    run.add_argument(
        "--run-id", help="default: a new UUID; give a stopped run's id to finish it"
    )
    for name in ("--as-of", "--captured-before"):
        run.add_argument(name, type=datetime.fromisoformat, metavar="ISO_TIME")
    for name in ("--tournament", "--season", "--match", "--start-date", "--end-date"):
        run.add_argument(name)
    for step in ("seasons", "matches", "events"):
        run.add_argument(f"--force-refresh-{step}", action="store_true")
    run.add_argument(
        "--add-new-seasons", action="store_true", help="also of known tournaments"
    )
    run.add_argument(
        "--closed-seasons", action="store_true", help="never reopen a stored season"
    )

    load = commands.add_parser(
        "load",
        parents=[session_args, store_args, output_args],
        help="load raw log files",
    )
    load.set_defaults(command=_cmd_load)
    load.add_argument("files", help="JSON-lines file, folder or pattern")
    load.add_argument(
        "--captures", required=True, help="folder with the table of captures"
    )

    adopt = commands.add_parser(
        "adopt", parents=[session_args, store_args], help="catalogue existing files"
    )
    adopt.set_defaults(command=_cmd_adopt)

    sql = commands.add_parser(
        "sql", parents=[session_args, store_args, output_args], help="query the store"
    )
    sql.set_defaults(command=_cmd_sql)
    sql.add_argument("text")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")

    query = commands.add_parser(
        "query", parents=[session_args, output_args], help="run a ready-made query"
    )
    query.set_defaults(command=_cmd_query)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder of NAME.parquet tables, or a store"
    )
    query.add_argument(
        "--history", help="the store's folder of earlier tables, if it has one"
    )
    query.add_argument(
        "--location", help="keep the tables, models or stream state that it writes"
    )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_cmd_list
    )
    return parser
