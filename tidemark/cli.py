"""Command-line interface. Each invocation runs one pipeline stage."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from importlib import import_module

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.catalog import list_indicators
from tidemark.operators.payloads import DEFAULT_PARSERS, ParserRegistry
from tidemark.operators.selections import Selection, validate_selections
from tidemark.plans import deliver, repair, transform
from tidemark.plans.catalog import to_live_catalog, load_catalog
from tidemark.plans.daily import run_daily_load
from tidemark.plans.normalize import normalize
from tidemark.plans.refresh import nightly, refresh
from tidemark.plans.retention import archive_vintages
from tidemark.plans.run import Policy, Run
from tidemark.schemas import API_SOURCES, KEYED_TABLES, SOURCES
from tidemark.session import build_session
from tidemark.sources.database import Database
from tidemark.sources.publishers import (
    MAX_IN_FLIGHT,
    ApiTransport,
    FileTransport,
    LiveApiTransport,
    LiveFileTransport,
    load_recorded_transports,
)
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse
from tidemark.sources.workbooks import read_xls

STAGES = {
    "list": "print the catalog's indicators by country and category",
    "fetch": "fetch from the publishers and store new raw vintages",
    "parse": "parse the latest raw vintages into staging",
    "all": "fetch, then parse",
    "replay": "export the latest raw records as JSON",
    "transform": "rebuild the mart",
    "test": "run the mart's tests",
    "nightly": "fetch, parse, then rebuild and test the extended mart",
    "daily": "fetch, parse only the new vintages, and write only the changes to staging and the feed",
    "sync": "bring the extended mart up to staging, recomputing only what changed",
    "backfill": "fill and repair staging from all raw vintages",
    "relabel": "carry the catalog's labels into staging and the extended mart",
    "trial": "compare --parsers with the built-in ones on all raw payloads",
    "archive": "move the vintages that were superseded by --horizon to the archive",
    "compact": "fold pending changes into their tables",
    "history": "rebuild the point-in-time mart from the staging rows and loads in --data",
    "show": "print the mart as it was known --as-of a time",
    "publish": "copy staging, or with --extended that mart, to the database at $TIDEMARK_JDBC_URL",
}

log = logging.getLogger("tidemark")


def _import_parsers(name: str) -> ParserRegistry:
    """Import custom parsers from `module:NAME`. The module is pickled by value, so executors don't need it."""
    module, _, attribute = name.partition(":")
    cloudpickle.register_pickle_by_value(import_module(module))
    return getattr(import_module(module), attribute or "PARSERS")


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark",
        description="\n".join(
            f"{stage:10} {help_text}" for stage, help_text in STAGES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("stage", choices=STAGES)
    parser.add_argument(
        "--warehouse", required=True, help="folder in which the jobs keep their tables"
    )
    parser.add_argument(
        "--data", help="folder of existing tables that the warehouse starts from"
    )
    parser.add_argument(
        "--catalog",
        help="folder of YAML catalog trees (default: indicator_catalog in --data)",
    )
    parser.add_argument("--country")
    parser.add_argument("--indicator", help="needs --country")
    parser.add_argument(
        "--sources", nargs="+", choices=SOURCES, default=[], help="instead of a country"
    )
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the run's time in UTC; repeat it to resume a run",
    )
    parser.add_argument(
        "--recorded",
        action="store_true",
        help="answer from the replies recorded in --data",
    )
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="write to a scratch copy of the warehouse",
    )
    parser.add_argument(
        "--extended",
        action="store_true",
        help="use the mart with one row per observation",
    )
    parser.add_argument(
        "--per-indicator",
        action="store_true",
        help="never let indicators displace each other",
    )
    parser.add_argument(
        "--keep-superseded",
        action="store_true",
        help="keep older file vintages registered",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail a parse that quarantines anything"
    )
    parser.add_argument(
        "--read-xls",
        action="store_true",
        help="decode .xls files with xlrd, which executors need",
    )
    parser.add_argument(
        "--in-flight",
        type=int,
        default=MAX_IN_FLIGHT,
        help="requests at a time to each API",
    )
    parser.add_argument(
        "--downloads",
        type=int,
        default=LiveFileTransport.lanes,
        help="file requests at a time",
    )
    parser.add_argument(
        "--parsers",
        type=_import_parsers,
        default=DEFAULT_PARSERS,
        help="your Parsers, as module:NAME",
    )
    parser.add_argument(
        "--horizon",
        type=datetime.fromisoformat,
        help="the earliest time that must stay answerable",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time to show (default: the run's)",
    )
    return parser


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _catalog(warehouse: Warehouse, args: argparse.Namespace, run: Run) -> DataFrame:
    """Load the catalog and validate the run's selection against it, exiting if the selection is invalid."""
    if args.catalog:
        catalog = to_live_catalog(load_catalog(warehouse, args.catalog, run))
    elif args.data:
        catalog = read_table(warehouse.spark, args.data, "indicator_catalog")
    else:
        raise SystemExit(f"{args.stage} needs --catalog or --data")
    verdict = (
        validate_selections(run.selection.as_table(warehouse.spark), catalog)
        .first()
        .verdict
    )
    if verdict != "ok":
        raise SystemExit(f"selection refused: {verdict}")
    return catalog


def _create_transports(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[ApiTransport, FileTransport]:
    if args.recorded:
        return load_recorded_transports(spark, args.data)
    api_keys = {
        source: os.environ.get(f"{source.upper()}_API_KEY", "")
        for source in API_SOURCES
    }
    return LiveApiTransport(api_keys, in_flight=args.in_flight), LiveFileTransport(
        lanes=args.downloads
    )


def _get_database() -> Database:
    jdbc_config = {
        name: os.environ.get(f"TIDEMARK_JDBC_{name.upper()}")
        for name in ("url", "user", "password")
    }
    url = jdbc_config.pop("url")
    if not url:
        raise SystemExit("publish needs $TIDEMARK_JDBC_URL")
    return Database(url, {name: value for name, value in jdbc_config.items() if value})


def _run_stage(warehouse: Warehouse, args: argparse.Namespace, run: Run) -> None:
    parse_kwargs = {
        "parsers": args.parsers,
        "xls_reader": read_xls if args.read_xls else None,
    }
    match args.stage:
        case "list":
            _print_rows(
                list_indicators(
                    run.selection.of_catalog(_catalog(warehouse, args, run))
                )
            )
        case "fetch" | "all" | "nightly" | "daily":
            jobs = {"nightly": nightly, "daily": run_daily_load}
            job = jobs.get(args.stage, partial(refresh, stage=args.stage))
            job(
                warehouse,
                _catalog(warehouse, args, run),
                *_create_transports(warehouse.spark, args),
                run,
                **parse_kwargs,
            )
            _print_rows(
                warehouse.table("run_summary")
                .read_tagged(run.id)
                .orderBy("run_date", "source")
            )
        case "parse":
            normalize(warehouse, run, **parse_kwargs)
        case "replay":
            print(deliver.replay(warehouse, run))
        case "transform":
            transform.rebuild_mart(warehouse, args.extended)
        case "test":
            _print_rows(transform.run_mart_tests(warehouse, args.extended))
        case "sync":
            transform.refresh_mart(warehouse)
        case "backfill":
            _print_rows(
                repair.backfill(warehouse, run, **parse_kwargs)
                .groupBy("action")
                .count()
                .orderBy("action")
            )
        case "relabel":
            changes_df = repair.relabel(warehouse, _catalog(warehouse, args, run), run)
            _print_rows(changes_df.groupBy("changed").count().orderBy("changed"))
        case "trial":
            _print_rows(
                repair.compare_parsers(warehouse, run, args.parsers)
                .groupBy("verdict")
                .count()
                .orderBy("verdict")
            )
        case "archive":
            archive_vintages(warehouse, args.horizon)
        case "compact":
            for name in KEYED_TABLES:
                warehouse.table(name).fold()
        case "history":
            input_dfs = (
                read_table(warehouse.spark, args.data, f"staging_{name}")
                for name in ("indicators", "loads")
            )
            transform.rebuild_mart_history(warehouse, *input_dfs, run)
        case "show":
            _print_rows(
                run.selection.of_store(
                    transform.read_mart_as_of(warehouse, args.as_of or run.at)
                )
            )
        case "publish" if args.extended:
            deliver.publish_mart(
                warehouse.read("extended_mart"),
                _get_database(),
                key=run.policy.staging_key,
            )
        case "publish":
            deliver.publish_staging(
                warehouse.read("staging_indicators"),
                _get_database(),
                key=run.policy.staging_key,
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the requested stage, reusing the active SparkSession if there is one."""
    parser = _build_arg_parser()
    args = parser.parse_args(argv)
    if args.recorded and not args.data:
        parser.error("--recorded needs --data")
    if args.stage == "history" and not args.data:
        parser.error("history needs --data")
    if args.stage == "archive" and (not args.horizon or args.country or args.sources):
        parser.error("archive needs --horizon, and works on all countries and sources")
    if args.dry_run and args.stage == "publish":
        parser.error("publish has no dry run")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    run = Run(
        args.at or datetime.now(timezone.utc),
        Selection(args.country, args.indicator, args.sources),
        Policy(args.per_indicator, args.keep_superseded, args.strict),
    )
    warehouse = Warehouse.open(
        SparkSession.getActiveSession() or build_session(), args.warehouse, args.data
    )
    warehouse = warehouse.draft() if args.dry_run else warehouse
    log.info(
        "%s in %s; resume with --at %s", args.stage, warehouse.root, run.at.isoformat()
    )
    _run_stage(warehouse, args, run)
    return 0
