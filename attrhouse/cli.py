"""Command-line interface: ``python -m attrhouse <command>``."""

import argparse
import datetime as dt
import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from attrhouse.model import CLIENT_KEYS, CORE_TABLES
from attrhouse.plans.incremental import load_new_files
from attrhouse.plans.reading import (
    build_integrity_report,
    get_published_paths,
    summarize_warehouse,
)
from attrhouse.plans.refresh import build_warehouse
from attrhouse.plans.rewrites import TARGET_FILE_BYTES, compact_table
from attrhouse.queries import discover_queries
from attrhouse.session import start_session
from attrhouse.sources.bank import BANK_SOURCES
from attrhouse.sources.parquet import read_parquet, write_parquet
from attrhouse.sources.registry import Source, SourceError, sources_from_json
from attrhouse.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On input errors, exit with a message instead of a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("attrhouse").setLevel(logging.INFO)
    try:
        options.run(start_session(), options)
    except (SourceError, FileNotFoundError) as error:
        raise SystemExit(f"attrhouse: {error}") from error


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    slices = defaultdict(list)
    for source_name, value in options.slice:
        slices[source_name].append(value)
    summary = build_warehouse(
        spark,
        options.source_dir,
        options.warehouse_dir,
        options.run_time,
        sources=_read_sources(options),
        registry=read_parquet(spark, options.registry) if options.registry else None,
        slices=slices or None,
    )
    summary.show(truncate=False)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse_dir)
    if load_new_files(
        warehouse, options.source_dir, _read_sources(options), options.run_time
    ):
        summarize_warehouse(warehouse).show(truncate=False)
    else:
        print("Nothing new has been delivered.")


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    report = build_integrity_report(_open_existing_warehouse(spark, options))
    report.orderBy(*report.columns).show(100, truncate=False)


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(spark, options)
    for spec in (*CORE_TABLES, CLIENT_KEYS):
        compact_table(warehouse.table(spec), options.target_mb * 2**20)


def _run_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        json.dumps(
            get_published_paths(_open_existing_warehouse(spark, options)), indent=2
        )
    )


def _open_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse_dir)
    if not warehouse.exists():
        raise FileNotFoundError(f"There is no warehouse in {warehouse.root}")
    return warehouse


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show()


def _read_sources(options: argparse.Namespace) -> Sequence[Source]:
    if options.sources is None:
        return BANK_SOURCES
    return sources_from_json(options.sources.read_text("utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(
        "source_dir", help="holds a folder of slice folders for each source"
    )
    parent.add_argument("warehouse_dir")
    parent.add_argument(
        "--sources", type=Path, help="JSON registry entries of the feeds to load"
    )
    parent.add_argument(
        "--run-time", type=dt.datetime.fromisoformat, help="now by default"
    )

    parser = argparse.ArgumentParser(
        prog="attrhouse", description="An attribute warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    build = subparsers.add_parser("build", parents=[parent], help="rebuild all tables")
    build.add_argument(
        "--registry", help="a Parquet registry table to build the dimensions from"
    )
    build.add_argument(
        "--slice",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "VALUE"),
        help="load only the slices named this way",
    )
    build.set_defaults(run=_run_build)

    load = subparsers.add_parser("load", parents=[parent], help="load new deliveries")
    load.set_defaults(run=_run_load)

    check = subparsers.add_parser("check", help="report broken keys")
    check.add_argument("warehouse_dir")
    check.set_defaults(run=_run_check)

    compact = subparsers.add_parser("compact", help="merge small files")
    compact.add_argument("warehouse_dir")
    compact.add_argument("--target-mb", type=int, default=TARGET_FILE_BYTES // 2**20)
    compact.set_defaults(run=_run_compact)

    paths = subparsers.add_parser(
        "paths", help="print where other readers find the tables"
    )
    paths.add_argument("warehouse_dir")
    paths.set_defaults(run=_run_paths)

    queries = discover_queries()
    query = subparsers.add_parser(
        "query",
        help="run a ready-made query over a folder of tables",
        epilog="\n".join(
            f"{name}\n    {function.__doc__}" for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query.add_argument("data_dir", help="holds <table>.parquet for each input table")
    query.add_argument(
        "--output", help="a new folder for the whole result; else it is previewed"
    )
    query.set_defaults(run=_run_query)
    return parser
