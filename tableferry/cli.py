"""The command line: list the ready-made jobs, run one, or migrate schemas of an extract."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tableferry.migration.database import migrate_database
from tableferry.migration.schema import migrate_schema
from tableferry.session import get_configured_session, get_local_session
from tableferry.sources.extract import read_catalog, discover_parquet_tables
from tableferry.sources.folder import escape_folder_name
from tableferry.sources.scan import ScanOptions

Job = Callable[[SparkSession, str], DataFrame]

_MAX_DISPLAY_ROWS = 50

_PACKAGES = (
    "sources",
    "catalog",
    "assessment",
    "plans",
    "operators",
    "partitioning",
    "validation",
    "migration",
    "streaming",
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a jobs module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def jobs() -> dict[str, Job]:
    """Return the built-in jobs by name. Each takes a session and an extract directory, and returns a DataFrame."""
    modules = (
        importlib.import_module(f"tableferry.{package}.jobs") for package in _PACKAGES
    )
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def present(result: DataFrame, output_path: str | None) -> None:
    """Write a job's result to a new directory as Parquet, or show its first rows if no path is given."""
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for this many cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    run_parser = subparsers.add_parser("run", help="run a ready-made job on an extract")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are shown",
    )

    migrate_parser = subparsers.add_parser(
        "migrate", help="migrate one or more schemas of an extract"
    )
    migrate_parser.add_argument(
        "data_dir",
        help="the extract; with several schemas, each has its tables in a subfolder",
    )
    migrate_parser.add_argument("server")
    migrate_parser.add_argument("schemas", nargs="+", metavar="schema")
    migrate_parser.add_argument("target")
    migrate_parser.add_argument(
        "--resume",
        action="store_true",
        help="go on with a stopped run, keeping what it has stored",
    )
    migrate_parser.add_argument(
        "--exclude-binary",
        action="store_true",
        help="leave binary columns out, and log each",
    )
    migrate_parser.add_argument(
        "--geometry-type", default="text", help="the target's type for spatial columns"
    )
    migrate_parser.add_argument(
        "--max-blob-size",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "BYTES"),
        help="quarantine the rows of this table that hold a longer text or binary value",
    )
    migrate_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="what CURRENT_TIMESTAMP defaults stand for; the default is now, in UTC",
    )
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    present(jobs()[args.job](spark, args.data_dir), args.output)
    return 0


def _migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    raw = read_catalog(spark, args.data_dir, verify=True)
    server = args.server
    schemas = args.schemas
    for schema in schemas:
        if raw.of_schema(server, schema).user("schemas").isEmpty():
            raise SystemExit(
                f"The catalog has no schema {schema!r} on server {server!r}."
            )
    options = {
        "target": args.target,
        "run_time": args.run_time,
        "corrected": True,
        "resume": args.resume,
        "exclude_binary": args.exclude_binary,
        "geometry_type": args.geometry_type,
        "scans": {table: ScanOptions(int(size)) for table, size in args.max_blob_size},
    }
    if len(schemas) == 1:
        migration = migrate_schema(
            spark,
            raw,
            discover_parquet_tables(spark, args.data_dir),
            server,
            *schemas,
            **options,
        )
    else:
        sources = {
            name: discover_parquet_tables(
                spark, f"{args.data_dir}/{escape_folder_name(name)}"
            )
            for name in schemas
        }
        migration = migrate_database(spark, raw, sources, server, schemas, **options)
    report = migration.table_report()
    report.show(report.count(), truncate=60)
    failures = migration.staging.finish().orderBy(
        "log_time", "object_name", "operation", "rule_name"
    )
    failures.select("operation", "object_name", "rule_name", "error_message").show(
        _MAX_DISPLAY_ROWS, truncate=80
    )
    return 0 if failures.isEmpty() else 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a migration logged failures."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:31}{job.__doc__.splitlines()[0]}"
                for name, job in jobs().items()
            )
        )
        return 0
    spark = get_local_session(args.local) if args.local else get_configured_session()
    return _run(spark, args) if args.command == "run" else _migrate(spark, args)
