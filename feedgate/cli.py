"""Command-line interface: ``python -m feedgate <command> ...``."""

import argparse
import os
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgate.delivery.database_exports import export_query
from feedgate.delivery.redelimit import redelimit_csv
from feedgate.delivery.snapshots import (
    INTACT,
    audit_snapshot,
    restore_snapshot,
    snapshot_source,
)
from feedgate.dialects import FEED, LOSSLESS_FEED
from feedgate.errors import ChecksFailed, FeedgateError
from feedgate.operators.evaluate import require_passed
from feedgate.session import get_session
from feedgate.sources.database import Database
from feedgate.validation.csv_inputs import validate_columns, validate_dataset
from feedgate.workspace import materialize

PASSWORD_VARIABLE = "FEEDGATE_DB_PASSWORD"
EXIT_CHECKS_FAILED, EXIT_UNUSABLE = 1, 2

_MAX_PRINTED_MISMATCHES = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(spark or get_session(f"feedgate {args.command}"), args)
    except FeedgateError as error:
        print(error, file=sys.stderr)
        return EXIT_CHECKS_FAILED if isinstance(error, ChecksFailed) else EXIT_UNUSABLE
    return 0


def _validate_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    report_df = validate_dataset(
        spark,
        args.dataset_name,
        args.rule_file,
        args.gated,
        output_path=args.output,
        **_get_read_options(args),
    )
    _print_report(materialize(report_df), args.strict)


def _validate_columns(spark: SparkSession, args: argparse.Namespace) -> None:
    report_df = validate_columns(
        spark,
        args.input,
        args.validations,
        args.output,
        args.expected_count,
        **_get_read_options(args),
    )
    _print_report(report_df, args.strict)


def _get_read_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        "multiline": args.multiline,
        "infer_types": args.infer_types,
        "folder_columns": args.folder_column,
    }


def _redelimit(spark: SparkSession, args: argparse.Namespace) -> None:
    dialect = LOSSLESS_FEED if args.lossless else FEED
    options = {
        "multiline": args.multiline,
        "drop_surplus": args.drop_surplus,
        "folder_columns": args.folder_column,
    }
    print(
        redelimit_csv(
            spark,
            args.source,
            args.destination,
            args.run_date,
            dialect,
            args.overwrite,
            **options,
        )
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    print(snapshot_source(spark, args.source, args.archive, args.run_date))


def _audit_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    mismatches_df = materialize(
        audit_snapshot(spark, args.snapshot).filter(f"status != '{INTACT}'")
    )
    for mismatch in mismatches_df.orderBy("relative_path").take(
        _MAX_PRINTED_MISMATCHES
    ):
        print(f"{mismatch.status:11}{mismatch.relative_path}")
    if count := mismatches_df.count():
        raise ChecksFailed(f"Files that differ from the manifest: {count}.")


def _restore_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    print(restore_snapshot(spark, args.snapshot, args.target))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database(args.url, args.user, os.environ.get(PASSWORD_VARIABLE))
    query = args.sql or f"SELECT * FROM {args.view}"
    export_query(
        spark, database, args.table, args.view, query, args.path, args.key, args.ranges
    )
    print(args.path)


def _print_report(report_df: DataFrame, strict: bool) -> None:
    for row in report_df.collect():
        check_label = " on ".join(filter(None, (row.check_name, row.column_name)))
        explanation = f": {row.detail or row.message}" if row.message else ""
        print(f"{row.status:8}{check_label}{explanation}")
    if strict:
        require_passed(report_df)


def _build_parser() -> argparse.ArgumentParser:
    read_parser = argparse.ArgumentParser(add_help=False)
    read_parser.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no value holds a line break, so large files need no survey of their quotes",
    )
    read_parser.add_argument(
        "--folder-column",
        action="append",
        default=[],
        metavar="NAME",
        help="add the text of folders named NAME=text",
    )
    validation_parser = argparse.ArgumentParser(add_help=False, parents=[read_parser])
    validation_parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 unless every check passes",
    )
    validation_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="judge numbers as numbers, not by their spelling",
    )
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="YYYY-MM-DD; default today in UTC",
    )

    parser = argparse.ArgumentParser(
        prog="feedgate", description="Validate tabular data and deliver it as feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    command = subparsers.add_parser(
        "validate-dataset",
        parents=[validation_parser],
        help="check a dataset by its rule file entry",
    )
    command.add_argument("dataset_name")
    command.add_argument("rule_file")
    command.add_argument(
        "--gated",
        action="store_true",
        help="skip the other checks if an expected column is missing",
    )
    command.add_argument(
        "--output",
        help="folder for the report, the failure samples and all failing rows",
    )
    command.set_defaults(run=_validate_dataset)

    command = subparsers.add_parser(
        "validate-columns",
        parents=[validation_parser],
        help="check a CSV input by rules per column",
    )
    command.add_argument("input")
    command.add_argument(
        "validations", help='JSON such as {"Age": ["not_null", "is_numeric"]}'
    )
    command.add_argument("output", help="folder for the report and the failure samples")
    command.add_argument(
        "--expected-count",
        type=int,
        help="number of columns, for the column_count rule",
    )
    command.set_defaults(run=_validate_columns)

    command = subparsers.add_parser(
        "redelimit",
        parents=[read_parser, date_parser],
        help="turn a headed CSV into a dated feed",
    )
    command.add_argument("source")
    command.add_argument("destination")
    command.add_argument(
        "--overwrite",
        action="store_true",
        help="replace a feed of the same name and day",
    )
    command.add_argument(
        "--lossless",
        action="store_true",
        help="keep the header and the padding of values",
    )
    command.add_argument(
        "--drop-surplus",
        action="store_true",
        help="drop values beyond the header instead of failing",
    )
    command.set_defaults(run=_redelimit)

    command = subparsers.add_parser(
        "snapshot",
        parents=[date_parser],
        help="keep an unchanged copy under a dated name",
    )
    command.add_argument("source")
    command.add_argument("archive")
    command.set_defaults(run=_snapshot)

    command = subparsers.add_parser(
        "audit-snapshot", help="compare a snapshot with its manifest, byte for byte"
    )
    command.add_argument("snapshot")
    command.set_defaults(run=_audit_snapshot)

    command = subparsers.add_parser(
        "restore-snapshot",
        help="copy a snapshot back, if all of it matches its manifest",
    )
    command.add_argument("snapshot")
    command.add_argument("target", help="a path that does not exist yet")
    command.set_defaults(run=_restore_snapshot)

    command = subparsers.add_parser(
        "export", help="export a database table through SQL to one pipe-delimited file"
    )
    command.add_argument("url", help="JDBC URL")
    command.add_argument("table")
    command.add_argument("path", help="the file to deliver")
    command.add_argument(
        "--user", help=f"its password is read from {PASSWORD_VARIABLE}"
    )
    command.add_argument(
        "--view", default="source", help="the name under which --sql sees the table"
    )
    command.add_argument("--sql", help="Spark SQL; default all rows and columns")
    command.add_argument("--key", help="an integer column to split the read on")
    command.add_argument(
        "--ranges", type=int, default=4, help="connections to read on, given --key"
    )
    command.set_defaults(run=_export)
    return parser
