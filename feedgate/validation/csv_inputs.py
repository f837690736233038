"""Validate a CSV input against its entry in a rule file or against per-column rules.

Columns are read as strings, so rules see the raw values. With ``infer_types``, numbers are parsed
regardless of their formatting, at the cost of an extra pass. A partition column such as
``branch=007`` is visible to rules only if it is listed in ``folder_columns``.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.operators.evaluate import failure_samples, report, violations
from feedgate.plans.checks import FAILED, SKIPPED, ValueCheck
from feedgate.plans.rules import RuleBook
from feedgate.plans.suite import Suite, parse_json
from feedgate.sinks.samples import write_samples
from feedgate.sources.csv import header_schema, read_csv
from feedgate.storage import Storage, join_path
from feedgate.workspace import save_table


def find_rule_entry(
    spark: SparkSession, dataset_name: str, rule_file: str
) -> dict[str, Any]:
    """Return the first entry in the rule file (a JSON array of objects) that exactly matches ``dataset_name``."""
    storage = Storage(spark, rule_file)
    if not storage.exists(rule_file):
        raise ConfigurationError(f"The rule file {rule_file} does not exist.")
    entries = parse_json(storage.read_text(rule_file), f"The rule file {rule_file}")
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ConfigurationError(
            f"The rule file {rule_file} must hold a JSON array of objects."
        )
    for entry in entries:
        if entry.get("dataset_name") == dataset_name:
            return entry
    raise ConfigurationError(
        f"The rule file {rule_file} has no entry named {dataset_name!r}."
    )


def validate_dataset(
    spark: SparkSession,
    dataset_name: str,
    rule_file: str,
    gated: bool = False,
    rules: RuleBook | None = None,
    multiline: bool = True,
    infer_types: bool = False,
    output_path: str | None = None,
    folder_columns: Sequence[str] = (),
) -> DataFrame:
    """Run the dataset's checks in one pass over the CSV files at its ``s3_path`` and return the report.

    A failed check does not stop the others, except that with ``gated`` a missing expected column
    skips them all without reading the data. If ``output_path`` is set, :func:`check_and_sample`
    saves the report and samples there, and all failing rows to ``output_path/failing_rows``.
    """
    entry = find_rule_entry(spark, dataset_name, rule_file)
    if not entry.get("s3_path"):
        raise ConfigurationError(
            f"The entry named {dataset_name!r} gives no s3_path to read."
        )
    suite = Suite.from_entry(entry, rules, gated)
    df = (
        _short_circuit_on_header(
            spark, entry["s3_path"], suite, multiline, folder_columns
        )
        if gated
        else None
    )
    if df is None:
        df = read_csv(
            spark,
            entry["s3_path"],
            infer_types,
            multiline,
            folder_columns=folder_columns,
        )
    report_df = (
        report(df, suite)
        if output_path is None
        else check_and_sample(df, suite, output_path, keep_all=True)
    )
    return report_df.select(F.lit(dataset_name).alias("dataset"), "*")


def validate_columns(
    spark: SparkSession,
    input_path: str,
    validations: str | Mapping[str, list[str]],
    output_path: str,
    expected_count: int | str | None = None,
    rules: RuleBook | None = None,
    multiline: bool = True,
    infer_types: bool = False,
    folder_columns: Sequence[str] = (),
) -> DataFrame:
    """Validate a CSV input against ``{"column": ["rule", ...]}``, save the report and samples, and return the report."""
    suite = Suite.from_column_rules(validations, expected_count, rules)
    df = read_csv(
        spark, input_path, infer_types, multiline, folder_columns=folder_columns
    )
    return check_and_sample(df, suite, output_path)


def check_and_sample(
    df: DataFrame, suite: Suite, output_path: str, keep_all: bool = False
) -> DataFrame:
    """Save the report to ``output_path/report`` and samples of each failed check to ``output_path/samples``.

    One pass counts all violations. If there are any, the failed checks share a second pass, which
    picks the same samples regardless of partitioning. ``keep_all`` also saves every violating row
    to ``output_path/failing_rows``, in the format returned by :func:`violations`.
    """
    report_df = save_table(
        report(df, suite), join_path(output_path, "report"), replace=True
    )
    failure_details = {
        (row.check_name, row.column_name): row.detail
        for row in report_df.filter(report_df.status == FAILED).collect()
    }
    failed_checks = [
        check for check in suite.checks if (check.name, check.column) in failure_details
    ]
    failed_value_suite = Suite.of(
        *(check for check in failed_checks if isinstance(check, ValueCheck))
    )
    errors = {
        check.label: failure_details[check.name, check.column]
        for check in failed_checks
        if check not in failed_value_suite.checks
    }
    write_samples(failure_samples(df, failed_value_suite), output_path, errors)
    if keep_all:
        # An empty input has no columns, and Parquet cannot store an empty struct.
        violations_df = violations(
            df if df.columns else df.withColumn("value", F.lit("")), failed_value_suite
        )
        save_table(violations_df, join_path(output_path, "failing_rows"), replace=True)
    return report_df


def _short_circuit_on_header(
    spark: SparkSession,
    path: str,
    suite: Suite,
    multiline: bool,
    folder_columns: Sequence[str],
) -> DataFrame | None:
    """Return an empty DataFrame with the input's columns if the header alone decides the result, otherwise None."""
    column_names = [*header_schema(spark, path, multiline).names, *folder_columns]
    empty_df = spark.range(0).select(*(F.lit("").alias(name) for name in column_names))
    return empty_df if SKIPPED in suite.blocked(empty_df.schema).values() else None
