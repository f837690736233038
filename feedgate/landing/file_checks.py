"""Validate each landed file independently, using its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.landing.record_checks import (
    resolve_check_positions,
    find_violating_records,
)
from feedgate.landing.rule_entries import read_datasets
from feedgate.operators.skew import salted_join
from feedgate.plans.checks import (
    DEFAULT_MIN_ROW_COUNT,
    ERROR,
    FAILED,
    PASSED,
    TOO_FEW_PROBED_ROWS_MESSAGE,
    TOO_FEW_ROWS_MESSAGE,
    WRONG_COLUMN_COUNT_MESSAGE,
)
from feedgate.sources.landing import LandingArea
from feedgate.workspace import materialize


def check_sizes(
    area: LandingArea, min_rows: int = 2, min_row_count: int = DEFAULT_MIN_ROW_COUNT
) -> DataFrame:
    """Run both row count checks on each file: at least ``min_rows`` records, and more than ``min_row_count``."""
    meets_min = f"record_count >= {int(min_rows)}"
    exceeds_min = f"record_count > {int(min_row_count)}"
    return area.record_counts().selectExpr(
        "file_id",
        "record_count",
        f"{meets_min} AS min_rows_passed",
        f"if({meets_min}, NULL, printf('{TOO_FEW_ROWS_MESSAGE}', {min_rows}, record_count)) AS min_rows_message",
        f"{exceeds_min} AS min_row_count_passed",
        f"if({exceeds_min}, NULL, printf('{TOO_FEW_PROBED_ROWS_MESSAGE}', {min_row_count}, record_count)) AS min_row_count_message",
    )


def check_headers(area: LandingArea, datasets: DataFrame) -> DataFrame:
    """Report missing columns and column count mismatches per file, for datasets that define expected columns."""
    count_message = (
        f"printf('{WRONG_COLUMN_COUNT_MESSAGE}', expected_count, column_count)"
    )
    return _join_files_to_datasets(
        area, datasets.filter("size(expected_columns) > 0")
    ).selectExpr(
        "dataset",
        "file_id",
        "array_except(expected_columns, coalesce(header, array())) AS missing_columns",
        "size(missing_columns) = 0 AS columns_passed",
        "size(coalesce(header, array())) AS column_count",
        "size(expected_columns) AS expected_count",
        f"if(column_count = expected_count, NULL, {count_message}) AS count_message",
    )


def check_values(area: LandingArea, datasets: DataFrame) -> DataFrame:
    """Count violations per dataset, file and value check. The status is 'error' if the file lacks the column."""
    file_checks = _resolve_file_checks(area, datasets.filter("size(value_checks) > 0"))
    keys = ["dataset", "file_id", "check_name", "column_name"]
    counts = (
        find_violating_records(area.records(file_checks))
        .groupBy(*keys)
        .agg(F.expr("count(*) AS violations"))
    )
    return (
        file_checks.selectExpr("dataset", "file_id", "inline(checks)")
        .join(counts, keys, "left")
        .selectExpr(
            *keys,
            "if(field_no IS NULL, NULL, coalesce(violations, 0)) AS observed",
            f"if(observed IS NULL, '{ERROR}', if(observed = 0, '{PASSED}', '{FAILED}')) AS status",
        )
    )


def classify_files(area: LandingArea, datasets: DataFrame) -> DataFrame:
    """Return one ``verdict`` per dataset and file. Value checks are skipped for files with an invalid header."""
    file_checks = _resolve_file_checks(area, datasets)
    bad_record_counts = (
        find_violating_records(area.records(file_checks.filter("header_fault IS NULL")))
        .groupBy("dataset", "file_id")
        .agg(F.expr("count(DISTINCT line_no) AS violating"))
    )
    verdict_expr = """CASE
        WHEN header_fault IS NOT NULL THEN header_fault
        WHEN record_count < min_rows THEN 'too_few_rows'
        WHEN violating > 0 THEN 'bad_values'
        ELSE 'passed' END AS verdict"""
    return file_checks.join(
        bad_record_counts, ["dataset", "file_id"], "left"
    ).selectExpr(
        "dataset",
        "file_id",
        "record_count",
        "if(header_fault IS NULL, coalesce(violating, 0), NULL) AS bad_records",
        verdict_expr,
    )


def _join_files_to_datasets(area: LandingArea, datasets: DataFrame) -> DataFrame:
    """Join the file catalog to the datasets on ``folder``, producing one row per file and dataset."""
    return salted_join(area.catalog, datasets, ["folder"], ["file_id"])


def _resolve_file_checks(area: LandingArea, datasets: DataFrame) -> DataFrame:
    required_columns = (
        "concat(coalesce(expected_columns, array()), value_checks.column_name)"
    )
    header_fault_expr = f"""CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN size(array_except({required_columns}, header)) > 0 THEN 'missing_columns' END AS header_fault"""
    return materialize(
        _join_files_to_datasets(area, datasets)
        .withColumn("checks", resolve_check_positions("value_checks", "header"))
        .selectExpr(
            "dataset",
            "file_id",
            "header_line_no",
            "record_count",
            "min_rows",
            "checks",
            header_fault_expr,
        )
    )


def file_row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect empty and truncated files using both minimum row count checks."""
    return check_sizes(LandingArea.open(spark, data_dir))


def file_header_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against its dataset's expected columns."""
    return check_headers(
        LandingArea.open(spark, data_dir), read_datasets(spark, data_dir)
    )


def gated_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as passed or rejected, with the rejection reason for its sender."""
    return classify_files(
        LandingArea.open(spark, data_dir), read_datasets(spark, data_dir)
    )
