"""Validate every dataset in the rule file, across all of its files, in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.csv_fields import field_values
from feedgate.landing.record_checks import (
    resolve_check_positions,
    find_violating_records,
)
from feedgate.landing.rule_entries import read_datasets
from feedgate.operators.skew import salted_join
from feedgate.plans.checks import ERROR, FAILED, MISSING_COLUMNS_PREFIX, PASSED, SKIPPED
from feedgate.sources.landing import LandingArea
from feedgate.storage import join_path
from feedgate.workspace import materialize, new_folder_path, save_table

_CHECK_KEYS = ["dataset", "check_name", "column_name"]
_REPORT_ROWS_EXPR = """inline(if(
    record_count IS NULL,
    array(struct('source' AS check_name, string(NULL) AS column_name, int(NULL) AS field_no)),
    concat(
        transform(
            array_compact(array(if(min_rows IS NULL, NULL, 'min_rows'), if(missing IS NULL, NULL, 'expected_columns'))),
            name -> struct(name AS check_name, string(NULL) AS column_name, int(NULL) AS field_no)),
        checks)))"""
_OBSERVED_EXPR = """CASE
    WHEN check_name = 'expected_columns' THEN size(missing)
    WHEN stopped THEN NULL
    WHEN check_name = 'min_rows' THEN record_count
    WHEN field_no IS NOT NULL THEN coalesce(violations, 0) END AS observed"""
_EXPECTED_EXPR = "CASE check_name WHEN 'source' THEN NULL WHEN 'min_rows' THEN min_rows ELSE 0 END AS expected"
_STATUS_EXPR = f"""CASE
    WHEN observed IS NULL THEN if(stopped, '{SKIPPED}', '{ERROR}')
    WHEN observed = expected OR (check_name = 'min_rows' AND observed > expected) THEN '{PASSED}'
    ELSE '{FAILED}' END AS status"""
_MESSAGE_EXPR = f"""if(
    check_name = 'expected_columns' AND observed > 0, '{MISSING_COLUMNS_PREFIX}' || array_join(missing, ', '), NULL
) AS message"""


def validate_datasets(
    area: LandingArea, datasets: DataFrame, gated: bool = False
) -> DataFrame:
    """Return one report row per dataset and check, treating each dataset's folder as a single CSV input.

    Fields are resolved by position using the first available header in the folder. A dataset
    with no files gets a single 'source' row with status 'error'. If ``gated`` is true and a
    dataset is missing an expected column, its other checks are skipped and its records are not parsed.
    """
    sources = _resolve_sources(area, datasets, gated)
    return _build_report(sources, _find_violations(area, sources))


def save_failing_records(
    area: LandingArea, datasets: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Save the report and all records that fail a value check, and return the saved ``(report, failing_records)``.

    ``output_path/failing_records`` is partitioned by dataset, check and column, and stores each record's
    ``field_values`` padded or truncated to the dataset's header. A rerun overwrites all output. The report
    is computed from the saved records, so lines are parsed only once.
    """
    sources = _resolve_sources(area, datasets, gated=False)
    padded = F.concat(
        field_values("line_text"),
        F.array_repeat(F.lit(None).cast("string"), F.col("header_count")),
    )
    values = F.slice(padded, 1, F.col("header_count")).alias("field_values")
    failing_df = _find_violations(area, sources).select(
        "file_id", "line_no", values, *_CHECK_KEYS
    )
    saved_df = save_table(
        failing_df,
        join_path(output_path, "failing_records"),
        replace=True,
        partition_by=_CHECK_KEYS,
    )
    # Spark reads an empty-string partition value back as null.
    saved_df = saved_df.fillna("", ["dataset"]).select(
        *_CHECK_KEYS, "file_id", "line_no", "field_values"
    )
    return (
        save_table(
            _build_report(sources, saved_df),
            join_path(output_path, "report"),
            replace=True,
        ),
        saved_df,
    )


def _resolve_sources(area: LandingArea, datasets: DataFrame, gated: bool) -> DataFrame:
    folders = area.catalog.groupBy("folder").agg(
        F.expr("sum(record_count) AS record_count"),
        F.expr(
            "coalesce(min_by(header, if(header IS NULL, NULL, file_id)), array()) AS header"
        ),
    )
    return materialize(
        datasets.join(folders, "folder", "left")
        .withColumn("checks", resolve_check_positions("value_checks", "header"))
        .withColumn("missing", F.array_except("expected_columns", "header"))
        .withColumn("stopped", F.expr("coalesce(size(missing) > 0, false)") & gated)
    )


def _find_violations(area: LandingArea, sources: DataFrame) -> DataFrame:
    """Find value check violations, first pruning gated-out and unchecked files to avoid joining or parsing them."""
    to_scan = sources.filter(
        "NOT stopped AND exists(checks, check -> check.field_no IS NOT NULL)"
    )
    to_scan = to_scan.selectExpr(
        "folder", "dataset", "checks", "size(header) AS header_count"
    )
    files = salted_join(
        area.catalog.select("folder", "file_id", "header_line_no"),
        to_scan,
        ["folder"],
        ["file_id"],
    )
    return find_violating_records(area.records(materialize(files.drop("folder"))))


def _build_report(sources: DataFrame, violations: DataFrame) -> DataFrame:
    counts = violations.groupBy(*_CHECK_KEYS).agg(F.expr("count(*) AS violations"))
    return (
        sources.selectExpr("*", _REPORT_ROWS_EXPR)
        .join(counts, _CHECK_KEYS, "left")
        .selectExpr("*", _OBSERVED_EXPR, _EXPECTED_EXPR)
        .selectExpr(*_CHECK_KEYS, _STATUS_EXPR, "observed", "expected", _MESSAGE_EXPR)
    )


def configured_dataset_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report for all datasets in the rule file. A failure in one dataset does not block the others."""
    return validate_datasets(
        LandingArea.open(spark, data_dir), read_datasets(spark, data_dir)
    ).drop("message")


def schema_gated_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the datasets that have files, running the other checks only if no required column is missing."""
    report = validate_datasets(
        LandingArea.open(spark, data_dir), read_datasets(spark, data_dir), gated=True
    )
    return report.filter("check_name != 'source'").drop("expected")


def dataset_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return all records that fail their dataset's value checks, so that senders can correct them."""
    area = LandingArea.open(spark, data_dir)
    datasets = read_datasets(spark, data_dir)
    return save_failing_records(
        area, datasets, new_folder_path(spark, "dataset-checks")
    )[1]
