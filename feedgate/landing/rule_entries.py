"""Load the rule file as a table, resolve its effective entries and audit them against landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.ranking import get_top_n_rows
from feedgate.plans.rules import MANDATORY_VALUES, NUMERIC_VALUES
from feedgate.sources.landing import LandingArea
from feedgate.sources.tables import SCHEMAS, read_table

_ENTRY_SCHEMA = SCHEMAS["dataset_configs"].removeprefix("entry_no bigint, ")


def read_rule_entries(spark: SparkSession, rule_file: str) -> DataFrame:
    """Read a JSON rule file into one row per entry, numbered from 1."""
    entries = F.from_json(
        "value", f"array<struct<{_ENTRY_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    indexed_entries = spark.read.text(rule_file, wholetext=True).select(
        F.posexplode(entries).alias("index", "entry")
    )
    return indexed_entries.selectExpr("bigint(index + 1) AS entry_no", "entry.*")


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Derive each entry's ``folder`` (null if unset) and remove null and duplicate column names from its rules.

    ``value_checks`` lists the entry's (check_name, column_name) pairs and is never null.
    """
    value_check_exprs = ", ".join(
        f"transform(coalesce(array_distinct(array_compact({rule.name})), array()), "
        f"name -> struct('{rule.name}' AS check_name, name AS column_name))"
        for rule in (MANDATORY_VALUES, NUMERIC_VALUES)
    )
    return entries.selectExpr(
        "entry_no",
        "dataset_name AS dataset",
        "nullif(s3_path, '') AS folder",
        "min_rows",
        "array_distinct(array_compact(expected_columns)) AS expected_columns",
        f"concat({value_check_exprs}) AS value_checks",
    )


def datasets(entries: DataFrame) -> DataFrame:
    """Apply :func:`normalize_entries` and keep the first entry for each dataset name."""
    named_entries = normalize_entries(entries).filter("dataset IS NOT NULL")
    return get_top_n_rows(named_entries, ["dataset"], ["entry_no"], 1).drop("place")


def read_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets(read_table(spark, data_dir, "dataset_configs"))


def count_delivered_columns(area: LandingArea) -> DataFrame:
    """Count files and records per folder and header column. The row with a null name holds the folder totals."""
    names_expr = "explode(array_append(coalesce(array_distinct(array_compact(header)), array()), NULL)) AS column_name"
    return (
        area.catalog.selectExpr("folder", "record_count", names_expr)
        .groupBy("folder", "column_name")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(record_count) AS record_count"),
        )
    )


def compute_column_coverage(area: LandingArea, entries: DataFrame) -> DataFrame:
    """Return the highest validation coverage of each delivered column across the datasets on its folder."""
    rules_by_folder = (
        datasets(entries)
        .groupBy("folder")
        .agg(
            F.expr("flatten(collect_list(value_checks.column_name)) AS value_checked"),
            F.expr("flatten(collect_list(expected_columns)) AS expected"),
        )
    )
    coverage_expr = """CASE
        WHEN expected IS NULL THEN 'no_dataset'
        WHEN array_contains(value_checked, column_name) THEN 'values'
        WHEN array_contains(expected, column_name) THEN 'presence'
        ELSE 'none' END AS coverage"""
    return (
        count_delivered_columns(area)
        .filter("column_name IS NOT NULL")
        .join(rules_by_folder, "folder", "left")
        .selectExpr(
            "folder", "column_name", "file_count", "record_count", coverage_expr
        )
    )


def audit_entries(area: LandingArea, entries: DataFrame) -> DataFrame:
    """Return the audit findings for each entry.

    An entry that has no effect gets a single finding with the reason. Other entries get one for each column
    that is never delivered, and one for each column that has a value check but is not in ``expected_columns``.
    """
    normalized = normalize_entries(entries).selectExpr(
        "*",
        "min(entry_no) OVER (PARTITION BY dataset) AS first_entry_no",
        "array_distinct(value_checks.column_name) AS value_checked",
        "array_union(coalesce(expected_columns, array()), value_checks.column_name) AS mentioned",
    )
    # Collect only referenced column names per folder, since headerless files produce an unbounded number of others.
    referenced = normalized.selectExpr(
        "folder", "explode(array_append(mentioned, NULL)) AS column_name"
    )
    delivered = count_delivered_columns(area)
    join_condition = (
        delivered.folder == referenced.folder
    ) & delivered.column_name.eqNullSafe(referenced.column_name)
    matched = (
        delivered.join(referenced, join_condition, "left_semi")
        .groupBy("folder")
        .agg(F.expr("collect_list(column_name) AS delivered"))
    )
    reason_expr = """CASE
        WHEN dataset IS NULL THEN 'no_name'
        WHEN entry_no > first_entry_no THEN 'shadowed'
        WHEN folder IS NULL THEN 'no_path'
        WHEN delivered IS NULL THEN 'no_files'
        WHEN min_rows IS NULL AND size(mentioned) = 0 THEN 'no_rules' END AS dead_because"""
    findings_expr = """inline(if(
        dead_because IS NOT NULL,
        array(struct(dead_because AS finding, string(NULL) AS column_name)),
        concat(
            transform(array_except(mentioned, delivered),
                      name -> struct('never_delivered' AS finding, name AS column_name)),
            transform(array_except(value_checked, coalesce(expected_columns, array())),
                      name -> struct('ungated' AS finding, name AS column_name)))))"""
    return (
        normalized.join(matched, "folder", "left")
        .selectExpr("*", reason_expr)
        .selectExpr("entry_no", findings_expr)
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule coverage and record count of each delivered column, to identify unvalidated columns."""
    return compute_column_coverage(
        LandingArea.open(spark, data_dir),
        read_table(spark, data_dir, "dataset_configs"),
    )


def rule_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shadowed entries, paths with no files and rules on columns that no file contains."""
    return audit_entries(
        LandingArea.open(spark, data_dir),
        read_table(spark, data_dir, "dataset_configs"),
    )
