"""Tests for building validation suites and running them on DataFrames."""

import pytest
from pyspark.sql import functions as F

from feedgate import (
    IS_NUMERIC,
    NOT_NULL,
    ChecksFailed,
    ColumnCount,
    ConfigurationError,
    ExpectedColumns,
    MinRowCount,
    MinRows,
    RuleBook,
    Suite,
    ValueCheck,
    failure_samples,
    probe,
    report,
    require_passed,
    violations,
)
from feedgate.operators.evaluate import with_failure_reasons
from tests.support import create_df, get_physical_plan, collect_sorted

RULE_ENTRY = {
    "dataset_name": "people",
    "s3_path": "unused",
    "min_rows": 2,
    "expected_columns": ["Name", "Age", "Address"],
    "mandatory_values": ["Name"],
    "numeric_values": ["Age"],
}


@pytest.fixture
def people(spark):
    rows = [("Ann", "30", "x"), ("", "abc", None), (None, None, "y"), (" ", "+7", "z")]
    return create_df(spark, rows, "Name string, Age string, Address string")


def create_unreadable_df(spark):
    """Return a DataFrame that raises an error as soon as any row is evaluated."""
    return (
        spark.range(10)
        .filter("assert_true(id < 0) IS NULL")
        .selectExpr("string(id) AS Name")
    )


def test_report_lists_all_checks_in_order(people):
    assert list(map(tuple, report(people, Suite.from_entry(RULE_ENTRY)).collect())) == [
        ("min_rows", None, "passed", 4, 2, None, None),
        ("expected_columns", None, "passed", 0, 0, None, None),
        (
            "mandatory_values",
            "Name",
            "failed",
            2,
            0,
            "Null or empty values.",
            "Expected 0 violating rows but found 2",
        ),
        (
            "numeric_values",
            "Age",
            "failed",
            2,
            0,
            "Values that cannot be read as a number.",
            "Expected 0 violating rows but found 2",
        ),
    ]


@pytest.mark.parametrize(
    ("row_count", "statuses"),
    [
        (0, "failed failed failed"),
        (4, "failed failed failed"),
        (5, "passed failed passed"),
        (6, "passed passed passed"),
    ],
)
def test_row_count_checks_at_threshold_boundaries(spark, row_count, statuses):
    suite = Suite.of(MinRows(5), MinRowCount(5), MinRowCount(5, strict=False))
    assert [
        row.status for row in report(spark.range(row_count), suite).collect()
    ] == statuses.split()


def test_failure_details_include_expected_and_observed_values(people):
    suite = Suite.of(
        MinRows(9),
        MinRowCount(),
        ColumnCount(4),
        ExpectedColumns(("name", "Age", "5%", "name")),
    )
    assert [row.detail for row in report(people, suite).collect()] == [
        "Expected at least 9, but got 4 rows.",
        "Expected at least 5 rows but found only 4 rows",
        "Expected 4 columns but found 3 columns",
        "Missing columns: name, 5%",
    ]


def test_ungated_suite_reports_missing_column_as_error_and_runs_other_checks(people):
    results = report(people.drop("Age"), Suite.from_entry(RULE_ENTRY)).collect()
    assert [(row.status, row.observed) for row in results] == [
        ("passed", 4),
        ("failed", 1),
        ("failed", 2),
        ("error", None),
    ]


def test_failed_schema_gate_skips_other_checks_without_reading_data(spark):
    results = report(
        create_unreadable_df(spark), Suite.from_entry(RULE_ENTRY, gated=True)
    ).collect()
    assert [row.status for row in results] == [
        "skipped",
        "failed",
        "skipped",
        "skipped",
    ]


def test_bounded_count_avoids_full_scan(spark):
    assert (
        report(spark.range(10**15, numPartitions=2), Suite.of(MinRowCount()))
        .first()
        .observed
        == 6
    )


def test_probe_stops_at_first_violation(spark):
    huge_df = spark.range(10**15, numPartitions=2).selectExpr(
        "if(id = 3, NULL, 'x') AS a", "if(id > 900, 'x', '1') AS b"
    )
    suite = Suite.of(
        MinRowCount(),
        ValueCheck(NOT_NULL, "a"),
        ValueCheck(IS_NUMERIC, "b"),
        ValueCheck(NOT_NULL, "c"),
    )
    results = [(row.status, row.observed) for row in probe(huge_df, suite).collect()]
    assert results == [("passed", 6), ("failed", 1), ("failed", 1), ("error", None)]


def test_probe_detects_violation_in_last_row(spark):
    df = spark.range(1000, numPartitions=20).selectExpr("id", "nullif(id, 999) AS last")
    assert [
        row.observed
        for row in probe(df, Suite.on_columns(NOT_NULL, ["id", "last"])).collect()
    ] == [0, 1]


def test_report_uses_one_scan_one_shuffle_and_no_python_udfs(spark, odd_folder):
    df = spark.read.parquet(f"{odd_folder}/contacts.parquet")
    suite = Suite.from_entry(
        {
            "min_rows": 2,
            "mandatory_values": ["name", "age"],
            "is_numeric": ["age", "balance"],
        }
    )
    plan = get_physical_plan(report(df, suite))
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "Python" not in plan
    )
    assert "ReadSchema: struct<name:string,age:string,balance:string>" in plan


def test_single_pass_counts_match_individual_check_counts(spark, odd_folder):
    df = spark.read.parquet(f"{odd_folder}/contacts.parquet")
    suite = Suite.from_entry(
        {rule.name: ["name", "age", "updated_at"] for rule in RuleBook()}
    )
    individual_counts = [
        violations(df, Suite.of(check)).count() for check in suite.checks
    ]
    assert [row.observed for row in report(df, suite).collect()] == individual_counts


def test_null_predicates_are_pushed_down(spark, odd_folder):
    df = spark.read.parquet(f"{odd_folder}/contacts.parquet")
    plan = get_physical_plan(
        violations(df, Suite.on_columns(NOT_NULL, ["name", "age"]))
    )
    assert (
        "PushedFilters: [Or(IsNull(name),IsNull(age))]" in plan
        and "Exchange" not in plan
    )


def test_handles_special_characters_and_collisions_in_column_names(spark):
    df = create_df(
        spark, [(None, "x", None, "1")], "a string, b string, c string, d string"
    )
    df = df.toDF("First Name", "a.b", "tick`", "check_name")
    suite = Suite.from_column_rules(
        {name: ["not_null", "is_numeric"] for name in df.columns}
    )
    assert [row.observed for row in report(df, suite).collect()] == [
        1,
        0,
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert (
        with_failure_reasons(df, suite).first().reasons
        == "First Name_not_null,a.b_is_numeric,tick`_not_null"
    )
    assert failure_samples(df, suite, order_by=["a.b"]).count() == 3


def test_failure_samples_returns_first_violating_rows_per_check(spark):
    df = spark.range(100, numPartitions=7).selectExpr(
        "99 - id AS id", "string(NULL) AS a", "nullif(id, 5) AS b"
    )
    samples_df = failure_samples(
        df, Suite.on_columns(NOT_NULL, ["id", "a", "b"]), order_by=["id"]
    )
    assert collect_sorted(samples_df.select("column_name", "record.id")) == [
        *[("a", i) for i in range(10)],
        ("b", 94),
    ]


def test_probe_scans_input_at_most_twice(spark):
    trailing_null_exprs = [
        f"if(id >= {7000 + 150 * index}, NULL, id) AS c{index}" for index in range(6)
    ]
    df = spark.range(8000, numPartitions=8).selectExpr(*trailing_null_exprs, "id")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result_df = probe(
        df.mapInArrow(count_rows, df.schema), Suite.on_columns(NOT_NULL, df.columns)
    )
    assert [row.observed for row in result_df.collect()] == [1] * 6 + [0]
    assert rows_read.value <= 2 * 8000


def test_suite_scales_to_hundreds_of_checks(spark):
    df = spark.range(300).selectExpr(
        *[f"if(id = {index}, 'x', string(id)) AS c{index}" for index in range(300)]
    )
    suite = Suite.from_entry({"not_null": df.columns, "is_numeric": df.columns})
    assert [row.observed for row in report(df, suite).collect()] == [0] * 300 + [
        1
    ] * 300
    assert violations(df, suite).count() == 300


def test_registered_rules_work_in_both_rule_formats(people):
    rules = RuleBook()
    rules.register("short", lambda value: F.length(value) > 2, "Long values.")
    for suite in (
        Suite.from_entry({"short": ["Name"]}, rules),
        Suite.from_column_rules({"Name": ["short"]}, rules=rules),
    ):
        assert collect_sorted(report(people, suite).select("observed", "message")) == [
            (1, "Long values.")
        ]
    with pytest.raises(ConfigurationError, match="Unknown rule 'short'"):
        Suite.from_entry({"short": ["Name"]})


@pytest.mark.parametrize("name", ["not_null", "min_rows", "s3_path"])
def test_register_rejects_duplicate_or_reserved_rule_names(name):
    with pytest.raises(ConfigurationError, match="already taken"):
        RuleBook().register(name, F.isnull, "Again.")


@pytest.mark.parametrize(
    "validations",
    [
        '{"Name": ["not_null"',
        "[]",
        '{"Name": "not_null"}',
        '{"Name": ["is_unique"]}',
        '{"Name": ["column_count"]}',
    ],
)
def test_invalid_column_rules_are_rejected(validations):
    with pytest.raises(ConfigurationError):
        Suite.from_column_rules(validations)


def test_null_and_duplicate_settings_are_ignored():
    suite = Suite.from_entry(
        {"min_rows": None, "not_null": ["a", None, "a"], "numeric_values": []}
    )
    assert suite.checks == (ValueCheck(NOT_NULL, "a"),)


def test_empty_suite_returns_no_results(people):
    assert (
        report(people, Suite.of()).count()
        == violations(people, Suite.of()).count()
        == 0
    )


def test_require_passed_raises_on_failed_checks(people):
    require_passed(report(people, Suite.of(MinRows(1))))
    with pytest.raises(
        ChecksFailed, match="mandatory_values on Name, numeric_values on Age"
    ):
        require_passed(report(people, Suite.from_entry(RULE_ENTRY)))
