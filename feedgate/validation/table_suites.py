"""Predefined validation suites for the contacts and accounts tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import TEXT_COLUMNS, unpivot_contacts, read_contacts
from feedgate.functions.values import as_date, as_double
from feedgate.operators.evaluate import probe, report
from feedgate.plans.checks import FAILED, MinRowCount, ValueCheck
from feedgate.plans.rules import (
    BUILT_IN_RULES,
    IS_NUMERIC,
    MANDATORY_VALUES,
    NOT_NULL,
    NUMERIC_VALUES,
    RuleBook,
)
from feedgate.plans.suite import Suite
from feedgate.sources.tables import read_table


def count_violations(values_df: DataFrame, *group_by: str | Column) -> DataFrame:
    """Return ``row_count`` and the violation count for ``value`` per group, in one column per built-in rule."""
    value = F.col("value")
    counts = [
        F.count_if(rule.violated(value)).alias(rule.name) for rule in BUILT_IN_RULES
    ]
    return values_df.groupBy(*group_by).agg(F.count("*").alias("row_count"), *counts)


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the four value rules per dataset and text column."""
    return count_violations(
        unpivot_contacts(spark, data_dir, TEXT_COLUMNS), "dataset_name", "column_name"
    )


def typed_table_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the value rules on the accounts before export. Numbers are checked by value, not by string representation."""
    accounts_df = read_table(spark, data_dir, "accounts")
    numeric_columns = ["account_no", "age", "balance", "interest_rate"]
    suite = Suite.from_entry(
        {
            NOT_NULL.name: accounts_df.columns,
            MANDATORY_VALUES.name: accounts_df.columns,
            NUMERIC_VALUES.name: numeric_columns,
            IS_NUMERIC.name: numeric_columns,
        }
    )
    return report(accounts_df, suite).select(
        "column_name", "check_name", "observed", "status"
    )


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight built-in checks on each dataset in one pass, with a readable message for each failure."""
    entry = {
        "expected_columns": ["name", "age", "address"],
        "column_count": 11,
        "min_rows": 100,
        "min_row_count": 5,
        "not_null": ["updated_at"],
        "mandatory_values": ["name"],
        "numeric_values": ["age"],
        "is_numeric": ["balance"],
    }
    return report(
        read_contacts(spark, data_dir),
        Suite.from_entry(entry, gated=True),
        by=["dataset_name"],
    )


def build_contact_rule_book() -> RuleBook:
    """Return the built-in rules plus three custom contact rules. Nulls pass all three custom rules."""
    rules = RuleBook()
    rules.register("non_negative", lambda text: as_double(text) < 0, "Negative values.")
    rules.register(
        "plausible_age",
        lambda text: ~as_double(text).between(0, 120),
        "Implausible ages.",
    )
    rules.register(
        "iso_date",
        lambda text: text.isNotNull() & as_date(text).isNull(),
        "Invalid dates.",
    )
    return rules


def custom_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check results per dataset for a rule set that combines custom rules with a built-in one."""
    rule_set = {
        "balance": ["non_negative"],
        "age": ["plausible_age"],
        "joined_on": ["iso_date"],
        "name": ["not_null"],
    }
    suite = Suite.from_column_rules(rule_set, rules=build_contact_rule_book())
    report_df = report(read_contacts(spark, data_dir), suite, by=["dataset_name"])
    return report_df.select(
        "dataset_name", "check_name", "column_name", "observed", "status", "message"
    )


def preflight_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pass/fail preflight checks on the contacts, stopping each scan as soon as its result is known."""
    suite = Suite.of(
        MinRowCount(),
        ValueCheck(NOT_NULL, "row_id"),
        ValueCheck(NOT_NULL, "name"),
        ValueCheck(MANDATORY_VALUES, "dataset_name"),
        ValueCheck(IS_NUMERIC, "age"),
    )
    results_df = probe(read_contacts(spark, data_dir), suite)
    return results_df.selectExpr(
        "check_name", "column_name", "observed", f"status = '{FAILED}' AS failed"
    )
