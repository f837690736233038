"""List all contact rows that violate a rule, so that data owners can fix them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgate.contacts import NUMERIC_COLUMNS, read_contacts
from feedgate.operators.evaluate import violations
from feedgate.plans.rules import (
    IS_NUMERIC,
    MANDATORY_VALUES,
    NOT_NULL,
    NUMERIC_VALUES,
    Rule,
)
from feedgate.plans.suite import Suite


def find_violating_rows(df: DataFrame, rule: Rule, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and the full row, once for each of ``columns`` in which the row violates ``rule``."""
    return violations(df, Suite.on_columns(rule, columns)).select(
        "column_name", "record.*"
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose name, age or update timestamp is null. Empty strings pass."""
    return find_violating_rows(
        read_contacts(spark, data_dir), NOT_NULL, ["name", "age", "updated_at"]
    )


def mandatory_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose account number, name or address is null or empty. Values are not trimmed."""
    return find_violating_rows(
        read_contacts(spark, data_dir),
        MANDATORY_VALUES,
        ["account_no", "name", "address"],
    )


def numeric_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose age or balance is null or cannot be parsed as a double."""
    return find_violating_rows(
        read_contacts(spark, data_dir), NUMERIC_VALUES, NUMERIC_COLUMNS
    )


def plain_number_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose age or balance is present but not formatted as a plain number."""
    return find_violating_rows(
        read_contacts(spark, data_dir), IS_NUMERIC, NUMERIC_COLUMNS
    )
