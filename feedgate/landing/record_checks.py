"""Apply value checks to landed records, where each file has its own checks and column layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import with_column_no_inline
from feedgate.functions.csv_fields import (
    find_column_position,
    split_raw_fields,
    value_at,
)
from feedgate.plans.rules import RuleBook


def resolve_check_positions(checks_col: str, header_col: str) -> Column:
    """Add ``field_no`` to each (check_name, column_name) struct: the column's header position, or null if absent."""
    return F.transform(
        checks_col,
        lambda check: check.withField(
            "field_no", find_column_position(header_col, check.column_name)
        ),
    )


def find_violating_records(
    records: DataFrame, rules: RuleBook | None = None
) -> DataFrame:
    """Return one row per record and failed check, with the ``check_name``, ``column_name`` and ``value``.

    ``records`` must have ``line_text`` and a ``checks`` array from :func:`resolve_check_positions`.
    Each line is split once regardless of the number of checks, and only checked fields are unquoted.
    """
    rules = rules or RuleBook()
    cells = records.withColumn("fields", split_raw_fields("line_text")).selectExpr(
        "*", "inline(checks)"
    )
    cells = with_column_no_inline(
        cells.filter("field_no IS NOT NULL"), "value", value_at("fields", "field_no")
    )
    return cells.filter(rules.violated(F.col("check_name"), F.col("value"))).drop(
        "checks", "fields"
    )
