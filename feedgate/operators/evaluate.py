"""Evaluate a check suite against a DataFrame.

All checks in a suite share a single table scan, and only counts or samples are shuffled.
The exception is :func:`probe`, which may stop early and scans at most twice.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.errors import ChecksFailed, ConfigurationError
from feedgate.functions.columns import ColumnOrName, any_of, quoted
from feedgate.functions.values import empty_as_null
from feedgate.operators.ranking import get_top_n_rows
from feedgate.plans.checks import ERROR, FAILED, PASSED, Check, MinRowCount, ValueCheck
from feedgate.plans.suite import Suite

SAMPLE_SIZE = 10
REPORT_SCHEMA = (
    "check_name string, column_name string, status string, observed bigint, expected bigint, "
    "message string, detail string"
)

_PROBE_ROW_LIMIT = 100
_SPECS_SCHEMA = (
    "array<struct<name: string, column: string, blocked: string, expected: bigint, "
    "lowest: bigint, highest: bigint, message: string, detail_format: string>>"
)
_PASS_CONDITION_SQL = (
    "observed BETWEEN spec.lowest AND coalesce(spec.highest, observed)"
)
_CHECK_RESULTS_SQL = f"""zip_with(_specs, _observed, (spec, observed) -> named_struct(
    'check_name', spec.name,
    'column_name', spec.column,
    'status', coalesce(spec.blocked, if({_PASS_CONDITION_SQL}, '{PASSED}', '{FAILED}')),
    'observed', observed,
    'expected', spec.expected,
    'message', CASE WHEN spec.blocked = '{ERROR}' THEN 'Column not found.' WHEN NOT {_PASS_CONDITION_SQL} THEN spec.message END,
    'detail', CASE WHEN NOT {_PASS_CONDITION_SQL} THEN printf(spec.detail_format, spec.expected, observed) END
)) AS checks"""


def report(df: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Return one result row per check, for the whole table or for each ``by`` group.

    ``status`` is passed, failed, skipped (by the suite's gate) or error (column not found). ``message`` is the
    check's message and ``detail`` adds the numbers; both are null for passed checks. Supports streaming DataFrames.
    """
    return evaluate_suite(df, suite, by).select(*map(quoted, by), F.inline("checks"))


def evaluate_suite(df: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`report`, but return one row per group with its ``row_count`` and a ``checks`` array of results.

    ``row_count`` is capped when the checks need only the first few rows, or none.
    """
    return _evaluate_checks(df, suite, by, known={})


def probe(df: DataFrame, suite: Suite) -> DataFrame:
    """Return a fast report in which a value check's ``observed`` is 1 if any row violates it and 0 otherwise.

    The first scan stops after ``_PROBE_ROW_LIMIT`` violating rows. If it hits that limit, the checks with no
    violations so far share a second scan, in which Parquet statistics let null checks skip most of the data.
    """
    blocked = suite.blocked(df.schema)
    conditions = {
        check: check.violated(df.schema)
        for check in suite.value_checks
        if check not in blocked
    }
    violating_rows = (
        df.filter(any_of(conditions.values()))
        .select(*conditions.values())
        .take(_PROBE_ROW_LIMIT)
        if conditions
        else []
    )
    known = {
        check: int(any(row[index] for row in violating_rows))
        for index, check in enumerate(conditions)
    }
    unresolved = {
        check: condition for check, condition in conditions.items() if not known[check]
    }
    if unresolved and len(violating_rows) == _PROBE_ROW_LIMIT:
        counts = (
            df.filter(any_of(unresolved.values()))
            .agg(*map(F.count_if, unresolved.values()))
            .first()
        )
        known |= {check: min(count, 1) for check, count in zip(unresolved, counts)}
    return _evaluate_checks(df, suite, (), known).select(F.inline("checks"))


def require_passed(suite_report: DataFrame) -> None:
    """Raise :class:`ChecksFailed` if any check failed or errored, listing up to ``SAMPLE_SIZE`` of them."""
    failed_checks = suite_report.filter(F.col("status").isin(FAILED, ERROR)).take(
        SAMPLE_SIZE
    )
    if failed_checks:
        names = [
            " on ".join(filter(None, (row.check_name, row.column_name)))
            for row in failed_checks
        ]
        raise ChecksFailed(f"These checks did not pass: {', '.join(names)}")


def is_invalid(df: DataFrame, suite: Suite) -> Column:
    """Return a boolean column that is true for rows of ``df`` that violate any of the suite's value checks."""
    return any_of(_build_violation_conditions(df, suite).values())


def with_failure_reasons(df: DataFrame, suite: Suite) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated labels of the violated value checks, or null if none."""
    labels = [
        F.when(condition, check.label)
        for check, condition in _build_violation_conditions(df, suite).items()
    ]
    return df.withColumn("reasons", empty_as_null(F.concat_ws(",", *labels)))


def aggregate_violations(
    df: DataFrame, suite: Suite, by: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Return ``row_count``, ``invalid_rows``, a violation count per value check label and ``extra_aggs`` per group."""
    conditions = _build_violation_conditions(df, suite)
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if(any_of(conditions.values())).alias("invalid_rows"),
        *[
            F.count_if(condition).alias(check.label)
            for check, condition in conditions.items()
        ],
        *extra_aggs,
    )


def violations(df: DataFrame, suite: Suite) -> DataFrame:
    """Return ``check_name``, ``column_name`` and ``record`` for each input row and value check it violates.

    The input row is nested in a struct to avoid column name collisions. No shuffle is required.
    """
    conditions = _build_violation_conditions(df, suite)
    violation_structs = [
        F.when(
            condition,
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(check.column).alias("column_name"),
            ),
        )
        for check, condition in conditions.items()
    ]
    violation_array = F.array(*violation_structs).cast(
        "array<struct<check_name: string, column_name: string>>"
    )
    return (
        df.filter(any_of(conditions.values()))
        .select(F.inline(violation_array), F.struct("*").alias("record"))
        .filter("check_name IS NOT NULL")
    )


def failure_samples(
    df: DataFrame, suite: Suite, order_by: Sequence[str] = (), size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` :func:`violations` of each check, with their rank in ``place``.

    Rows are sorted by ``order_by``, or by all columns if it is empty, so the sample is deterministic.
    """
    sort_columns = [f"record.{quoted(name)}" for name in order_by] or ["record"]
    return get_top_n_rows(
        violations(df, suite), ["check_name", "column_name"], sort_columns, size
    )


def _build_violation_conditions(
    df: DataFrame, suite: Suite
) -> dict[ValueCheck, Column]:
    schema = df.schema
    missing_columns = [
        check.column for check in suite.value_checks if check.column not in schema.names
    ]
    if missing_columns:
        raise ConfigurationError(
            f"The table has no column named {', '.join(map(repr, missing_columns))}."
        )
    return {check: check.violated(schema) for check in suite.value_checks}


def _evaluate_checks(
    df: DataFrame, suite: Suite, by: Sequence[str], known: Mapping[Check, int]
) -> DataFrame:
    """Compute metrics for checks that are neither blocked nor ``known`` in one aggregation, then assign statuses."""
    schema = df.schema
    group_columns = list(map(quoted, by))
    blocked = suite.blocked(schema)
    precomputed = {**known, **dict.fromkeys(blocked)}
    metrics = [
        precomputed[check] if check in precomputed else check.observe(schema)
        for check in suite.checks
    ]
    checks_needing_scan = [
        check
        for check, metric in zip(suite.checks, metrics)
        if isinstance(metric, Column)
    ]
    if (
        not by
        and not df.isStreaming
        and all(isinstance(check, MinRowCount) for check in checks_needing_scan)
    ):
        df = df.limit(
            max((check.rows_needed for check in checks_needing_scan), default=0)
        )
    metrics_array = F.array(*map(F.lit, metrics)).cast("array<bigint>")
    # Pass all thresholds and messages as a single literal to keep query planning cheap for large suites.
    specs_json = json.dumps(
        [_build_check_spec(check, schema, blocked.get(check)) for check in suite.checks]
    )
    return (
        df.groupBy(*group_columns)
        .agg(F.count("*").alias("row_count"), metrics_array.alias("_observed"))
        .withColumn("_specs", F.from_json(F.lit(specs_json), _SPECS_SCHEMA))
        .selectExpr(*group_columns, "row_count", _CHECK_RESULTS_SQL)
    )


def _build_check_spec(
    check: Check, schema: StructType, blocked_status: str | None
) -> dict[str, str | int | None]:
    lower_bound, upper_bound = check.passing_range()
    return {
        "name": check.name,
        "column": check.column,
        "blocked": blocked_status,
        "expected": check.expected,
        "lowest": lower_bound,
        "highest": upper_bound,
        "message": check.message,
        "detail_format": check.detail_format(schema),
    }
