"""Check results aggregated by dataset and arrival date.

The input is first aggregated to one row per dataset and day, so window partitions are bounded by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import (
    NAME_REQUIRED_CHECK,
    AGE_NUMERIC_CHECK,
    ROW_SUITE,
    read_contacts,
)
from feedgate.operators.evaluate import aggregate_violations, evaluate_suite
from feedgate.plans.suite import Suite
from feedgate.sinks.keyed_table import KeyedTable

_DAILY_KEYS = ("dataset_name", "landed_on")
_HISTORY_SCHEMA = (
    "dataset_name string, landed_on date, check_name string, column_name string, row_count bigint, "
    "observed bigint, status string, run_no int"
)


def with_arrival_date(df: DataFrame) -> DataFrame:
    return df.withColumn("landed_on", F.col("landed_at").cast("date"))


def compute_daily_rates(
    df: DataFrame, suite: Suite, trailing_days: int = 7
) -> DataFrame:
    """Return ``aggregate_violations`` per dataset and day, with the daily and trailing invalid rates."""
    window_sql = (
        "OVER (PARTITION BY dataset_name ORDER BY unix_date(landed_on) "
        f"RANGE BETWEEN {int(trailing_days) - 1} PRECEDING AND CURRENT ROW)"
    )
    return aggregate_violations(with_arrival_date(df), suite, _DAILY_KEYS).selectExpr(
        "*",
        "invalid_rows / row_count AS invalid_rate",
        f"sum(invalid_rows) {window_sql} / sum(row_count) {window_sql} AS trailing_rate",
    )


class ReportHistory:
    """Daily check results persisted across runs. Each run upserts only the results it recomputes."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, _HISTORY_SCHEMA, [*_DAILY_KEYS, "check_name", "column_name"]
        )

    def record(self, df: DataFrame, suite: Suite, run_no: int) -> None:
        """Run the suite's value checks on ``df``, which should contain complete days, and upsert the results."""
        results = evaluate_suite(
            with_arrival_date(df), Suite.of(*suite.value_checks), _DAILY_KEYS
        )
        self._table.upsert(
            results.selectExpr("*", "inline(checks)", f"{int(run_no)} AS run_no")
        )

    def read(self) -> DataFrame:
        return self._table.read()


def daily_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's invalid contact rate per arrival date and over the trailing week."""
    return compute_daily_rates(read_contacts(spark, data_dir), ROW_SUITE).selectExpr(
        "dataset_name",
        "landed_on",
        "row_count",
        f"{NAME_REQUIRED_CHECK.label} AS missing_names",
        f"{AGE_NUMERIC_CHECK.label} AS bad_ages",
        "invalid_rows",
        "invalid_rate",
        "trailing_rate AS week_rate",
    )
