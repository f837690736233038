"""Approximate profiles with known error. Each shuffles one fixed-size sketch per group and task, never raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    ROW_SUITE,
    unpivot_contacts,
    read_contacts,
)
from feedgate.functions.columns import quoted
from feedgate.functions.values import as_finite_double, is_castable_to_double
from feedgate.operators.evaluate import evaluate_suite
from feedgate.plans.checks import ValueCheck
from feedgate.plans.rules import IS_NUMERIC, NOT_NULL
from feedgate.plans.suite import Suite
from feedgate.profiling.exact import COLUMN_GROUP_KEYS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile estimate is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# The error of a frequent-items count is at most 3.5 / _MAX_TRACKED_VALUES of the total count.
_MAX_TRACKED_VALUES = 4096


def estimate_distinct(
    df: DataFrame, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the non-null count and approximate distinct count per ``group_key`` and column.

    Rows with a null ``group_key`` hold the totals across all groups, merged from the same sketches.
    """

    def build_sketch(column: str) -> Column:
        # The sketch ignores empty strings, which count as values here, so hash the values first.
        value_hash = F.when(F.isnotnull(quoted(column)), F.xxhash64(quoted(column)))
        return F.struct(
            F.lit(column),
            F.count(quoted(column)),
            F.hll_sketch_agg(value_hash, _HLL_BITS),
        )

    # Aggregate to one row per group, not per group and column, so a task's sketches stay in its hash table.
    sketches_df = (
        df.groupBy(group_key)
        .agg(F.array(*map(build_sketch, columns)).alias("sketches"))
        .selectExpr(group_key, "inline(sketches) AS (column_name, value_count, sketch)")
    )
    return sketches_df.groupingSets(
        [[group_key, "column_name"], ["column_name"]], group_key, "column_name"
    ).agg(
        F.expr("sum(value_count) AS value_count"),
        F.expr(
            "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(value_count)) AS approx_distinct"
        ),
    )


def estimate_quantiles(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count of finite values and their approximate 1st, 50th and 99th percentiles per group."""
    quantiles_df = (
        values_df.withColumn("number", as_finite_double("value"))
        .groupBy(*keys)
        .agg(
            F.expr("count(number) AS value_count"),
            F.expr(
                f"percentile_approx(number, array(0.01, 0.5, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
    )
    return quantiles_df.selectExpr(
        *keys,
        "value_count",
        "quantiles[0] AS p01",
        "quantiles[1] AS p50",
        "quantiles[2] AS p99",
    )


def estimate_frequent_non_numeric_values(
    values_df: DataFrame, keys: Sequence[str], min_share: float = 0.015
) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of each group's non-null, non-numeric values."""
    num_candidates = min(int(1 / min_share) + 1, _MAX_TRACKED_VALUES)
    top_k_df = (
        values_df.filter(~is_castable_to_double("value"))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS bad_total"),
            F.expr(
                f"approx_top_k(value, {num_candidates}, {_MAX_TRACKED_VALUES}) AS frequent"
            ),
        )
    )
    return top_k_df.selectExpr(
        *keys, "inline(frequent) AS (bad_value, approx_count)", "bad_total"
    ).filter(F.col("approx_count") >= F.col("bad_total") * min_share)


def estimate_violation_rates(
    df: DataFrame, suite: Suite, id_column: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the violation rate of each value check, sampling each row with probability ``fraction``.

    Rows are sampled by the hash of ``id_column``, so the sample does not depend on how the table is partitioned.
    """
    sample_df = df.filter(F.xxhash64(F.lit(seed), id_column) / 2.0**64 + 0.5 < fraction)
    results_df = evaluate_suite(sample_df, Suite.of(*suite.value_checks)).selectExpr(
        "row_count AS sampled_rows", "inline(checks)"
    )
    return results_df.selectExpr(
        "check_name",
        "column_name",
        "sampled_rows",
        "try_divide(observed, sampled_rows) AS estimated_rate",
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality per dataset and overall, to identify keys, constants and low-cardinality columns."""
    return estimate_distinct(
        read_contacts(spark, data_dir), "dataset_name", TEXT_COLUMNS
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age and balance quantiles per dataset, for configuring range checks."""
    return estimate_quantiles(
        unpivot_contacts(spark, data_dir, NUMERIC_COLUMNS), COLUMN_GROUP_KEYS
    )


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placeholder values that cause most numeric rule violations across all datasets."""
    return estimate_frequent_non_numeric_values(
        unpivot_contacts(spark, data_dir, NUMERIC_COLUMNS), ["column_name"]
    )


def sampled_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four value rules on a 10% sample of the contacts, as a cheap preview of a full validation."""
    suite = ROW_SUITE + Suite.of(
        ValueCheck(NOT_NULL, "name"), ValueCheck(IS_NUMERIC, "age")
    )
    return estimate_violation_rates(
        read_contacts(spark, data_dir), suite, "row_id", fraction=0.1
    )
