"""Exact column profiles. Input is in long format: the grouping columns and a string column ``value``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import NUMERIC_COLUMNS, TEXT_COLUMNS, unpivot_contacts
from feedgate.functions.values import as_finite_double
from feedgate.operators.ranking import get_top_n_rows
from feedgate.plans.rules import IS_NUMERIC, NUMERIC_VALUES

COLUMN_GROUP_KEYS = ("dataset_name", "column_name")


def profile_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null, empty, blank, distinct and finite counts, maximum length and numeric range per group.

    Pre-aggregating by value spreads a large group across all tasks, gives the distinct count at no
    extra cost and parses each distinct string only once.
    """
    value_counts_df = (
        values_df.groupBy(*keys, "value")
        .count()
        .withColumn("number", as_finite_double("value"))
    )
    return value_counts_df.groupBy(*keys).agg(
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("sum(if(value = '', count, 0)) AS empty_count"),
        F.expr("sum(if(value != '' AND ltrim(value) = '', count, 0)) AS blank_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
        F.expr("sum(if(number IS NULL, 0, count)) AS finite_count"),
        F.expr("min(number) AS min_number"),
        F.expr("max(number) AS max_number"),
    )


def find_top_non_numeric_values(
    values_df: DataFrame, keys: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the ``n`` most frequent values per group that cannot be cast to double, including null."""
    value_counts_df = (
        values_df.filter(NUMERIC_VALUES.violated(F.col("value")))
        .groupBy(*keys, F.col("value").alias("bad_value"))
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count(DISTINCT batch_id) AS batch_count"),
        )
    )
    ranked_df = get_top_n_rows(
        value_counts_df,
        keys,
        [F.desc("occurrences"), F.asc_nulls_first("bad_value")],
        n,
    )
    return ranked_df.select(*keys, "place", "bad_value", "occurrences", "batch_count")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of every dataset."""
    return profile_values(
        unpivot_contacts(spark, data_dir, TEXT_COLUMNS), COLUMN_GROUP_KEYS
    )


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent invalid values in each dataset's numeric columns, for reporting to its sender."""
    return find_top_non_numeric_values(
        unpivot_contacts(spark, data_dir, NUMERIC_COLUMNS, "batch_id"),
        COLUMN_GROUP_KEYS,
    )


def numeric_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ages and balances on which the two numeric rules disagree, to assess switching between them."""
    value = F.col("value")
    mismatches_df = unpivot_contacts(spark, data_dir, NUMERIC_COLUMNS).filter(
        NUMERIC_VALUES.violated(value) != IS_NUMERIC.violated(value)
    )
    failing_rule = F.when(IS_NUMERIC.violated(value), IS_NUMERIC.name).otherwise(
        NUMERIC_VALUES.name
    )
    return mismatches_df.groupBy(
        "column_name", value.alias("raw_value"), failing_rule.alias("failing_rule")
    ).agg(
        F.expr("count(*) AS occurrences"),
        F.expr("count(DISTINCT dataset_name) AS dataset_count"),
    )
