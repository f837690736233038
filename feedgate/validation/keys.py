"""Key checks: uniqueness within a delivery and referential integrity against the accounts table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import BATCH_KEYS, read_contacts
from feedgate.functions.values import empty_as_null, fold_spelling
from feedgate.operators.skew import salted_join
from feedgate.sources.tables import read_table


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    row_id_column: str,
) -> DataFrame:
    """Return duplicate keys, labeled 'repeat' if their rows agree on ``compare_columns`` and 'conflict' otherwise.

    Pre-aggregating by the whole record mitigates skew by spreading a hot key's rows across tasks.
    """
    variants_df = df.groupBy(*keys, *compare_columns).agg(
        F.count("*").alias("copies"), F.min(row_id_column).alias("first_row_id")
    )
    return (
        variants_df.groupBy(*keys)
        .agg(
            F.expr("sum(copies) AS occurrences"),
            F.expr("min(first_row_id) AS first_row_id"),
            F.expr("count(*) AS variants"),
        )
        .filter("occurrences > 1")
        .selectExpr("*", "if(variants = 1, 'repeat', 'conflict') AS kind")
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account numbers that occur more than once within a delivery."""
    keyed_df = read_contacts(spark, data_dir).filter("account_no != ''")
    return find_duplicate_keys(
        keyed_df,
        [*BATCH_KEYS, "account_no"],
        ["name", "age", "address", "balance", "joined_on"],
        "row_id",
    )


def match_accounts(contacts_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Join contacts to accounts on the exact account number, compare normalized names and add the ``outcome``.

    The join is salted because missing and placeholder account numbers skew the join key.
    """
    normalized_contacts_df = contacts_df.withColumn(
        "folded_name", empty_as_null(fold_spelling("name"))
    )
    lookup_df = accounts_df.select(
        "account_no",
        F.lit(True).alias("known"),
        empty_as_null(fold_spelling("name")).alias("known_name"),
    )
    outcome_expr = """CASE
        WHEN account_no IS NULL OR account_no = '' THEN 'missing_key'
        WHEN known IS NULL THEN 'unknown_key'
        WHEN folded_name IS NULL OR known_name IS NULL THEN 'name_unchecked'
        WHEN folded_name != known_name THEN 'name_differs'
        ELSE 'matched' END"""
    joined_df = salted_join(
        normalized_contacts_df, lookup_df, ["account_no"], ["row_id"], "left"
    )
    return joined_df.withColumn("outcome", F.expr(outcome_expr)).drop(
        "known", "known_name", "folded_name"
    )


def database_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct keys per dataset and account lookup outcome."""
    outcomes_df = match_accounts(
        read_contacts(spark, data_dir), read_table(spark, data_dir, "accounts")
    )
    return outcomes_df.groupBy("dataset_name", "outcome").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT nullif(account_no, '')) AS key_count"),
        F.expr("min(row_id) AS first_row_id"),
    )
