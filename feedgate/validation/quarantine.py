"""Split a table into accepted rows and quarantined rows with their failure reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import ROW_SUITE, read_contacts
from feedgate.operators.evaluate import with_failure_reasons
from feedgate.plans.rules import IS_NUMERIC
from feedgate.plans.suite import Suite
from feedgate.storage import join_path
from feedgate.workspace import new_folder_path, save_table

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def with_destination(df: DataFrame, suite: Suite) -> DataFrame:
    """Add the failure ``reasons`` and a ``destination`` column derived from them."""
    destination = F.expr(f"if(reasons IS NULL, '{ACCEPTED}', '{QUARANTINE}')")
    return with_failure_reasons(df, suite).withColumn("destination", destination)


def split_rows(df: DataFrame, suite: Suite, output_path: str) -> DataFrame:
    """Write the partitions ``destination=accepted`` and ``destination=quarantine`` under ``output_path/rows``.

    Both come from a single write, so the input is read once, each row lands in exactly one partition,
    and a rerun overwrites both even if one is now empty. Returns the saved table; filtering it on
    ``destination`` prunes the other partition.
    """
    return save_table(
        with_destination(df, suite),
        join_path(output_path, "rows"),
        replace=True,
        partition_by=["destination"],
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine contacts that lack a name or a numeric age, or whose balance is not a plain number."""
    suite = ROW_SUITE + Suite.on_columns(IS_NUMERIC, ["balance"])
    routed_df = split_rows(
        read_contacts(spark, data_dir), suite, new_folder_path(spark, "quarantine")
    )
    return routed_df.select(
        "row_id", "destination", "reasons", "name", "age", "balance"
    )
