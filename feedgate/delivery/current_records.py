"""Maintain the latest record per account with incremental upserts, and compare snapshots between dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import RUN_DATE, ROW_SUITE, read_contacts
from feedgate.dialects import LOSSLESS_FEED
from feedgate.functions.values import empty_as_null
from feedgate.operators.evaluate import is_invalid, with_failure_reasons
from feedgate.operators.ranking import get_latest_rows
from feedgate.plans.rules import MANDATORY_VALUES
from feedgate.plans.suite import Suite
from feedgate.sinks.folders import write_feed
from feedgate.sinks.keyed_table import KeyedTable
from feedgate.sources.csv import read_delimited
from feedgate.storage import join_path
from feedgate.workspace import new_folder_path, save_table

KEY = "account_no"
# The current record is the most recently updated one. Null timestamps sort as oldest, and row_id breaks ties.
RECENCY_COLUMNS = ("updated_at", "row_id")

_CURRENT_SCHEMA = (
    "account_no string, row_id bigint, dataset_name string, updated_at timestamp_ntz, "
    "name string, age string, address string, balance string"
)


class CurrentContacts:
    """Table of the latest valid record per account. Merges are idempotent and handle late or out-of-order loads."""

    def __init__(self, spark: SparkSession, base_dir: str, suite: Suite = ROW_SUITE):
        self._table = KeyedTable(
            spark, join_path(base_dir, "current"), _CURRENT_SCHEMA, [KEY]
        )
        self._set_aside = join_path(base_dir, "set_aside")
        self._suite = suite + Suite.on_columns(MANDATORY_VALUES, [KEY])

    def merge(self, load_df: DataFrame, load_name: str) -> None:
        """Upsert new accounts and accounts with a newer record in the load. Other accounts are not rewritten.

        Invalid rows and rows without a key are quarantined in ``set_aside/load=<load_name>`` with failure reasons.
        """
        invalid_condition = is_invalid(load_df, self._suite)
        quarantined_df = with_failure_reasons(
            load_df.filter(invalid_condition), self._suite
        )
        save_table(
            quarantined_df,
            join_path(self._set_aside, f"load={load_name}"),
            replace=True,
        )
        current_df = self.read()
        candidates_df = get_latest_rows(
            load_df.filter(~invalid_condition).select(*current_df.columns),
            [KEY],
            RECENCY_COLUMNS,
        )
        current_versions_df = current_df.select(
            KEY, F.struct(*RECENCY_COLUMNS).alias("known")
        )
        is_new_or_updated = F.isnull("known") | (
            F.struct(*RECENCY_COLUMNS) > F.col("known")
        )
        self._table.upsert(
            candidates_df.join(current_versions_df, KEY, "left").filter(
                is_new_or_updated
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


def write_snapshot(
    df: DataFrame,
    as_of_date: date,
    output_dir: str,
    earlier: tuple[date, DataFrame] | None = None,
) -> DataFrame:
    """Save each account's latest record as of ``as_of_date`` to ``output_dir/snapshot_YYYYMMDD`` and return it.

    Pass a previous ``(date, snapshot)`` pair as ``earlier`` to read only the rows that landed after that date.
    """
    landed_date = F.col("landed_at").cast("date")
    df = df.filter(f"{KEY} != ''").filter(landed_date <= F.lit(as_of_date))
    if earlier:
        df = df.filter(landed_date > F.lit(earlier[0])).unionByName(earlier[1])
    return save_table(
        get_latest_rows(df, [KEY], RECENCY_COLUMNS),
        join_path(output_dir, f"snapshot_{as_of_date:%Y%m%d}"),
        replace=True,
    )


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the accounts added in ``new_df`` or changed in any of ``tracked_columns``, with their new values."""
    old_values_df = old_df.select(
        KEY, F.struct("row_id", *tracked_columns).alias("old")
    )
    changed_name_exprs = [
        F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
        for name in tracked_columns
    ]
    return (
        new_df.join(old_values_df, KEY, "left")
        .withColumn(
            "changed_columns",
            F.when(
                F.isnotnull("old"), empty_as_null(F.concat_ws(",", *changed_name_exprs))
            ),
        )
        .filter("old IS NULL OR changed_columns IS NOT NULL")
        .selectExpr(
            KEY,
            "if(old IS NULL, 'added', 'changed') AS change_type",
            "changed_columns",
            "old.row_id AS old_row_id",
            "row_id AS new_row_id",
            *tracked_columns,
        )
    )


def snapshot_delta_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a delta feed of the names, ages and addresses added or changed in August 2023, and read it back."""
    tracked_columns = ["name", "age", "address"]
    previous_date = date(2023, 7, 31)
    contacts_df = read_contacts(spark, data_dir).select(
        KEY, *RECENCY_COLUMNS, "landed_at", *tracked_columns
    )
    output_dir = new_folder_path(spark, "snapshots")
    old_df = write_snapshot(contacts_df, previous_date, output_dir)
    new_df = write_snapshot(
        contacts_df, RUN_DATE, output_dir, earlier=(previous_date, old_df)
    )
    delta_df = compare_snapshots(old_df, new_df, tracked_columns)
    path = write_feed(
        delta_df, join_path(output_dir, f"delta_{RUN_DATE:%Y%m%d}.csv"), LOSSLESS_FEED
    )
    return read_delimited(spark, path, LOSSLESS_FEED, delta_df.schema)
