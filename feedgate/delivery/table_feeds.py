"""Table exports: yearly files, month-end feeds, SQL summaries and lossless full extracts."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import read_contacts
from feedgate.dialects import LOSSLESS_FEED
from feedgate.functions.columns import with_column_no_inline
from feedgate.functions.paths import date_stamp
from feedgate.functions.workdays import MonthEndWindow
from feedgate.sinks.files import write_named_files
from feedgate.sinks.folders import read_feed_files, read_feeds, write_feed, write_feeds
from feedgate.sources.csv import read_delimited
from feedgate.sources.tables import read_table
from feedgate.sources.views import query_view
from feedgate.storage import Storage
from feedgate.workspace import new_folder_path

BRANCH_SUMMARY_SQL = """
SELECT branch,
       count(*) AS account_count,
       count_if(balance < 0) AS overdrawn_count,
       sum(balance) AS total_balance,
       min(opened_on) AS first_opened,
       max(updated_at) AS last_updated
FROM my_table_view
WHERE active
GROUP BY branch;
"""


def deliver_by_year(
    df: DataFrame, date_col: str, prefix: str, folder: str
) -> list[str]:
    """Write one ``<prefix>_YYYY.csv`` file per year of ``date_col``, and ``<prefix>_undated.csv`` for null dates.

    This feed's files from a previous run are overwritten, or moved aside if their year no longer has rows.
    """
    year = F.coalesce(F.date_format(date_col, "yyyy"), F.lit("undated"))
    file_names = write_named_files(
        df, F.concat(F.lit(f"{prefix}_"), year, F.lit(".csv")), folder
    )
    storage = Storage(df.sparkSession, folder)
    file_pattern = re.compile(rf"{re.escape(prefix)}_([+-]?[0-9]{{4,6}}|undated)\.csv")
    storage.set_aside(
        folder,
        set(filter(file_pattern.fullmatch, storage.children(folder))) - set(file_names),
    )
    return file_names


def deliver_month_ends(
    df: DataFrame,
    date_col: str,
    destination: str,
    window: MonthEndWindow = MonthEndWindow(),
    replace: bool = False,
) -> list[str]:
    """Write rows whose ``date_col`` falls in a month-end window to ``closing_<last workday of that month>.csv``."""
    closing_df = with_column_no_inline(
        df, "_closing_day", window.closing_day(F.col(date_col).cast("date"))
    )
    feed_name = F.concat(F.lit("closing_"), date_stamp("_closing_day"), F.lit(".csv"))
    in_window_df = closing_df.filter("_closing_day IS NOT NULL")
    return write_feeds(
        in_window_df, feed_name, destination, replace=replace, columns=df.columns
    )


def named_files_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts to one file per opening year and return control totals read back from each file."""
    accounts = read_table(spark, data_dir, "accounts")
    folder = new_folder_path(spark, "yearly-files")
    deliver_by_year(accounts, "opened_on", "accounts", folder)
    return (
        read_feed_files(spark, folder, accounts.schema)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(account_id) AS min_account_id"),
            F.expr("max(account_id) AS max_account_id"),
            F.expr("sum(balance) AS total_balance"),
        )
    )


def month_end_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-end feeds and return row counts, batch counts and date ranges per feed and dataset."""
    contacts = read_contacts(spark, data_dir)
    destination = new_folder_path(spark, "closing-feeds")
    deliver_month_ends(contacts, "landed_at", destination)
    return (
        read_feeds(spark, destination, contacts.schema)
        .groupBy("feed_name", "dataset_name")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT batch_id) AS batch_count"),
            F.expr("date(min(landed_at)) AS first_day"),
            F.expr("date(max(landed_at)) AS last_day"),
        )
    )


def lossless_feed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the accounts through a feed that preserves whitespace and distinguishes nulls from empty strings."""
    accounts = read_table(spark, data_dir, "accounts")
    path = write_feed(accounts, new_folder_path(spark, "lossless-feed"), LOSSLESS_FEED)
    return read_delimited(spark, path, LOSSLESS_FEED, accounts.schema)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active accounts per branch by running a SQL query against a named view."""
    return query_view(
        read_table(spark, data_dir, "accounts"), "my_table_view", BRANCH_SUMMARY_SQL
    )
