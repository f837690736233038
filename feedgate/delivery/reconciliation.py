"""Reconcile a delivered feed against its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import TEXT_COLUMNS, read_contacts
from feedgate.dialects import FEED
from feedgate.functions.columns import quoted
from feedgate.sinks.folders import write_feed
from feedgate.sources.csv import read_delimited
from feedgate.workspace import new_folder_path


def reconcile(
    source_df: DataFrame,
    feed_df: DataFrame,
    join_key: str,
    group_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Count source rows, feed rows and unchanged, trimmed and nulled values per group and text column.

    ``join_key`` must be unique in the source. Rows duplicated in or missing from the feed show up in ``feed_rows``.
    """
    values_col = F.array(*map(quoted, columns))
    received_df = feed_df.groupBy(join_key).agg(
        F.count("*").alias("copies"), F.max(values_col).alias("received")
    )
    joined_df = source_df.select(join_key, group_column, values_col.alias("sent")).join(
        received_df, join_key, "left"
    )
    counts_df = (
        joined_df.selectExpr(
            group_column, "copies", "received", "posexplode(sent) AS (index, value)"
        )
        .groupBy(group_column, "index")
        .agg(
            F.expr("count(*) AS source_rows"),
            F.expr("coalesce(sum(copies), 0) AS feed_rows"),
            F.expr("count_if(value <=> received[index]) AS unchanged"),
            F.expr(
                "count_if(received[index] IS NOT NULL AND NOT value <=> received[index]) AS trimmed"
            ),
            F.expr("count_if(received[index] IS NULL AND value IS NOT NULL) AS nulled"),
        )
    )
    column_name = F.get(F.lit(list(columns)), "index").alias("column_name")
    return counts_df.select(
        group_column,
        column_name,
        "source_rows",
        "feed_rows",
        "unchanged",
        "trimmed",
        "nulled",
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contacts in the standard feed format, read them back and count the values the format altered."""
    contacts_df = read_contacts(spark, data_dir)
    export_df = contacts_df.select("row_id", *TEXT_COLUMNS)
    feed_df = read_delimited(
        spark,
        write_feed(export_df, new_folder_path(spark, "reconciled-feed")),
        FEED,
        export_df.schema,
    )
    return reconcile(contacts_df, feed_df, "row_id", "dataset_name", TEXT_COLUMNS)
