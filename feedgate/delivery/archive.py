"""Archive unmodified copies of landed files under date-stamped names."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import RUN_DATE
from feedgate.functions.paths import copy_name, feed_name, file_name
from feedgate.operators.ranking import get_latest_rows
from feedgate.operators.skew import with_group_totals
from feedgate.sinks.lines import build_path_column, write_line_files
from feedgate.sources.file_trees import with_digests
from feedgate.sources.landing import LandingArea
from feedgate.sources.tables import read_table
from feedgate.storage import join_path
from feedgate.workspace import materialize, new_folder_path

ARCHIVE_ROOT = "s3://archive.invalid/daily/"


def archive_landed_files(landing_area: LandingArea, archive_dir: str) -> DataFrame:
    """Copy each landed file's lines to a single archive file named after the source and its arrival date.

    If names collide, the latest file is kept. Returns one row per copy, with its source ``file_id`` and ``path``.
    """
    files_df = landing_area.files.select(
        "file_id",
        "landed_at",
        copy_name(file_name("path"), "landed_at").alias("copy_name"),
    )
    path_col = build_path_column(
        files_df.sparkSession, archive_dir, F.col("copy_name")
    ).alias("path")
    latest_df = get_latest_rows(files_df, ["copy_name"], ["landed_at", "file_id"])
    copies_df = materialize(latest_df.select("copy_name", "file_id", path_col))
    write_line_files(
        copies_df,
        landing_area.join_lines(copies_df.select("file_id")),
        F.col("line_text"),
        archive_dir,
    )
    return copies_df


def plan_output_names(
    files_df: DataFrame, run_date: date, archive_dir: str
) -> DataFrame:
    """Return each file's date-stamped feed and copy names, and the number of files that share the copy name."""
    names_df = files_df.select(
        "file_id", file_name("path").alias("file_name")
    ).withColumns(
        {
            "feed_name": feed_name("file_name", run_date),
            "copy_name": copy_name("file_name", run_date),
        }
    )
    counts_df = with_group_totals(
        names_df, ["copy_name"], ["file_id"], F.expr("count(*) AS same_copy_name")
    )
    copy_path = F.concat(F.lit(join_path(archive_dir, "")), "copy_name").alias(
        "copy_path"
    )
    return counts_df.select(
        "file_id", "file_name", "feed_name", "copy_name", copy_path, "same_copy_name"
    )


def dated_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed name and archive path of every listed file, with a count that flags name collisions."""
    return plan_output_names(
        read_table(spark, data_dir, "csv_files"), RUN_DATE, ARCHIVE_ROOT
    )


def dated_file_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every landed file and return the line count and SHA-256 of each stored copy."""
    copies_df = archive_landed_files(
        LandingArea.open(spark, data_dir), new_folder_path(spark, "archive")
    )
    return with_digests(copies_df).drop("path")
