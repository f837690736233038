"""Convert comma-separated sources to pipe-delimited feeds with date-stamped names."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.dialects import FEED, Dialect
from feedgate.functions.csv_fields import (
    format_feed_line,
    field_value,
    field_values,
    split_raw_fields,
)
from feedgate.functions.paths import (
    dated_feed_name,
    feed_name,
    file_name,
    sanitize_path_segment,
)
from feedgate.operators.ranking import get_top_n_rows
from feedgate.operators.skew import salted_join
from feedgate.sinks.folders import write_feed
from feedgate.sinks.keyed_table import KeyedTable
from feedgate.sinks.lines import build_path_column, write_line_folders
from feedgate.sources.csv import read_csv
from feedgate.sources.file_trees import with_existence, with_part_lines
from feedgate.sources.landing import LandingArea
from feedgate.storage import CONTROL_PREFIX, Storage, join_path
from feedgate.tasks.renames import SUCCESS_MARKER
from feedgate.workspace import materialize, new_folder_path, save_table

_FEED_SCHEMA = "feed_name string, file_id bigint"


def redelimit_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    run_date: date,
    dialect: Dialect = FEED,
    overwrite: bool = False,
    multiline: bool = True,
    drop_surplus: bool = False,
    folder_columns: Sequence[str] = (),
) -> str:
    """Convert ``source``, a CSV with a header, to ``destination/<name>_YYYYMMDD.csv`` and return that path.

    No shuffle is needed. Values are kept as strings, so codes such as 007 keep their leading zeros. A partition
    directory such as ``branch=007`` adds a trailing field only if it is listed in ``folder_columns``. A row with
    more fields than the header fails the job unless ``drop_surplus`` is set, which discards the extra fields.
    A failed job leaves no partial output. An empty source with no header produces an empty feed.
    """
    path = join_path(destination, dated_feed_name(spark, source, run_date))
    df = read_csv(
        spark,
        source,
        multiline=multiline,
        reject_surplus=not drop_surplus,
        folder_columns=folder_columns,
    )
    if not df.columns:
        df = df.select(F.lit(""))
        dialect = replace(dialect, header=False)
    return write_feed(df, path, dialect, overwrite)


class LandedFeeds:
    """Write one feed directory per landed file, named after the file and its arrival date.

    Existing output is never overwritten. An available name is assigned to the earliest landed file
    that maps to it, and all other files with that name are recorded as rejected. Names are reserved
    before any feed is written, so the next run can resume an interrupted one. A feed is renamed into
    place once it is fully written, and has a ``_SUCCESS`` marker once all its part files are present.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.spark, self.destination = spark, destination
        metadata_dir = join_path(destination, f"{CONTROL_PREFIX}records")
        self._owners = KeyedTable(
            spark, join_path(metadata_dir, "owners"), _FEED_SCHEMA, ["feed_name"]
        )
        self._finished = KeyedTable(
            spark, join_path(metadata_dir, "finished"), _FEED_SCHEMA, ["feed_name"]
        )
        self._refused = join_path(metadata_dir, "refused")

    def deliver(self, landing_area: LandingArea) -> DataFrame:
        """Write any pending feeds and return the saved table of rejected files.

        A rejected file's ``owner_file_id`` is null if its name is taken by something other than a landed file.
        """
        files_df = landing_area.files.select(
            "file_id",
            "landed_at",
            feed_name(file_name("path"), "landed_at").alias("feed_name"),
        )
        self._claim_free_names(files_df)
        owners_df = self._owners.read()
        joined_df = salted_join(
            files_df,
            owners_df.toDF("feed_name", "owner_file_id"),
            ["feed_name"],
            ["file_id"],
            "left",
        )
        rejected_df = joined_df.filter("NOT file_id <=> owner_file_id").select(
            "file_id", "feed_name", "owner_file_id"
        )
        rejected_df = save_table(rejected_df, self._refused, replace=True)
        self._write(
            landing_area,
            owners_df.join(self._finished.read(), "feed_name", "left_anti"),
        )
        return rejected_df

    def read(self) -> DataFrame:
        """Read all records in the destination's feeds as ``feed_name``, source ``file_id`` and ``field_values``."""
        feeds = self._owners.read().withColumn(
            "path", build_path_column(self.spark, self.destination, F.col("feed_name"))
        )
        values_col = field_values("line", FEED.separator).alias("field_values")
        return with_part_lines(feeds).select("feed_name", "file_id", values_col)

    def _claim_free_names(self, files_df: DataFrame) -> None:
        earliest_df = get_top_n_rows(
            files_df, ["feed_name"], ["landed_at", "file_id"], 1
        )
        unassigned_df = earliest_df.join(self._owners.read(), "feed_name", "left_anti")
        self._owners.upsert(self._looked_up(unassigned_df).filter("NOT exists"))

    def _looked_up(self, feeds: DataFrame, suffix: str = "") -> DataFrame:
        """Return each feed with its ``path`` and an ``exists`` flag for that path with ``suffix`` appended."""
        path_col = build_path_column(self.spark, self.destination, F.col("feed_name"))
        paths_df = feeds.select(
            "feed_name", "file_id", F.concat(path_col, F.lit(suffix)).alias("path")
        )
        return with_existence(paths_df).withColumn("path", path_col)

    def _write(self, landing_area: LandingArea, pending_df: DataFrame) -> None:
        """Publish pending feeds, skipping any that an interrupted run already published, and mark all as finished."""
        unpublished_df = self._looked_up(pending_df, f"/{SUCCESS_MARKER}").filter(
            "NOT exists"
        )
        headers_df = landing_area.catalog.selectExpr(
            "file_id", "header_line_no", "size(header) AS header_count"
        )
        file_metadata_df = materialize(
            self._looked_up(unpublished_df).join(headers_df, "file_id")
        )
        # On an object store, each task of an interrupted run may have left one feed partially moved.
        partial_feeds = (
            file_metadata_df.filter("exists")
            .select(sanitize_path_segment("feed_name"))
            .collect()
        )
        Storage(self.spark, self.destination).set_aside(
            self.destination, [name for (name,) in partial_feeds]
        )
        records_df = landing_area.records(file_metadata_df).select(
            "file_id", "line_no", "line_text", "header_count"
        )
        padded_fields = F.concat(
            split_raw_fields("line_text"),
            F.array_repeat(F.lit(""), F.col("header_count")),
        )
        line_col = format_feed_line(
            F.transform(F.slice(padded_fields, 1, F.col("header_count")), field_value)
        )
        write_line_folders(file_metadata_df, records_df, line_col, self.destination)
        self._finished.upsert(
            pending_df.join(landing_area.files, "file_id", "left_semi")
        )


def redelimit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each landed file, regardless of its schema, as its own date-stamped feed, and read the feeds back."""
    feeds = LandedFeeds(spark, new_folder_path(spark, "landed-feeds"))
    feeds.deliver(LandingArea.open(spark, data_dir))
    return feeds.read()
