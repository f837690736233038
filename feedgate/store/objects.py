"""Current object state, export folder audits and archive retention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import RUN_DATE
from feedgate.functions.paths import extension, file_name, parent_folder, stem
from feedgate.functions.values import as_date
from feedgate.operators.ranking import get_latest_rows
from feedgate.operators.skew import with_group_totals
from feedgate.sources.tables import read_table
from feedgate.workspace import materialize

EVENT_ORDER = ("happened_at", "event_id")
IS_WRITE = "operation IN ('put', 'copy')"

EXPORT_ROOT = "s3://outbound.invalid/feeds/"
FEED_FILE = "feed.csv"
SUCCESS_MARKER = "_SUCCESS"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log without ``logged_at``, since only event time is relevant."""
    return read_table(spark, data_dir, "object_events").drop("logged_at")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per path and whether the object ``exists`` after it. Tolerates duplicate events."""
    return get_latest_rows(events, ["path"], EVENT_ORDER).withColumn(
        "exists", F.expr(IS_WRITE)
    )


def audit_export_folders(
    events: DataFrame, root: str = EXPORT_ROOT, feed_file: str = FEED_FILE
) -> DataFrame:
    """Check each folder under ``root`` for a missing feed, a success marker copied as the feed, and leftover files."""
    objects = get_latest_events(events.filter(F.col("path").startswith(root)))
    exists, name = F.col("exists"), file_name("path")
    is_feed = exists & (name == feed_file)
    is_leftover = exists & ~name.isin(feed_file, SUCCESS_MARKER)
    is_marker_copy = F.expr("operation = 'copy'") & (
        file_name("source_path") == SUCCESS_MARKER
    )
    folders = objects.groupBy(parent_folder("path").alias("folder")).agg(
        F.max(F.when(is_feed, F.col("happened_at"))).alias("delivered_at"),
        F.bool_or(is_feed & is_marker_copy).alias("marker_copied"),
        F.count_if(is_leftover).alias("leftover_count"),
        F.zeroifnull(F.sum(F.when(is_leftover, F.col("size_bytes")))).alias(
            "leftover_bytes"
        ),
    )
    status = """CASE
        WHEN delivered_at IS NULL THEN 'missing'
        WHEN marker_copied THEN 'marker_copied'
        WHEN leftover_count > 0 THEN 'leftovers'
        ELSE 'ok' END AS status"""
    return folders.selectExpr(
        "folder", status, "delivered_at", "leftover_count", "leftover_bytes"
    )


def classify_dated_copies(
    events: DataFrame, run_date: date, retention_days: int = 30
) -> DataFrame:
    """Classify each existing dated copy as 'latest' in its series, 'kept' or 'expired'. Nothing is deleted."""
    dated_events = events.filter(stem(file_name("path")).rlike(r"_[0-9]{8}\z")).drop(
        "source_path"
    )
    objects = (
        get_latest_events(dated_events)
        .filter("exists")
        .withColumn("stem", stem(file_name("path")))
    )
    series = F.concat(
        parent_folder("path"),
        F.expr("left(stem, length(stem) - 9)"),
        extension(file_name("path")),
    )
    stamp_date = as_date(
        F.expr(
            "concat_ws('-', substr(stem, -8, 4), substr(stem, -4, 2), right(stem, 2))"
        )
    )
    copies = objects.select(
        "path", series.alias("series"), stamp_date.alias("stamp_date"), "size_bytes"
    )
    copies = materialize(copies.filter("stamp_date IS NOT NULL"))
    disposition = (
        F.when(F.expr("stamp_date = newest"), "latest")
        .when(
            F.col("stamp_date") < F.lit(run_date - timedelta(days=retention_days)),
            "expired",
        )
        .otherwise("kept")
    )
    return with_group_totals(
        copies, ["series"], ["path"], F.expr("max(stamp_date) AS newest")
    ).select(
        "path", "series", "stamp_date", disposition.alias("disposition"), "size_bytes"
    )


def feed_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export folders with a missing feed, a success marker copied as the feed, or leftover part files."""
    return audit_export_folders(read_events(spark, data_dir))


def dated_copy_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dated copies as due for deletion if they are older than 30 days and a newer copy exists."""
    return classify_dated_copies(read_events(spark, data_dir), RUN_DATE)
