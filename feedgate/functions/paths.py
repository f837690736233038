"""Path parsing and date-stamped file names for feeds and copies."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.columns import ColumnOrName, as_column

DATE_STAMP_FORMAT = "yyyyMMdd"

# Placeholder that Spark writes in a partition directory name for a null value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def file_name(path: ColumnOrName) -> Column:
    """Return the basename: the whole path if it has no slash, or an empty string if it ends in one."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path up to and including the last slash, or an empty string if it has none."""
    return F.regexp_extract(path, r"(?s)\A.*/", 0)


def uri_segment(uri: ColumnOrName, depth: int) -> Column:
    """Return a decoded segment of a percent-encoded file URI: the file name at ``depth`` 1, its folder name at 2."""
    return _percent_decode(F.split_part(uri, F.lit("/"), F.lit(-depth)))


def partition_value(uri: ColumnOrName, column: str) -> Column:
    """Extract and decode the value of the innermost ``<column>=<value>`` partition directory in a file URI."""
    segments = F.split(_percent_decode(uri), "/")
    prefix = f"{column}="
    matches = F.filter(
        F.slice(segments, 1, F.size(segments) - 1),
        lambda folder: folder.startswith(prefix),
    )
    encoded = F.nullif(
        F.substr(F.try_element_at(matches, F.lit(-1)), F.lit(len(prefix) + 1)),
        F.lit(_NULL_PARTITION),
    )
    return F.coalesce(_percent_decode(encoded), encoded)


def extension(name: ColumnOrName) -> Column:
    """Return the last file extension, including the dot, or an empty string if there is none."""
    return F.regexp_extract(name, r"\.[^.]*+\z", 0)


def stem(name: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(name, r"\.[^.]*+\z", "")


def date_stamp(day: ColumnOrName | date) -> Column:
    """Format the date as YYYYMMDD."""
    day = F.lit(day) if isinstance(day, date) else as_column(day).cast("date")
    return F.date_format(day, DATE_STAMP_FORMAT)


def feed_name(name: ColumnOrName, day: ColumnOrName | date) -> Column:
    """Insert a date stamp before every lowercase ``.csv``: ``a.csv.gz`` becomes ``a_20230831.csv.gz``, ``A.CSV`` is unchanged."""
    return F.replace(name, F.lit(".csv"), F.format_string("_%s.csv", date_stamp(day)))


def copy_name(name: ColumnOrName, day: ColumnOrName | date) -> Column:
    """Insert a date stamp before the last dot, or at the end if none: ``a.csv.gz`` becomes ``a.csv_20230831.gz``."""
    return F.concat(stem(name), F.lit("_"), date_stamp(day), extension(name))


def sanitize_path_segment(name: ColumnOrName) -> Column:
    """Convert a data-derived name to a single path segment that is safe from path traversal.

    Valid names are unchanged. A name that is reserved or invalid on a file system is
    replaced by a percent sign followed by its SHA-256 hash.
    """
    name = as_column(name)
    is_unsafe = name.rlike(r"\A\.{0,2}\z|[/\x00]|\A_feedgate-|\A%[0-9a-f]{64}\z") | (
        F.octet_length(name) > 255
    )
    return F.when(is_unsafe, F.concat(F.lit("%"), F.sha2(name, 256))).otherwise(name)


def dated_feed_name(spark: SparkSession, source_path: str, run_date: date) -> str:
    """Evaluate :func:`feed_name` for a single source path, ignoring trailing slashes."""
    return _evaluate_constant(
        spark, feed_name(file_name(F.lit(source_path.rstrip("/"))), run_date)
    )


def dated_copy_name(spark: SparkSession, source_path: str, run_date: date) -> str:
    """Evaluate :func:`copy_name` for a single source path, ignoring trailing slashes."""
    return _evaluate_constant(
        spark, copy_name(file_name(F.lit(source_path.rstrip("/"))), run_date)
    )


def _percent_decode(text: ColumnOrName) -> Column:
    """Decode a percent-encoded string, preserving plus signs. Return null if the encoding is invalid."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _evaluate_constant(spark: SparkSession, expr: Column) -> str:
    return spark.sql("VALUES (0)").select(expr).first()[0]
